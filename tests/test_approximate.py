"""Approximate jobs against exact brute-force answers, and the symbol code."""

import os

import numpy as np
from pyspark.sql import functions as F

from tickloom.plans import bar_reports, forest, tick_audits


def test_active_symbols_within_five_percent(spark, sf_small):
    got = {r["day"]: r for r in tick_audits.approx_active_symbols(spark, sf_small).collect()}
    raw = spark.read.parquet(os.path.join(sf_small, "trade_ticks.parquet"))
    exact = raw.groupBy(F.to_date("ts").alias("day")).agg(
        F.countDistinct(F.upper(F.trim("symbol"))).alias("n"), F.count(F.lit(1)).alias("rows")).collect()
    assert len(got) == len(exact)
    for r in exact:
        g = got[r["day"]]
        assert g["n_rows"] == r["rows"]
        assert abs(g["n_symbols"] - r["n"]) <= max(1, round(0.05 * r["n"]))


def test_close_quartiles_are_actual_values_near_the_rank(spark, odd_dir):
    got = {r["stock"]: r for r in bar_reports.approx_close_quartiles(spark, odd_dir).collect()}
    pdf = spark.read.parquet(os.path.join(odd_dir, "minute_bars.parquet")).select("stock", "close").toPandas()
    pdf = pdf[pdf["close"].notna()]
    assert set(got) == set(pdf["stock"].unique())
    for stock, grp in pdf.groupby("stock"):
        values = np.sort(grp["close"].to_numpy())
        n = len(values)
        r = got[stock]
        assert r["n"] == n and r["p25"] <= r["p50"] <= r["p75"]
        for q, v in ((0.25, r["p25"]), (0.5, r["p50"]), (0.75, r["p75"])):
            assert v in set(values)
            lo = np.searchsorted(values, v, "left") + 1
            hi = np.searchsorted(values, v, "right")
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1


def test_symbol_codes_follow_code_point_order(spark, odd_dir):
    rows = forest.encode_symbol(spark, odd_dir).collect()
    stocks = sorted({r["stock"] for r in spark.read.parquet(os.path.join(odd_dir, "minute_bars.parquet"))
                    .select("stock").distinct().collect()})
    assert [r["stock"] for r in sorted(rows, key=lambda r: r["stock_index"])] == stocks
    for r in rows:
        assert len(r["onehot"]) == len(stocks) and r["onehot"][r["stock_index"]] == 1.0 and sum(r["onehot"]) == 1.0

"""Profiles, splits, histograms and importance rankings on small inputs
the tests build, including nulls, NaN and repeated rows."""

import datetime as dt
import math

from tickloom.operators import profile
from tickloom.operators.split import label_split, split_point
from tickloom.plans.forest import select_top
from tickloom.plans.run_reports import fit_quality, named_importances, rank_by_importance

SCHEMA = "stock string, date timestamp, open double, high double, low double, close double, volume double"


def _profile_rows(spark):
    d = dt.datetime
    rows = [
        ("AAA", d(2020, 1, 1, 9, 15), 1.0, 2.0, 1.0, 1.0, 100.0),
        ("AAA", d(2020, 1, 1, 9, 16), 1.0, 3.0, 1.0, 2.0, None),
        ("AAA", d(2020, 1, 1, 9, 16), 1.0, 3.0, 1.0, 2.0, None),
        ("BBB", d(2020, 1, 1, 9, 22), 3.0, 4.0, 2.0, 3.0, 301.0),
        ("BBB", d(2020, 1, 1, 9, 25), 9.0, 11.0, 8.0, 10.0, float("nan")),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_quality_profile_counts_nan_as_missing(spark):
    r = profile.quality_profile(_profile_rows(spark)).first()
    assert (r["n_rows"], r["n_cols"], r["n_missing"], r["n_duplicates"]) == (5, 7, 3, 1)


def test_split_is_by_time_span_not_rows(spark):
    df = _profile_rows(spark)
    cut = split_point(df).first()["split_date"]
    assert cut == dt.datetime(2020, 1, 1, 9, 22)
    counts = {r["split"]: r["count"] for r in label_split(df, cut).groupBy("split").count().collect()}
    assert counts == {"train": 3, "test": 2}


def test_describe_rounds_half_even(spark):
    rows = {r["column"]: r for r in profile.describe_columns(_profile_rows(spark), ["volume"]).collect()}
    v = rows["volume"]
    assert v["count"] == 2 and v["mean"] == 200.0 and v["std"] == 142.0
    assert (v["p25"], v["p50"], v["p75"]) == (150.0, 200.0, 251.0)


def test_importance_rounding_and_ties(spark):
    imp = spark.createDataFrame(
        [(1, i, n, v) for i, (n, v) in enumerate(zip("abcde", [0.5, 0.249998, 0.250001, 0.000001, 0.0]))],
        "run_id bigint, slot int, feature string, importance double")
    ranked = rank_by_importance(named_importances(imp)).orderBy("rank").collect()
    assert [(r["feature"], r["importance"]) for r in ranked] == [("a", 0.5), ("b", 0.25), ("c", 0.25), ("d", 0.0)]
    top = select_top([(i, n, v) for i, (n, v) in enumerate(zip("abcde", [0.5, 0.249998, 0.250001, 0.000001, 0.0]))], 2)
    assert [n for _, n, _ in top] == ["a", "b"]


def test_constant_label_gives_null_r2(spark):
    df = spark.createDataFrame([(5.0, 4.0), (5.0, 6.0)], "close double, prediction double")
    assert fit_quality(df, []).first()["r2"] is None
    assert not math.isnan(fit_quality(df, []).first()["rmse"])

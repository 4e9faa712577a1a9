"""Data-quality audits of the raw trade feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.timeutil import utc_date
from tickloom.sources.tables import read_table
from tickloom.sources.ticks import normalized_symbol


def ticks(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "trade_ticks")


def late_tick_audit(spark: SparkSession, base_dir: str, late_after_s: float = 120.0) -> DataFrame:
    """Per ticker and UTC day: deliveries, trades, late trades, worst delay.

    One pass over the feed: a hash aggregate per trade (keyed by tick_id, so
    a hot ticker spreads evenly) yields its delivery count, its time and its
    first arrival; a second, much smaller aggregate rolls trades up to
    (ticker, day). Every delivery of a trade carries the trade's own ts, so
    its deliveries fall on the trade's day. The delay is the first
    delivery's ``received_at`` minus ``ts`` (negative under clock skew).
    """
    raw = ticks(spark, base_dir)
    per_trade = raw.groupBy("tick_id", normalized_symbol("symbol").alias("symbol")).agg(
        F.count(F.lit(1)).alias("_deliveries"),
        F.min_by("ts", "received_at").alias("ts"),
        F.min("received_at").alias("received_at"),
    )
    delay = (F.unix_micros("received_at") - F.unix_micros("ts")) / 1_000_000.0
    return (
        per_trade.select("symbol", utc_date("ts").alias("day"), "_deliveries", delay.alias("_delay"))
        .groupBy("symbol", "day")
        .agg(
            F.sum("_deliveries").cast("bigint").alias("n_rows"),
            F.count(F.lit(1)).cast("bigint").alias("n_ticks"),
            F.count(F.when(F.col("_delay") > late_after_s, 1)).cast("bigint").alias("n_late"),
            F.max("_delay").alias("max_delay_s"),
        )
    )


def tick_quality_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per normalised ticker: deliveries, trades, raw spellings, bad fields.

    Per trade (a hash aggregate keyed by tick_id, even for a hot ticker):
    its delivery count and whether any delivery lacks a size or side or has
    a non-positive price; then sums per ticker. Raw spellings come from a
    second, narrow aggregate over the symbol column alone: partial
    aggregation reduces it to a handful of (ticker, spelling) pairs per
    partition before its shuffle, and the per-ticker results join on the
    ticker.
    """
    raw = ticks(spark, base_dir)
    sym = normalized_symbol("symbol").alias("symbol")
    per_trade = raw.groupBy("tick_id", sym).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.max(F.col("size").isNull().cast("int")).alias("_null_size"),
        F.max(F.col("side").isNull().cast("int")).alias("_null_side"),
        F.max((F.col("price") <= 0).cast("int")).alias("_bad_price"),
    )
    counts = per_trade.groupBy("symbol").agg(
        F.sum("_rows").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).cast("bigint").alias("n_ticks"),
        F.sum("_null_size").cast("bigint").alias("n_null_size"),
        F.sum("_null_side").cast("bigint").alias("n_null_side"),
        F.sum("_bad_price").cast("bigint").alias("n_bad_price"),
    )
    spellings = (raw.groupBy(sym, F.col("symbol").alias("_raw")).agg(F.count(F.lit(1)).alias("_n"))
                 .groupBy("symbol").agg(F.count(F.lit(1)).cast("bigint").alias("n_variants")))
    return counts.join(spellings, "symbol").select(
        "symbol", "n_rows", "n_ticks", "n_variants", "n_null_size", "n_null_side", "n_bad_price")


def approx_active_symbols(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per UTC day: HyperLogLog estimate of distinct tickers and exact row count."""
    raw = ticks(spark, base_dir)
    return raw.groupBy(utc_date("ts").alias("day")).agg(
        F.approx_count_distinct(normalized_symbol("symbol"), rsd).cast("bigint").alias("n_symbols"),
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
    )


# ---------------------------------------------------------------------------
# DuckDB SQL stating the same results, over a view named trade_ticks.

# Lateness and re-delivery per ticker and UTC day.
LATE_TICK_AUDIT_SQL = """
WITH t AS (
    SELECT upper(trim(symbol)) AS symbol, tick_id, ts, received_at FROM trade_ticks
), firsts AS (
    SELECT symbol, tick_id, arg_min_null(ts, received_at) AS ts, min(received_at) AS received_at
    FROM t GROUP BY symbol, tick_id
), d AS (
    SELECT symbol, CAST(timezone('UTC', ts) AS DATE) AS day,
           (epoch_us(received_at) - epoch_us(ts)) / 1000000.0 AS delay FROM firsts
), agg AS (
    SELECT symbol, day, count(*) AS n_ticks, count(*) FILTER (WHERE delay > 120) AS n_late,
           max(delay) AS max_delay_s FROM d GROUP BY symbol, day
), rows AS (
    SELECT symbol, CAST(timezone('UTC', ts) AS DATE) AS day, count(*) AS n_rows FROM t GROUP BY symbol, CAST(timezone('UTC', ts) AS DATE)
)
SELECT rows.symbol, rows.day, CAST(n_rows AS BIGINT) AS n_rows, CAST(n_ticks AS BIGINT) AS n_ticks,
       CAST(n_late AS BIGINT) AS n_late, CAST(max_delay_s AS DOUBLE) AS max_delay_s
FROM rows JOIN agg USING (symbol, day)
"""

# Feed quality counts per ticker.
TICK_QUALITY_PROFILE_SQL = """
WITH t AS (SELECT upper(trim(symbol)) AS symbol, symbol AS raw, * EXCLUDE (symbol) FROM trade_ticks),
per AS (
    SELECT symbol, tick_id, count(*) AS rows_, max(CASE WHEN size IS NULL THEN 1 ELSE 0 END) AS ns,
           max(CASE WHEN side IS NULL THEN 1 ELSE 0 END) AS nd, max(CASE WHEN price <= 0 THEN 1 ELSE 0 END) AS bp
    FROM t GROUP BY symbol, tick_id
)
SELECT per.symbol, CAST(sum(rows_) AS BIGINT) AS n_rows, CAST(count(*) AS BIGINT) AS n_ticks,
       CAST((SELECT count(DISTINCT raw) FROM t WHERE t.symbol = per.symbol) AS BIGINT) AS n_variants,
       CAST(sum(ns) AS BIGINT) AS n_null_size, CAST(sum(nd) AS BIGINT) AS n_null_side,
       CAST(sum(bp) AS BIGINT) AS n_bad_price
FROM per GROUP BY per.symbol
"""

"""Price bars from trade prints and from vendor minute bars.

``ohlcv_bars`` is the foundation of every tick-derived indicator: one row per
ticker and UTC minute with open, high, low, close, volume and the number of
distinct trades.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.timeutil import utc_trunc
from tickloom.sources.ticks import first_deliveries, normalized_symbol

# Largest tick_id offset: ids are shifted by 2**63 so negative ids keep their order.
_ID_SHIFT = "9223372036854775808"


def trade_order_key(ts: str = "ts", tick_id: str = "tick_id") -> Column:
    """A single decimal that orders trades by (ts, tick_id).

    ``min_by``/``max_by`` with a struct ordering force Spark onto sort-based
    aggregation; one ``decimal(38,0)`` keeps the aggregate hash based with
    partial (map-side) aggregation. Microseconds times 10**20 leave room for
    any shifted 64-bit id.
    """
    micros = F.unix_micros(F.col(ts)).cast("decimal(38,0)")
    shifted = F.col(tick_id).cast("decimal(38,0)") + F.expr(f"CAST({_ID_SHIFT} AS DECIMAL(38,0))")
    return micros * F.expr("CAST(100000000000000000000 AS DECIMAL(38,0))") + shifted


# Bucket sizes whose trades are worth keeping together in a shuffle.
FINE_GRAINS = ("second", "minute")
# Tasks over which the trades of one fine bucket of one ticker may spread.
BAR_SHARES = 16


def _bar_aggregates(key: Column) -> list[Column]:
    return [
        F.min_by("price", key).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", key).alias("close"),
        F.sum("size").cast("double").alias("volume"),
        F.count(F.lit(1)).alias("n_trades"),
    ]


def ohlcv_bars(ticks: DataFrame, grain: str = "minute") -> DataFrame:
    """One bar per normalised ticker and UTC time bucket from raw trade prints.

    Each trade counts once, with its first delivery. open and close are the
    prices of the earliest and latest trade by (ts, tick_id), high/low the
    extreme prices, volume the sum of non-null sizes (null when all are
    null) and n_trades the number of distinct trades. Every print counts:
    odd lots, auctions, zero or outlying prices and late arrivals.

    Plan for minute (or second) bars: all deliveries of a trade carry the
    same ticker and time, so they share a bar. The narrow tick rows are
    shuffled by (symbol, bucket, share), where the share is one of
    ``BAR_SHARES`` hashes of tick_id, so a minute that holds much of the feed
    spreads over as many tasks. There re-deliveries go and each share becomes
    a partial bar; only those are shuffled again, by (symbol, bucket).
    Coarser buckets hold more trades than a fixed number of shares can
    spread, so they remove re-deliveries with a shuffle keyed by tick_id.
    """
    key = trade_order_key()
    if grain not in FINE_GRAINS:
        trades = first_deliveries(ticks, ["ts", "price", "size"])
        return trades.groupBy("symbol", utc_trunc(grain, "ts").alias("date")).agg(*_bar_aggregates(key))
    rows = ticks.select(
        normalized_symbol("symbol").alias("symbol"), utc_trunc(grain, "ts").alias("date"),
        F.pmod(F.hash("tick_id"), F.lit(BAR_SHARES)).alias("_share"),
        "tick_id", "received_at", "ts", "price", "size",
    ).repartition("symbol", "date", "_share")
    trades = rows.groupBy("symbol", "date", "_share", "tick_id").agg(
        F.min_by("ts", "received_at").alias("ts"),
        F.min_by("price", "received_at").alias("price"),
        F.min_by("size", "received_at").alias("size"),
    )
    return trades.groupBy("symbol", "date").agg(*_bar_aggregates(key))


# Minute bars from the trade feed, in DuckDB over the raw table.
OHLCV_BARS_SQL = """
WITH firsts AS (
    SELECT tick_id,
           upper(trim(symbol)) AS symbol,
           arg_min_null(ts, received_at) AS ts,
           arg_min_null(price, received_at) AS price,
           arg_min_null(size, received_at) AS size
    FROM trade_ticks
    GROUP BY tick_id, upper(trim(symbol))
)
SELECT symbol,
       date_trunc('minute', ts) AS date,
       arg_min(price, (ts, tick_id)) AS open,
       max(price) AS high,
       min(price) AS low,
       arg_max(price, (ts, tick_id)) AS close,
       CAST(sum(size) AS DOUBLE) AS volume,
       count(*) AS n_trades
FROM firsts
GROUP BY symbol, date_trunc('minute', ts)
"""

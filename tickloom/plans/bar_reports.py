"""Jobs over the vendor minute-bar table: profiles, cleaning, resampling,
chart data and the chronological split.

``minute_bars`` holds 60 columns: stock, date, open, high, low, close,
volume and 53 vendor indicators. It may repeat rows exactly, revise a bar
(same stock and date, different close), and carry nulls and NaN.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.timeutil import utc_date, utc_literal, utc_minute_of_day, utc_trunc
from tickloom.operators import histogram, profile
from tickloom.operators.split import label_split, split_cut, split_point
from tickloom.sources.tables import read_table

PRICE_COLUMNS = ["open", "high", "low", "close", "volume"]
INDEX_SERIES = ["IDX COMPOSITE", "IDX BANKS"]
REPORT_START = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)


def minute_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "minute_bars")


def bar_quality_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shape, missing cells, duplicate rows and time range in one row."""
    return profile.quality_profile(minute_bars(spark, base_dir))


def bar_column_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Position, name, type and filled-cell count of every column."""
    return profile.column_profile(minute_bars(spark, base_dir))


def price_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """count/mean/std/min/quartiles/max of OHLCV, rounded to whole numbers."""
    return profile.describe_columns(minute_bars(spark, base_dir), PRICE_COLUMNS, scale=0)


def deduplicate_bars(bars: DataFrame) -> DataFrame:
    """Distinct rows (all columns compared, null = null, NaN = NaN) with copies."""
    return profile.duplicate_groups(bars)


def distinct_bar_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """stock, date, close and copies of every distinct minute-bar row."""
    return deduplicate_bars(minute_bars(spark, base_dir)).select("stock", "date", "close", "copies")


def resample_bars(bars: DataFrame, grain: str = "hour", key: str = "stock") -> DataFrame:
    """Roll minute bars up to coarser bars per stock.

    Exact repeats count once. open is the smallest valid open of the earliest
    minute that has one, close the smallest valid close of the latest such
    minute; high/low/volume are max/min/sum of valid values; n_bars counts
    distinct minutes. All three aggregation levels (distinct rows, minutes,
    buckets) group by supersets of (key, bucket), so a single exchange on
    (key, bucket) serves them all; a hot stock still spreads over buckets.
    """
    bucket_col = utc_trunc(grain, "date")
    rows = bars.where(F.col("date").isNotNull()).withColumn("_bucket", bucket_col)
    rows = rows.repartition(F.col(key), F.col("_bucket")).dropDuplicates()
    valid = {c: profile.valid_value(rows, c) for c in PRICE_COLUMNS}
    per_minute = rows.groupBy(key, "_bucket", "date").agg(
        F.min(valid["open"]).alias("open"),
        F.max(valid["high"]).alias("high"),
        F.min(valid["low"]).alias("low"),
        F.min(valid["close"]).alias("close"),
        F.sum(valid["volume"]).alias("volume"),
        F.count(valid["volume"]).alias("_nv"),
    )
    return per_minute.groupBy(key, "_bucket").agg(
        F.min_by("open", F.when(F.col("open").isNotNull(), F.col("date"))).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", F.when(F.col("close").isNotNull(), F.col("date"))).alias("close"),
        F.when(F.sum("_nv") > 0, F.sum("volume")).alias("volume"),
        F.count(F.lit(1)).cast("bigint").alias("n_bars"),
    ).withColumnRenamed("_bucket", grain)


def hourly_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    return resample_bars(minute_bars(spark, base_dir), "hour").select(
        "stock", "hour", "open", "high", "low", "close", "volume", "n_bars")


def bars_since(bars: DataFrame, start=REPORT_START) -> DataFrame:
    return bars.where(F.col("date") >= utc_literal(start))


def report_bars(spark: SparkSession, base_dir: str, start=REPORT_START) -> DataFrame:
    """stock, date, close of every bar from the report start on."""
    return bars_since(minute_bars(spark, base_dir), start).select("stock", "date", "close")


def busiest_stock(bars: DataFrame) -> str | None:
    """The stock with the most rows (ties to the smallest text)."""
    row = (bars.groupBy("stock").count()
           .orderBy(F.desc("count"), F.asc("stock")).select("stock").first())
    return None if row is None else row["stock"]


def stock_bars(spark: SparkSession, base_dir: str, symbol: str | None = None) -> DataFrame:
    """All bars of one stock (default: the stock with the most rows)."""
    bars = minute_bars(spark, base_dir)
    symbol = symbol if symbol is not None else busiest_stock(bars)
    return bars.where(F.col("stock") == F.lit(symbol)).select(
        "stock", "date", "open", "high", "low", "close", "volume")


def exclude_symbols(bars: DataFrame, symbols=tuple(INDEX_SERIES)) -> DataFrame:
    """Drop rows whose stock is one of ``symbols`` (exact text)."""
    return bars.where(~F.col("stock").isin(list(symbols)))


def stocks_without_indexes(spark: SparkSession, base_dir: str) -> DataFrame:
    return exclude_symbols(minute_bars(spark, base_dir)).select("stock", "date", "close")


def trend_series(spark: SparkSession, base_dir: str, start=REPORT_START, grain: str | None = None) -> DataFrame:
    """Mean close per stock and minute (or per ``grain``) since the report start."""
    bars = bars_since(minute_bars(spark, base_dir), start)
    close = profile.valid_value(bars, "close")
    date = utc_trunc(grain, "date") if grain else F.col("date")
    return (bars.select("stock", date.alias("date"), close.alias("close"))
            .where(F.col("close").isNotNull())
            .groupBy("stock", "date").agg(F.avg("close").alias("close")))


def close_histogram(spark: SparkSession, base_dir: str, start=REPORT_START) -> DataFrame:
    """Auto-binned histogram of all closes since the report start."""
    bars = bars_since(minute_bars(spark, base_dir), start)
    values = bars.select(profile.valid_value(bars, "close").alias("v")).where(F.col("v").isNotNull())
    return histogram.auto_histogram(values)


def approx_close_quartiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per stock: exact count and approximate quartiles of close."""
    return profile.approx_quartiles(minute_bars(spark, base_dir), "stock", "close")


def bar_split_point(spark: SparkSession, base_dir: str) -> DataFrame:
    """Earliest, latest and 70%-of-span cut time over all bars."""
    return split_point(minute_bars(spark, base_dir), 0.7)


def bar_time_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """stock, date and 'train'/'test' for every bar with a date."""
    bars = minute_bars(spark, base_dir)
    cut = split_cut(bars, 0.7)
    return label_split(bars.select("stock", "date"), cut)


def feature_column_list(spark: SparkSession, base_dir: str) -> DataFrame:
    """slot and name of every model feature: all columns but stock, date, close."""
    from tickloom.plans.features import feature_columns

    names = feature_columns(minute_bars(spark, base_dir))
    return spark.createDataFrame([(i, n) for i, n in enumerate(names)], "slot int, feature string")


SESSION_OPEN_MINUTE = 9 * 60 + 30    # 09:30, minutes after midnight UTC
SESSION_CLOSE_MINUTE = 15 * 60 + 59  # 15:59, the last one-minute bar of a session
SESSION_MINUTES = SESSION_CLOSE_MINUTE - SESSION_OPEN_MINUTE + 1


def session_gaps(bars: DataFrame) -> DataFrame:
    """Per stock and UTC day: session minutes with and without a bar.

    Indicator frames count bars, not minutes, so a quiet stock's 20-bar
    mean may span hours; this report sizes those gaps. n_bars counts
    distinct session minutes with at least one row, n_missing the session
    minutes without one, n_outside distinct minutes outside the session.
    One exchange on (stock, day) serves both aggregation levels; a day of
    one stock holds at most 1440 minutes.
    """
    minute = utc_trunc("minute", "date")
    of_day = utc_minute_of_day("date")
    rows = (bars.where(F.col("date").isNotNull())
            .select("stock", utc_date("date").alias("day"), minute.alias("minute"),
                    of_day.between(SESSION_OPEN_MINUTE, SESSION_CLOSE_MINUTE).alias("in_session"))
            .repartition("stock", "day"))
    minutes = rows.groupBy("stock", "day", "minute", "in_session").agg(F.count(F.lit(1)).alias("_rows"))
    n_bars = F.count(F.when(F.col("in_session"), 1))
    return minutes.groupBy("stock", "day").agg(
        n_bars.cast("bigint").alias("n_bars"),
        (F.lit(SESSION_MINUTES) - n_bars).cast("bigint").alias("n_missing"),
        F.count(F.when(~F.col("in_session"), 1)).cast("bigint").alias("n_outside"),
        F.min("minute").alias("first_bar"),
        F.max("minute").alias("last_bar"),
    )


def bar_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    return session_gaps(minute_bars(spark, base_dir))

# ---------------------------------------------------------------------------
# DuckDB SQL stating the same results, over a view named minute_bars.

# The 60 columns of the vendor bar layout, in table order.
BAR_LAYOUT = [
    "stock", "date", "open", "high", "low", "close", "volume",
    "sma5", "sma10", "sma15", "sma20", "ema5", "ema10", "ema15", "ema20",
    "upperband", "middleband", "lowerband", "ht_trendline", "kama10", "kama20", "kama30", "sar",
    "trima5", "trima10", "trima20", "adx5", "adx10", "adx20", "apo", "cci5", "cci10", "cci15",
    "macd510", "macd520", "macd1020", "macd1520", "macd1226", "mom10", "mom15", "mom20",
    "roc5", "roc10", "roc20", "pro", "rsi14", "rsi8", "slowk", "slowd", "fastk", "fastd",
    "fastksr", "fastdsr", "ultosc", "willr", "atr", "trange", "typprice", "ht_dcperiod", "beta",
]
_DOUBLES = BAR_LAYOUT[2:]


def _missing_sql(c: str) -> str:
    if c in _DOUBLES:
        return f"(CASE WHEN {c} IS NULL OR lower(CAST({c} AS VARCHAR)) = 'nan' THEN 1 ELSE 0 END)"
    return f"(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END)"


# Shape, missing cells, duplicate rows and time range.
BAR_QUALITY_PROFILE_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS n_rows,
       CAST({len(BAR_LAYOUT)} AS INTEGER) AS n_cols,
       CAST(sum({' + '.join(_missing_sql(c) for c in BAR_LAYOUT)}) AS BIGINT) AS n_missing,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM minute_bars)) AS BIGINT) AS n_duplicates,
       min(date) AS min_date,
       max(date) AS max_date
FROM minute_bars
"""

# Position, name, type and filled cells of every column.
COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT CAST({i + 1} AS INTEGER) AS position, '{c}' AS name, "
    f"'{'string' if c == 'stock' else 'timestamp' if c == 'date' else 'double'}' AS type, "
    f"CAST(count(*) - sum({_missing_sql(c)}) AS BIGINT) AS non_null FROM minute_bars"
    for i, c in enumerate(BAR_LAYOUT)
)

# Rounded summary statistics of the price and volume columns.
PRICE_DESCRIBE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS "column", CAST(count(v) AS BIGINT) AS count, round_even(avg(v), 0) AS mean,
       round_even(stddev_samp(v), 0) AS std, round_even(min(v), 0) AS min,
       round_even(quantile_cont(v, 0.25), 0) AS p25, round_even(quantile_cont(v, 0.5), 0) AS p50,
       round_even(quantile_cont(v, 0.75), 0) AS p75, round_even(max(v), 0) AS max
FROM (SELECT CASE WHEN lower(CAST({c} AS VARCHAR)) = 'nan' THEN NULL ELSE {c} END AS v FROM minute_bars)"""
    for c in PRICE_COLUMNS
)

# Distinct rows with their number of copies.
BAR_DEDUP_SQL = f"""
SELECT stock, date, close, count(*) AS copies
FROM minute_bars GROUP BY {', '.join(BAR_LAYOUT)}
"""

# Hourly bars from distinct minute rows.
BAR_RESAMPLE_SQL = """
WITH d AS (
    SELECT DISTINCT * FROM minute_bars WHERE date IS NOT NULL
), v AS (
    SELECT stock, date, timezone('UTC', date_trunc('hour', timezone('UTC', date))) AS hour,
           CASE WHEN lower(CAST(open AS VARCHAR)) = 'nan' THEN NULL ELSE open END AS open,
           CASE WHEN lower(CAST(high AS VARCHAR)) = 'nan' THEN NULL ELSE high END AS high,
           CASE WHEN lower(CAST(low AS VARCHAR)) = 'nan' THEN NULL ELSE low END AS low,
           CASE WHEN lower(CAST(close AS VARCHAR)) = 'nan' THEN NULL ELSE close END AS close,
           CASE WHEN lower(CAST(volume AS VARCHAR)) = 'nan' THEN NULL ELSE volume END AS volume
    FROM d
), m AS (
    SELECT stock, hour, date, min(open) AS open, max(high) AS high, min(low) AS low,
           min(close) AS close, sum(volume) AS volume
    FROM v GROUP BY stock, hour, date
)
SELECT stock, hour,
       arg_min(open, date) FILTER (WHERE open IS NOT NULL) AS open,
       max(high) AS high, min(low) AS low,
       arg_max(close, date) FILTER (WHERE close IS NOT NULL) AS close,
       sum(volume) AS volume,
       count(*) AS n_bars
FROM m GROUP BY stock, hour
"""

# Bars from the report start on.
BARS_SINCE_SQL = """
SELECT stock, date, close FROM minute_bars WHERE date >= TIMESTAMPTZ '2020-01-01 00:00:00+00'
"""

# All bars of the stock with the most rows.
STOCK_BARS_SQL = """
SELECT stock, date, open, high, low, close, volume FROM minute_bars
WHERE stock = (SELECT stock FROM minute_bars GROUP BY stock ORDER BY count(*) DESC, stock LIMIT 1)
"""

# Bars without the index series.
EXCLUDE_SYMBOLS_SQL = """
SELECT stock, date, close FROM minute_bars WHERE stock NOT IN ('IDX COMPOSITE', 'IDX BANKS')
"""

# Mean close per stock and minute since the report start.
TREND_SERIES_SQL = """
SELECT stock, date, avg(close) AS close FROM minute_bars
WHERE date >= TIMESTAMPTZ '2020-01-01 00:00:00+00' AND close IS NOT NULL AND NOT lower(CAST(close AS VARCHAR)) = 'nan'
GROUP BY stock, date
"""

# Earliest, latest and 70%-of-span cut.
SPLIT_POINT_SQL = """
SELECT min(date) AS min_date, max(date) AS max_date,
       timezone('UTC', make_timestamp(epoch_us(min(date))
           + CAST(round((epoch_us(max(date)) - epoch_us(min(date))) * 0.7) AS BIGINT)))
           AS split_date
FROM minute_bars WHERE date IS NOT NULL
"""

# Train/test label per bar.
TIME_SPLIT_SQL = """
WITH c AS (
    SELECT timezone('UTC', make_timestamp(epoch_us(min(date))
           + CAST(round((epoch_us(max(date)) - epoch_us(min(date))) * 0.7) AS BIGINT)))
               AS cut
    FROM minute_bars WHERE date IS NOT NULL
)
SELECT stock, date, CASE WHEN date < (SELECT cut FROM c) THEN 'train' ELSE 'test' END AS split
FROM minute_bars WHERE date IS NOT NULL
"""

# Auto-binned histogram of closes since the report start.
CLOSE_HISTOGRAM_SQL = """
WITH v AS (
    SELECT close AS v FROM minute_bars
    WHERE date >= TIMESTAMPTZ '2020-01-01 00:00:00+00' AND close IS NOT NULL AND NOT lower(CAST(close AS VARCHAR)) = 'nan'
), s AS (
    SELECT count(*)::DOUBLE AS n, min(v) AS lo, max(v) - min(v) AS r,
           quantile_cont(v, 0.75) - quantile_cont(v, 0.25) AS iqr FROM v
), k AS (
    SELECT lo, r, CASE WHEN r = 0 THEN 1 ELSE CAST(ceil(r / least(r / (log2(n) + 1),
           greatest(2 * iqr / pow(n, 1.0 / 3), r / (2 * sqrt(n))))) AS INTEGER) END AS k FROM s WHERE n > 0
), b AS (
    SELECT CASE WHEN r = 0 THEN 1
                ELSE least(k, greatest(1, CAST(floor((v - lo) / r * k) AS INTEGER) + 1)) END AS g, v, lo, r, k
    FROM v, k
), fixed AS (
    SELECT CASE WHEN g > 1 AND v < lo + (g - 1) * r / k THEN g - 1
                WHEN g < k AND v >= lo + g * r / k THEN g + 1 ELSE g END AS bin FROM b
), bins AS (
    SELECT CAST(i AS INTEGER) AS bin, lo + (i - 1) * r / k AS lo, lo + i * r / k AS hi
    FROM k, range(1, k + 1) t(i)
)
SELECT bins.bin, bins.lo, bins.hi, CAST(count(fixed.bin) AS BIGINT) AS n
FROM bins LEFT JOIN fixed ON bins.bin = fixed.bin
GROUP BY bins.bin, bins.lo, bins.hi
"""

# DuckDB folds isnan() away using Parquet min/max statistics (which omit
# NaN), so the SQL above tests for NaN through its text form instead.

# The model's feature slots: every column but stock, date and close, in order.
FEATURE_COLUMNS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY ordinal_position) - 1 AS INTEGER) AS slot, column_name AS feature
FROM information_schema.columns
WHERE table_name = 'minute_bars' AND column_name NOT IN ('stock', 'date', 'close')
"""

# Session minutes with and without a bar per stock and day.
BAR_GAPS_SQL = """
WITH m AS (
    SELECT DISTINCT stock, CAST(timezone('UTC', date) AS DATE) AS day, date_trunc('minute', date) AS minute,
           hour(timezone('UTC', date)) * 60 + minute(timezone('UTC', date)) BETWEEN 570 AND 959 AS s
    FROM minute_bars WHERE date IS NOT NULL
)
SELECT stock, day, CAST(count(*) FILTER (WHERE s) AS BIGINT) AS n_bars,
       CAST(390 - count(*) FILTER (WHERE s) AS BIGINT) AS n_missing,
       CAST(count(*) FILTER (WHERE NOT s) AS BIGINT) AS n_outside,
       min(minute) AS first_bar, max(minute) AS last_bar
FROM m GROUP BY stock, day
"""

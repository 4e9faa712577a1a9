"""Vendor data against our own: stored indicators against recomputed ones, and vendor
bars against bars built from trades."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.operators.bars import OHLCV_BARS_SQL
from tickloom.plans.indicator_table import INDICATOR_COLUMNS, indicator_bars
from tickloom.plans.tick_indicators import tick_bars
from tickloom.session import work_dir
from tickloom.sources.tables import read_table

PRICES = ["open", "high", "low", "close", "volume"]
#: Indicators whose published definitions leave room for interpretation.
LOOSELY_DEFINED = ["sar", "ht_dcperiod", "ht_trendline"]


def number(name: str) -> Column:
    """A column with NaN read as null."""
    return F.nanvl(F.col(name).cast("double"), F.lit(None).cast("double"))


def distinct_bars(bars: DataFrame, columns: list[str]) -> DataFrame:
    """One row per stock and date, which copies share; NaN becomes null."""
    return bars.select("stock", "date", *[number(c).alias(c) for c in columns]).dropDuplicates(["stock", "date"])


def compare_indicators(bars: DataFrame) -> DataFrame:
    """Distance of the stored indicators from those recomputed from the same bars.

    ``bars`` has the 60 columns of the vendor's table. Bars without high, low or close are
    left out. For each stock and indicator: ``n`` (bars with both values), ``mean_abs_diff`` and ``drift``
    (that over the mean size of the recomputed value; null if it is 0). All 53 are compared in one aggregate.
    """
    own = distinct_bars(bars, PRICES + INDICATOR_COLUMNS).where("high is not null and low is not null and close is not null")
    stored = own.select("stock", "date", F.struct(*INDICATOR_COLUMNS).alias("stored"))
    both = indicator_bars(own, key="stock").join(stored, ["stock", "date"])
    measures = []
    for name in INDICATOR_COLUMNS:
        ours, theirs = F.col(name), F.col(f"stored.{name}")
        known = ours.isNotNull() & theirs.isNotNull()
        measures.append(F.struct(
            F.lit(name).alias("indicator"), F.count_if(known).alias("n"), F.avg(F.abs(theirs - ours)).alias("mean_abs_diff"),
            F.avg(F.when(known, F.abs(ours))).alias("size")))
    rows = both.groupBy("stock").agg(F.array(*measures).alias("rows")).select("stock", F.inline("rows"))
    drift = F.when(F.col("size") != 0, F.col("mean_abs_diff") / F.col("size"))
    return rows.select("stock", "indicator", "n", "mean_abs_diff", drift.alias("drift"))


def indicator_drift(spark: SparkSession, base_dir: str, dest: str | None = None) -> DataFrame:
    """Flag vendor indicators that follow other parameters than ours.

    The comparison of all 53 is stored at ``dest``; returned are those with one accepted definition."""
    dest = dest or work_dir(spark, "indicator-drift")
    compare_indicators(read_table(spark, base_dir, "bar_history")).write.mode("overwrite").parquet(dest)
    return spark.read.parquet(dest).where(~F.col("indicator").isin(LOOSELY_DEFINED))


def compare_bars(vendor: DataFrame, ticks: DataFrame) -> DataFrame:
    """Vendor bars minus tick bars, per ticker and minute found in either.

    ``source`` tells where the bar exists: 'both', 'vendor' or 'ticks'. A difference is null unless both have the value."""
    theirs = distinct_bars(vendor, PRICES).withColumn("in_vendor", F.lit(True)).alias("v")
    ours = ticks.select("symbol", "date", *PRICES).withColumn("in_ticks", F.lit(True)).alias("t")
    same = (F.col("v.stock") == F.col("t.symbol")) & (F.col("v.date") == F.col("t.date"))
    source = F.when(F.col("in_ticks").isNull(), "vendor").when(F.col("in_vendor").isNull(), "ticks").otherwise("both")
    return theirs.join(ours, same, "full").select(
        F.coalesce("symbol", "stock").alias("symbol"), F.coalesce("t.date", "v.date").alias("date"), source.alias("source"),
        *[(F.col(f"v.{c}") - F.col(f"t.{c}")).alias(f"d_{c}") for c in PRICES])


def vendor_vs_tick_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where the vendor's minute bars and those from the trade feed differ."""
    return compare_bars(read_table(spark, base_dir, "vendor_bars"), tick_bars(spark, base_dir))


# Vendor and tick bars compared, in DuckDB over the stored tables.
VENDOR_VS_TICK_BARS_SQL = f"""
WITH t AS ({OHLCV_BARS_SQL}),
v AS (
    SELECT DISTINCT stock, date, CASE WHEN isfinite(open) THEN open END AS open, CASE WHEN isfinite(high) THEN high END AS high,
           CASE WHEN isfinite(low) THEN low END AS low, CASE WHEN isfinite(close) THEN close END AS close,
           CASE WHEN isfinite(volume) THEN volume END AS volume
    FROM vendor_bars
)
SELECT coalesce(t.symbol, v.stock) AS symbol, coalesce(t.date, v.date) AS date,
       CASE WHEN t.symbol IS NULL THEN 'vendor' WHEN v.stock IS NULL THEN 'ticks' ELSE 'both' END AS source,
       v.open - t.open AS d_open, v.high - t.high AS d_high, v.low - t.low AS d_low, v.close - t.close AS d_close,
       v.volume - t.volume AS d_volume
FROM t FULL JOIN v ON v.stock = t.symbol AND v.date = t.date
"""

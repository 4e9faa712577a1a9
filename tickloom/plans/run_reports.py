"""Reports over stored model runs: importances, rankings, forecast errors,
fit quality and the chart tables built from them.

``run_importances`` has one row per run and feature slot; ``forecasts`` one
row per scored bar (with occasional repeats and revised bars).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.functions.timeutil import utc_trunc
from tickloom.operators import histogram
from tickloom.sources.tables import read_table


def importances(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "run_importances")


def forecasts(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "forecasts")


def named_importances(imp: DataFrame, places: int = 5) -> DataFrame:
    """Drop exact zeros, then round half-even (a tiny value survives as 0.0)."""
    return imp.where(F.col("importance") != 0).select(
        "run_id", "slot", "feature", F.bround("importance", places).alias("importance"))


def rank_by_importance(imp: DataFrame) -> DataFrame:
    """rank 1..n per run by importance, descending; ties to the lower slot.

    The window partitions by run, so each partition holds one run's slots.
    """
    w = Window.partitionBy("run_id").orderBy(F.desc("importance"), F.asc("slot"))
    return imp.withColumn("rank", F.row_number().over(w).cast("int"))


def feature_importances(spark: SparkSession, base_dir: str) -> DataFrame:
    return named_importances(importances(spark, base_dir))


def rank_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return rank_by_importance(importances(spark, base_dir)).select(
        "run_id", "rank", "slot", "feature", "importance")


def importance_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return rank_by_importance(feature_importances(spark, base_dir)).select(
        "run_id", "rank", "feature", "importance")


def top_features(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    return importance_report(spark, base_dir).where(F.col("rank") <= k)


def with_abs_error(fc: DataFrame) -> DataFrame:
    return fc.withColumn("abs_error", F.abs(F.col("close") - F.col("prediction")))


def forecast_errors(spark: SparkSession, base_dir: str) -> DataFrame:
    return with_abs_error(forecasts(spark, base_dir)).select(
        "run_id", "stock", "date", "close", "prediction", "abs_error")


def actual_vs_predicted(spark: SparkSession, base_dir: str, grain: str | None = None) -> DataFrame:
    """Mean actual and predicted close per run, stock and time (or ``grain``)."""
    fc = forecasts(spark, base_dir)
    if grain:
        fc = fc.withColumn("date", utc_trunc(grain, "date"))
    return fc.groupBy("run_id", "stock", "date").agg(
        F.avg("close").alias("close"), F.avg("prediction").alias("prediction"))


def forecast_stocks(spark: SparkSession, base_dir: str) -> DataFrame:
    return forecasts(spark, base_dir).groupBy("stock").agg(F.count(F.lit(1)).alias("n_rows"))


def usable_forecasts(fc: DataFrame) -> DataFrame:
    ok = (F.col("close").isNotNull() & F.col("prediction").isNotNull()
          & ~F.isnan("close") & ~F.isnan("prediction"))
    return fc.where(ok)


def fit_quality(scored: DataFrame, keys: list[str], label: str = "close",
                prediction: str = "prediction") -> DataFrame:
    """n, r2, rmse, mae per group in a single aggregate.

    r2 = 1 - SSE / SST with SST taken around the group's own mean; it is
    null when SST is 0 (a constant label).
    """
    e = F.col(label) - F.col(prediction)
    stats = scored.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(e * e).alias("_sse"),
        F.avg(F.abs(e)).alias("mae"),
        (F.var_pop(label) * F.count(F.lit(1))).alias("_sst"),
    )
    r2 = F.when(F.col("_sst") != 0, 1.0 - F.col("_sse") / F.col("_sst"))
    rmse = F.sqrt(F.col("_sse") / F.col("n"))
    return stats.select(*keys, F.col("n").cast("bigint"), r2.alias("r2"), rmse.alias("rmse"), "mae")


def regression_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    return fit_quality(usable_forecasts(forecasts(spark, base_dir)), ["run_id"])


def regression_metrics_by_stock(spark: SparkSession, base_dir: str) -> DataFrame:
    return fit_quality(usable_forecasts(forecasts(spark, base_dir)), ["run_id", "stock"])


def run_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every pair of runs on the bars that both scored: mean errors, and who was closer how often.

    A bar is a stock, date and close. A run that predicted it more than once counts with the mean of its
    different predictions. A bar's runs meet in one row, so pairs cost no join."""
    bar = ["stock", "date", "close"]
    told = F.array_sort(F.collect_set("prediction"))
    mean = F.aggregate(told, F.lit(0.0), lambda total, x: total + x) / F.size(told)
    errors = usable_forecasts(forecasts(spark, base_dir)).groupBy("run_id", *bar).agg(mean.alias("told")) \
        .select("run_id", *bar, F.abs(F.col("close") - F.col("told")).alias("error"))
    runs = errors.groupBy(*bar).agg(F.collect_list(F.struct("run_id", "error")).alias("runs")).select("runs", F.explode("runs").alias("a"))
    pairs = runs.select("a", F.explode(F.filter("runs", lambda b: b["run_id"] > F.col("a.run_id"))).alias("b"))
    return pairs.groupBy(F.col("a.run_id").alias("run_a"), F.col("b.run_id").alias("run_b")).agg(
        F.count("*").alias("n_bars"), F.avg("a.error").alias("mae_a"), F.avg("b.error").alias("mae_b"),
        F.count_if(F.col("a.error") < F.col("b.error")).alias("a_closer"), F.count_if(F.col("b.error") < F.col("a.error")).alias("b_closer"))


RUN_COMPARISON_SQL = """
WITH e AS (
    SELECT run_id, stock, date, close, abs(close - avg(DISTINCT prediction)) AS error
    FROM forecasts WHERE isfinite(close) AND isfinite(prediction)
    GROUP BY run_id, stock, date, close
)
SELECT a.run_id AS run_a, b.run_id AS run_b, count(*) AS n_bars, avg(a.error) AS mae_a, avg(b.error) AS mae_b,
       count(*) FILTER (a.error < b.error) AS a_closer, count(*) FILTER (b.error < a.error) AS b_closer
FROM e a JOIN e b ON a.stock = b.stock AND a.date = b.date AND a.close = b.close AND a.run_id < b.run_id
GROUP BY ALL
"""


def error_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Auto-binned histogram of absolute forecast errors per run."""
    fc = forecasts(spark, base_dir).where(F.col("close").isNotNull() & F.col("prediction").isNotNull())
    values = fc.select("run_id", F.abs(F.col("close") - F.col("prediction")).alias("v")).where(~F.isnan("v"))
    return histogram.auto_histogram(values, ["run_id"]).select("run_id", "bin", "lo", "hi", "n")


# ---------------------------------------------------------------------------
# DuckDB SQL stating the same results, over views run_importances and forecasts.

# Non-zero importances rounded half-even to five places.
FEATURE_IMPORTANCES_SQL = """
SELECT run_id, slot, feature, round_even(importance, 5) AS importance
FROM run_importances WHERE importance <> 0
"""

# Every slot ranked by raw importance.
RANK_FEATURES_SQL = """
SELECT run_id,
       CAST(row_number() OVER (PARTITION BY run_id ORDER BY importance DESC, slot) AS INTEGER) AS rank,
       slot, feature, importance
FROM run_importances
"""

# Non-zero rounded importances ranked for the chart.
IMPORTANCE_REPORT_SQL = """
WITH f AS (SELECT run_id, slot, feature, round_even(importance, 5) AS importance
           FROM run_importances WHERE importance <> 0)
SELECT run_id,
       CAST(row_number() OVER (PARTITION BY run_id ORDER BY importance DESC, slot) AS INTEGER) AS rank,
       feature, importance
FROM f
"""

# The ten best features of each run.
TOP_FEATURES_SQL = f"""
SELECT * FROM ({IMPORTANCE_REPORT_SQL}) WHERE rank <= 10
"""

# Absolute error of every stored forecast.
ABS_ERROR_SQL = """
SELECT run_id, stock, date, close, prediction, abs(close - prediction) AS abs_error FROM forecasts
"""

# Mean actual and predicted close per run, stock and time.
ACTUAL_VS_PREDICTED_SQL = """
SELECT run_id, stock, date, avg(close) AS close, avg(prediction) AS prediction
FROM forecasts GROUP BY run_id, stock, date
"""

# Forecast rows per stock.
DISTINCT_SYMBOLS_SQL = """
SELECT stock, count(*) AS n_rows FROM forecasts GROUP BY stock
"""

_USABLE = """
SELECT * FROM forecasts
WHERE close IS NOT NULL AND prediction IS NOT NULL AND NOT lower(CAST(close AS VARCHAR)) = 'nan' AND NOT lower(CAST(prediction AS VARCHAR)) = 'nan'
"""


def _metrics_sql(keys: str) -> str:
    return f"""
WITH u AS ({_USABLE}), m AS (SELECT {keys}, avg(close) AS mc FROM u GROUP BY {keys})
SELECT {keys}, count(*) AS n,
       CASE WHEN sum((close - mc) * (close - mc)) = 0 THEN NULL
            ELSE 1 - sum((close - prediction) * (close - prediction)) / sum((close - mc) * (close - mc)) END AS r2,
       sqrt(avg((close - prediction) * (close - prediction))) AS rmse,
       avg(abs(close - prediction)) AS mae
FROM u JOIN m USING ({keys}) GROUP BY {keys}
"""


# Pooled fit quality per run.
REGRESSION_METRICS_SQL = _metrics_sql("run_id")

# Fit quality per run and stock.
REGRESSION_METRICS_BY_STOCK_SQL = _metrics_sql("run_id, stock")

# Auto-binned histogram of absolute errors per run.
ERROR_HISTOGRAM_SQL = """
WITH v AS (
    SELECT run_id, abs(close - prediction) AS v FROM forecasts
    WHERE close IS NOT NULL AND prediction IS NOT NULL AND NOT lower(CAST(abs(close - prediction) AS VARCHAR)) = 'nan'
), s AS (
    SELECT run_id, count(*)::DOUBLE AS n, min(v) AS lo, max(v) - min(v) AS r,
           quantile_cont(v, 0.75) - quantile_cont(v, 0.25) AS iqr FROM v GROUP BY run_id
), k AS (
    SELECT run_id, lo, r, CASE WHEN r = 0 THEN 1 ELSE CAST(ceil(r / least(r / (log2(n) + 1),
           greatest(2 * iqr / pow(n, 1.0 / 3), r / (2 * sqrt(n))))) AS INTEGER) END AS k FROM s
), b AS (
    SELECT v.run_id, v.v, k.lo, k.r, k.k,
           CASE WHEN k.r = 0 THEN 1
                ELSE least(k.k, greatest(1, CAST(floor((v.v - k.lo) / k.r * k.k) AS INTEGER) + 1)) END AS g
    FROM v JOIN k USING (run_id)
), fixed AS (
    SELECT run_id, CASE WHEN g > 1 AND v < lo + (g - 1) * r / k THEN g - 1
                        WHEN g < k AND v >= lo + g * r / k THEN g + 1 ELSE g END AS bin FROM b
), bins AS (
    SELECT run_id, CAST(i AS INTEGER) AS bin, lo + (i - 1) * r / k AS lo, lo + i * r / k AS hi
    FROM k, range(1, k + 1) t(i)
)
SELECT bins.run_id, bins.bin, bins.lo, bins.hi, CAST(count(fixed.bin) AS BIGINT) AS n
FROM bins LEFT JOIN fixed ON bins.run_id = fixed.run_id AND bins.bin = fixed.bin
GROUP BY bins.run_id, bins.bin, bins.lo, bins.hi
"""

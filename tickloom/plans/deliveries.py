"""Recurring jobs on what vendors deliver: scoring new archives, and applying bars to a stored table.

Both write whole partitions, each of which Spark puts in place at once. So a job that
stops midway leaves every partition old or new, and running it again completes the rest.
"""

from __future__ import annotations

from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.timeutil import utc_date
from tickloom.operators.bars import OHLCV_BARS_SQL
from tickloom.plans.bar_comparisons import PRICES, distinct_bars
from tickloom.plans.features import LABEL, assemble_features, feature_table, slot_names, store_feature_table
from tickloom.plans.forest import run_pooled_forest, with_vector
from tickloom.plans.ingest import stock_archives
from tickloom.plans.tick_indicators import tick_bars
from tickloom.session import work_dir
from tickloom.sources import archives as arc
from tickloom.sources import vendor_csv
from tickloom.sources.tables import read_table

SCORES = "stock string, date timestamp, close double, prediction double, archive_id bigint"
STORED_BARS = "symbol string, date timestamp, open double, high double, low double, close double, volume double, action string, day date"


def write_partitions(rows: DataFrame, path: str, by: str) -> None:
    """Put the partitions that ``rows`` hold in place of those at ``path``; others stay."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(by).parquet(path)


def score_new_archives(archives: DataFrame, names: list[str], model_path: str | None, scores_path: str) -> DataFrame:
    """Score the bars of archives that ``scores_path`` doesn't hold yet, and return all scores.

    A bar needs its date and all features; its close may be missing. Without a stored model predictions are null."""
    spark = archives.sparkSession
    spark.createDataFrame([], SCORES).write.mode("append").partitionBy("archive_id").parquet(scores_path)  # for the first run to read
    stored = spark.read.schema(SCORES).parquet(scores_path)
    new = archives.join(stored.select("archive_id").distinct(), "archive_id", "left_anti")
    bars = vendor_csv.merge_by_header(arc.stock_file_lines(new), keep=["archive_id"])
    # The close is no feature: any number in its place lets a bar without one pass.
    rows = assemble_features(bars.withColumn("any", F.lit(0.0)), names, keys=("archive_id", "date", "stock", LABEL), label="any")
    if model_path is None:
        scored = rows.withColumn("prediction", F.lit(None).cast("double"))
    else:
        scored = RandomForestRegressionModel.load(model_path).transform(with_vector(rows))
    write_partitions(scored.select("stock", "date", LABEL, "prediction", "archive_id"), scores_path, "archive_id")
    return spark.read.schema(SCORES).parquet(scores_path).select("archive_id", "stock", "date", LABEL, "prediction")


def archive_scoring(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Train and store the close forest, then score every stored archive that ``out_dir`` has no scores of."""
    out_dir = out_dir or work_dir(spark, "archive-scoring")
    features = store_feature_table(feature_table(spark, base_dir), f"{out_dir}/features")
    model = run_pooled_forest(features, out_dir=out_dir)["model"]
    if model:
        model.write().overwrite().save(f"{out_dir}/model")
    return score_new_archives(stock_archives(spark, base_dir), slot_names(features), f"{out_dir}/model" if model else None, f"{out_dir}/scores")


def store_bars(bars: DataFrame, path: str) -> None:
    """Store bars by day, as the table that deliveries are applied to."""
    rows = bars.select("symbol", "date", *PRICES, F.lit("kept").alias("action"), utc_date("date").alias("day"))
    rows.repartition("day").write.partitionBy("day").parquet(path)


def apply_delivery(delivery: DataFrame, path: str) -> DataFrame:
    """Replace stored bars by delivered ones of the same ticker and minute, and insert the others.

    A delivered bar needs all four prices. Only days with a delivered bar are written anew. ``action``
    tells 'replaced', 'inserted' and 'kept' bars apart, and stays the same if the delivery comes again."""
    spark = delivery.sparkSession
    new = distinct_bars(delivery, PRICES).where("open is not null and high is not null and low is not null and close is not null") \
        .withColumn("day", utc_date("date"))
    stored = spark.read.schema(STORED_BARS).parquet(path)
    touched = stored.join(new.select("day").distinct(), "day", "left_semi").alias("old")
    same = (F.col("old.symbol") == F.col("new.stock")) & (F.col("old.date") == F.col("new.date")) & (F.col("old.day") == F.col("new.day"))
    delivered = F.col("new.stock").isNotNull()
    action = (F.when(~delivered, F.col("old.action")).when(F.col("old.symbol").isNull() | (F.col("old.action") == "inserted"), "inserted")
              .otherwise("replaced"))
    merged = touched.join(new.alias("new"), same, "full").select(
        F.coalesce("old.symbol", "new.stock").alias("symbol"), F.coalesce("old.date", "new.date").alias("date"),
        *[F.when(delivered, F.col(f"new.{c}")).otherwise(F.col(f"old.{c}")).alias(c) for c in PRICES],
        action.alias("action"), F.coalesce("old.day", "new.day").alias("day"))
    write_partitions(merged.repartition("day"), path, "day")
    return spark.read.schema(STORED_BARS).parquet(path).drop("day")


def bar_upsert(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """Store the bars built from trades, then apply the vendor's bars to them."""
    path = path or work_dir(spark, "bars-by-day")
    store_bars(tick_bars(spark, base_dir), path)
    return apply_delivery(read_table(spark, base_dir, "vendor_bars"), path)


# The bar table after the delivery, in DuckDB over the stored tables.
BAR_UPSERT_SQL = f"""
WITH t AS ({OHLCV_BARS_SQL}),
v AS (
    SELECT DISTINCT stock, date, open, high, low, close, CASE WHEN isfinite(volume) THEN volume END AS volume
    FROM vendor_bars
    WHERE isfinite(open + high + low + close)
)
SELECT coalesce(t.symbol, v.stock) AS symbol, coalesce(t.date, v.date) AS date,
       coalesce(v.open, t.open) AS open, coalesce(v.high, t.high) AS high, coalesce(v.low, t.low) AS low,
       coalesce(v.close, t.close) AS close, CASE WHEN v.stock IS NULL THEN t.volume ELSE v.volume END AS volume,
       CASE WHEN v.stock IS NULL THEN 'kept' WHEN t.symbol IS NULL THEN 'inserted' ELSE 'replaced' END AS action
FROM t FULL JOIN v ON v.stock = t.symbol AND v.date = t.date
"""

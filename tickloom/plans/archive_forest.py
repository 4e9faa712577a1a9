"""From uploaded archives to two scored forests, as one job that can be resumed.

The stages write to fixed places under one folder:

* ``files``: the archive members, with a report of what became of each;
* ``bars``: the merged, typed bars of all stock files;
* ``features``: complete bars with their 57 features, slot names in the metadata;
* ``all`` and ``top10``: predictions, named importances and the measures of the
  forest on all features and of the one on the ten best.

Spark marks a table that was written whole. A stage whose table is marked is
read, not run again, so a job that failed goes on from its last whole stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tickloom.plans.features import assemble_features
from tickloom.plans.forest import feature_subset, run_pooled_forest, select_top
from tickloom.plans.ingest import archive_extract, merge_extracted_files
from tickloom.session import work_dir

MEASURES = ("model string, features array<string>, split_date timestamp, n_train bigint, n_test bigint, "
            "r2 double, rmse double, mae double")


def stored_once(spark: SparkSession, path: str, build: Callable[[], DataFrame]) -> DataFrame:
    """The table at ``path``, built and written only if it isn't there as a whole."""
    mark = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    if not mark.getFileSystem(spark._jsc.hadoopConfiguration()).exists(mark):
        build().write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def forest_measures(name: str, features: DataFrame, out_dir: str) -> DataFrame:
    """Train and score a forest under ``out_dir``; one row of measures."""
    r = run_pooled_forest(features, out_dir=out_dir)
    row = (name, r["names"], r["split_date"], r["n_train"], r["n_test"], r["r2"], r["rmse"], r["mae"])
    return features.sparkSession.createDataFrame([row], MEASURES)


def archive_to_forest(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Expand the stored archives, type their bars, and score a forest on all features and
    one on the ten best. Called again with the ``out_dir`` of a run that failed, it resumes that run."""
    out_dir = (out_dir or work_dir(spark, "archive-forest")).rstrip("/")
    files = f"{out_dir}/files"
    stored_once(spark, f"{out_dir}/report", lambda: archive_extract(spark, base_dir, files))
    bars = stored_once(spark, f"{out_dir}/bars", lambda: merge_extracted_files(spark, files))
    features = stored_once(spark, f"{out_dir}/features", lambda: assemble_features(bars))
    first = stored_once(spark, f"{out_dir}/all/measures", lambda: forest_measures("all", features, f"{out_dir}/all"))

    def on_the_best() -> DataFrame:
        importances = spark.read.parquet(f"{out_dir}/all/importances").orderBy("slot").collect()
        return forest_measures("top10", feature_subset(features, select_top([tuple(row) for row in importances])), f"{out_dir}/top10")

    return first.union(stored_once(spark, f"{out_dir}/top10/measures", on_the_best))

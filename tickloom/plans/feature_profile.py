"""How the model's columns relate: between training and test period, and with each other."""

from __future__ import annotations

import itertools

from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Correlation
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.functions.timeutil import utc_literal
from tickloom.plans.features import LABEL, feature_table, slot_names, store_feature_table
from tickloom.plans.forest import TRAIN_FRACTION, span_cut
from tickloom.session import work_dir

#: Parts into which each column's range is cut, so that no task orders a whole column.
CELLS = 100
#: Correlations smaller than this are rounding, and count as none.
LEAST_CORRELATION = 1e-6


def running_shares(values: DataFrame) -> DataFrame:
    """For each ``column`` and ``value``, the shares of train and test rows up to it.

    ``values`` has ``column``, ``value`` and ``in_train``, and few different columns. Their ranges are cut into cells
    of about equal size; sums run within cells, and start from the sums of the cells before."""
    counts = values.groupBy("column", "value").agg(F.count_if("in_train").alias("train"), F.count_if(~F.col("in_train")).alias("test"))
    cuts = values.groupBy("column").agg(F.percentile_approx("value", [i / CELLS for i in range(1, CELLS)], 10 * CELLS).alias("cuts"))
    placed = counts.join(F.broadcast(cuts), "column").withColumn("cell", F.size(F.filter("cuts", lambda c: c < F.col("value")))).drop("cuts")
    before = Window.partitionBy("column").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    every, within = Window.partitionBy("column"), Window.partitionBy("column", "cell").orderBy("value")
    cells = placed.groupBy("column", "cell").agg(F.sum("train").alias("a"), F.sum("test").alias("b")).select(
        "column", "cell", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before") for c in "ab"],
        *[F.sum(c).over(every).alias(f"{c}_all") for c in "ab"])
    share = lambda count, c: F.try_divide(F.sum(count).over(within) + F.col(f"{c}_before"), F.col(f"{c}_all"))
    return placed.join(F.broadcast(cells), ["column", "cell"]).select(  # CELLS rows a column
        "column", "value", share("train", "a").alias("train_share"), share("test", "b").alias("test_share"))


def feature_shift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per model column, how far test values depart from training values.

    ``ks`` is the largest distance between the two distributions; ``below`` and ``above``
    are the shares of test rows outside the training range, where a forest can't follow."""
    features = store_feature_table(feature_table(spark, base_dir), work_dir(spark, "features"))
    names = [LABEL, *slot_names(features)]
    cut = span_cut(features, TRAIN_FRACTION)[2]
    both = F.concat(F.array(LABEL), "features")
    values = features.select((F.col("date") < utc_literal(cut)).alias("in_train"), F.posexplode(both).alias("i", "x")) \
        .select(F.get(F.lit(names), F.col("i")).alias("column"), (F.col("x") + 0.0).alias("value"), "in_train")
    found = running_shares(values).groupBy("column").agg(
        F.max(F.abs(F.col("train_share") - F.col("test_share"))).alias("ks"),
        F.coalesce(F.max(F.when(F.col("train_share") == 0, F.col("test_share"))), F.lit(0.0)).alias("below"),
        (1 - F.min(F.when(F.col("train_share") == 1, F.col("test_share")))).alias("above"))
    known = found.where("ks is not null")  # without rows on either side there are no shares
    return spark.createDataFrame([(name,) for name in names], "column string").join(known, "column", "left")


def feature_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rank correlation of every pair of the label and the 57 features; null for constant columns."""
    features = store_feature_table(feature_table(spark, base_dir), work_dir(spark, "features"))
    names = slot_names(features)
    order = [*names[:3], LABEL, *names[3:]]  # as the bar table has them
    values = F.transform(F.concat(F.slice("features", 1, 3), F.array(LABEL), F.slice("features", 4, len(names))), lambda x: x + 0.0)
    rho = None
    if not features.isEmpty():
        rho = Correlation.corr(features.select(array_to_vector(values).alias("all")), "all", "spearman").first()[0].toArray()

    def measure(i: int, j: int) -> float | None:
        if rho is None or rho[i, j] != rho[i, j]:
            return None
        return 0.0 if abs(rho[i, j]) < LEAST_CORRELATION else max(-1.0, min(1.0, float(rho[i, j])))

    pairs = [(order[i], order[j], measure(i, j)) for i, j in itertools.combinations(range(len(order)), 2)]
    return spark.createDataFrame(pairs, "column_a string, column_b string, rho double")

"""Data-quality profiles of bar tables: shape, missing cells, duplicates,
per-column fill and summary statistics.

Missing means null, or NaN in a floating column (the convention of the
exploration step). Duplicate rows compare every column with null equal to
null and NaN equal to NaN, which is how Spark groups keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from tickloom.operators.quantiles import exact_quantiles


def is_floating(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, (DoubleType, FloatType))


def is_missing(df: DataFrame, name: str) -> Column:
    col = F.col(name)
    if is_floating(df, name):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def valid_value(df: DataFrame, name: str) -> Column:
    """The column with NaN turned into null."""
    col = F.col(name)
    if is_floating(df, name):
        return F.nanvl(col, F.lit(None).cast("double"))
    return col


def quality_profile(bars: DataFrame, date: str = "date") -> DataFrame:
    """One row: n_rows, n_cols, n_missing, n_duplicates, min_date, max_date.

    One shuffle: rows are grouped by all their columns (exact duplicates
    collapse map side), and the per-group counts feed a single global
    aggregate.
    """
    names = bars.columns
    missing = sum((F.when(is_missing(bars, c), 1).otherwise(0) for c in names), F.lit(0))
    grouped = (
        bars.withColumn("_missing", missing)
        .groupBy(*names, "_missing")
        .agg(F.count(F.lit(1)).alias("_copies"))
    )
    return grouped.agg(
        F.sum("_copies").cast("bigint").alias("n_rows"),
        F.lit(len(names)).cast("int").alias("n_cols"),
        F.coalesce(F.sum(F.col("_missing") * F.col("_copies")), F.lit(0)).cast("bigint").alias("n_missing"),
        F.coalesce(F.sum(F.col("_copies") - 1), F.lit(0)).cast("bigint").alias("n_duplicates"),
        F.min(date).alias("min_date"),
        F.max(date).alias("max_date"),
    )


def column_profile(df: DataFrame) -> DataFrame:
    """One row per column: position (1-based), name, type, non_null.

    A single aggregate counts the filled cells of every column; the
    schema supplies positions, names and types.
    """
    names = df.columns
    counts = df.agg(*[
        F.count(F.when(~is_missing(df, c), F.lit(1))).alias(f"_n{i}") for i, c in enumerate(names)
    ])
    entries = [
        F.struct(
            F.lit(i + 1).cast("int").alias("position"),
            F.lit(c).alias("name"),
            F.lit(df.schema[c].dataType.simpleString()).alias("type"),
            F.col(f"_n{i}").cast("bigint").alias("non_null"),
        )
        for i, c in enumerate(names)
    ]
    return counts.select(F.inline(F.array(*entries)))


def describe_columns(df: DataFrame, columns: list[str], scale: int = 0) -> DataFrame:
    """count, mean, sample std, min, exact quartiles and max per column.

    Quartiles interpolate linearly between order statistics at q * (n - 1).
    Every statistic except count is rounded half-even to ``scale`` places.
    """
    aggs = []
    for c in columns:
        v = valid_value(df, c)
        aggs += [
            F.count(v).alias(f"{c}__count"),
            F.avg(v).alias(f"{c}__mean"),
            F.stddev_samp(v).alias(f"{c}__std"),
            F.min(v).alias(f"{c}__min"),
            F.max(v).alias(f"{c}__max"),
        ]
    stats = df.agg(*aggs)

    def r(x: Column) -> Column:
        return F.bround(x, scale)

    rows = [
        F.struct(
            F.lit(c).alias("column"),
            F.col(f"{c}__count").cast("bigint").alias("count"),
            r(F.col(f"{c}__mean")).alias("mean"),
            r(F.col(f"{c}__std")).alias("std"),
            r(F.col(f"{c}__min")).alias("min"),
            r(F.col(f"{c}__max")).alias("max"),
        )
        for c in columns
    ]
    cells = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), valid_value(df, c).cast("double").alias("v")) for c in columns
    ]))).where("v is not null")
    quartiles = exact_quantiles(cells, ["column"], "v", [0.25, 0.5, 0.75], few_groups=True).select(
        "column", *[r(F.col("_q")[i]).alias(name) for i, name in enumerate(["p25", "p50", "p75"])])
    return stats.select(F.inline(F.array(*rows))).join(F.broadcast(quartiles), "column", "left").select(
        "column", "count", "mean", "std", "min", "p25", "p50", "p75", "max")


def duplicate_groups(df: DataFrame) -> DataFrame:
    """Distinct rows of df with ``copies``, the number of equal input rows."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))


def approx_quartiles(df: DataFrame, key: str, value: str, accuracy: int = 10000) -> DataFrame:
    """Per key: exact count and approximate 25/50/75% quantiles of value.

    ``percentile_approx`` keeps a bounded sketch per key (rank error at most
    n / accuracy), so a hot key costs no more memory than a quiet one.
    """
    v = valid_value(df, value)
    return (
        df.select(key, v.alias("_v"))
        .where(F.col("_v").isNotNull())
        .groupBy(key)
        .agg(
            F.count("_v").cast("bigint").alias("n"),
            F.percentile_approx("_v", [0.25, 0.5, 0.75], accuracy).alias("_q"),
        )
        .select(key, "n", F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75"))
    )

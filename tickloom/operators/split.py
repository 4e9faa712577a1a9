"""Chronological train/test split: one cut at a fraction of the time span.

The cut is a bounded scalar, computed with one aggregate and inlined as a
literal, so every later filter on it reaches the Parquet scan as a pushed
predicate instead of becoming a join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.timeutil import utc_literal

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def span_cut_micros(lo_us: int, hi_us: int, fraction: float) -> int:
    """lo + fraction * (hi - lo), rounded to the nearest microsecond."""
    return lo_us + int(round((hi_us - lo_us) * fraction))


def micros_to_datetime(us: int) -> dt.datetime:
    """An aware UTC datetime, so Spark reads it as the same instant in any zone."""
    return EPOCH + dt.timedelta(microseconds=us)


def date_range_micros(df: DataFrame, date: str = "date") -> tuple[int | None, int | None]:
    row = df.where(F.col(date).isNotNull()).agg(
        F.min(F.unix_micros(F.col(date))).alias("lo"), F.max(F.unix_micros(F.col(date))).alias("hi")
    ).first()
    return row["lo"], row["hi"]


def split_point(df: DataFrame, fraction: float = 0.7, date: str = "date") -> DataFrame:
    """One row: min_date, max_date and split_date = min + fraction * span."""
    lo = F.min(F.unix_micros(F.col(date)))
    hi = F.max(F.unix_micros(F.col(date)))
    num = int(round(fraction * 1_000_000))
    cut = lo + F.round((hi - lo).cast("decimal(38,0)") * F.lit(num) / F.lit(1_000_000)).cast("bigint")
    return df.where(F.col(date).isNotNull()).agg(
        F.timestamp_micros(lo).alias("min_date"),
        F.timestamp_micros(hi).alias("max_date"),
        F.timestamp_micros(cut).alias("split_date"),
    )


def split_cut(df: DataFrame, fraction: float = 0.7, date: str = "date"):
    """The cut as an aware UTC datetime, or None for input without dates.

    Computed from integer microseconds, so neither the session nor the
    Python process time zone can shift it.
    """
    lo, hi = date_range_micros(df, date)
    return None if lo is None else micros_to_datetime(span_cut_micros(lo, hi, fraction))


def label_split(df: DataFrame, cut, date: str = "date") -> DataFrame:
    """Add ``split``: 'train' strictly before the cut, 'test' at or after it.

    Rows with a null date belong to neither set and are dropped.
    """
    c = utc_literal(cut)
    return df.where(F.col(date).isNotNull()).withColumn(
        "split", F.when(F.col(date) < c, F.lit("train")).otherwise(F.lit("test"))
    )

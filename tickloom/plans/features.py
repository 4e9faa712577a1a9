"""The model's feature table: key, label and 57 feature values per bar.

Features are every bar column except the key columns (stock, date) and the
label (close): open, high, low, volume and the 53 indicators, in table
order. The stored table keeps features as ``array<double>`` with the slot
names in the column's metadata, so any later stage can restart from it and
know which slot is which.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.session import work_dir
from tickloom.sources.tables import read_table

KEY_COLUMNS = ("stock", "date")
LABEL = "close"
SLOT_METADATA_KEY = "feature_slots"


def feature_columns(bars: DataFrame, keys=KEY_COLUMNS, label: str = LABEL) -> list[str]:
    """Every column except the key columns and the label, in table order."""
    return [c for c in bars.columns if c not in keys and c != label]


def _valid(c: str) -> Column:
    return F.col(c).isNotNull() & ~F.isnan(F.col(c))


def assemble_features(bars: DataFrame, names: list[str] | None = None,
                      keys=KEY_COLUMNS, label: str = LABEL) -> DataFrame:
    """stock, date, close and ``features`` for every complete row.

    A row is complete when its date, label and every feature are neither
    null nor NaN (this drops indicator warm-up). Repeated rows are kept.
    """
    names = names or feature_columns(bars, keys, label)
    complete = F.col(keys[1]).isNotNull() & _valid(label)
    for c in names:
        complete = complete & _valid(c)
    packed = F.array(*[F.col(c).cast("double") for c in names]).alias(
        "features", metadata={SLOT_METADATA_KEY: names})
    return bars.where(complete).select(*keys, label, packed)


def slot_names(features: DataFrame, column: str = "features") -> list[str]:
    """Slot names stored in the feature column's metadata."""
    return list(features.schema[column].metadata.get(SLOT_METADATA_KEY, []))


def store_feature_table(features: DataFrame, path: str) -> DataFrame:
    """Write the feature table as Parquet (overwriting) and read it back."""
    features.write.mode("overwrite").parquet(path)
    return features.sparkSession.read.parquet(path)


def feature_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Complete rows of ``minute_bars`` packed into the feature layout."""
    return assemble_features(read_table(spark, base_dir, "minute_bars"))


def stored_feature_table(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """Build, store and restart from the feature table.

    A run replaces the table at ``path``; without one it goes to a new working folder.
    """
    return store_feature_table(feature_table(spark, base_dir), path or work_dir(spark, "features"))

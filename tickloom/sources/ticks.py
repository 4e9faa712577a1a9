"""Trade-feed hygiene: ticker normalisation and re-delivery removal.

The feed re-delivers some messages, either as exact copies or again later
with a later ``received_at``. Every downstream statistic counts a trade once,
using its first delivery.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def normalized_symbol(col: str | Column = "symbol") -> Column:
    """Ticker text trimmed of surrounding white space and upper-cased."""
    c = F.col(col) if isinstance(col, str) else col
    return F.upper(F.btrim(c, F.lit(" \t\n\x0b\f\r")))


def first_deliveries(ticks: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per trade: the values of its first delivery.

    ``symbol`` is normalised and used as a grouping key next to ``tick_id``
    (every delivery of a trade carries the same trade, so both keys agree).
    The remaining ``columns`` are taken from the delivery with the smallest
    ``received_at`` with ``min_by``, whose fixed-width buffers keep the
    aggregation hash based. A partial aggregate runs before the shuffle, so
    exact copies collapse map side. The shuffle is keyed by ``tick_id``,
    which spreads a hot ticker evenly over all partitions.
    """
    columns = columns or ["ts", "price", "size"]
    keyed = ticks.select(
        "tick_id", normalized_symbol("symbol").alias("symbol"), "received_at", *columns
    )
    aggs = [F.min_by(c, "received_at").alias(c) for c in columns]
    aggs.append(F.min("received_at").alias("received_at"))
    return keyed.groupBy("tick_id", "symbol").agg(*aggs)

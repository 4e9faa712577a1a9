"""Moving whole texts between tasks, compressed.

Spark's shuffle compresses quickly but lightly. Texts that must travel to
meet rows about them are packed with Zstandard first, which takes well under
their light form's disk space.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Batches of packed texts are unpacked in slices of about this many bytes.
SLICE_BYTES = 4 << 20


def pack_texts(rows: DataFrame, text: str = "text") -> DataFrame:
    """Replace the text column by ``packed`` (null stays null) and ``n_bytes``."""
    others = [c for c in rows.columns if c != text]
    schema = rows.select(*others).schema.add("packed", "binary").add("n_bytes", "long")

    def pack(batches):
        compress = zstandard.ZstdCompressor(level=3, write_content_size=True).compress
        for batch in batches:
            values = batch.column(len(others)).cast(pa.large_binary())
            packed, sizes = [], []
            for value in values:
                data = value.as_buffer() if value.is_valid else None
                packed.append(None if data is None else compress(data))
                sizes.append(0 if data is None else data.size)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:len(others)], pa.array(packed, pa.binary()), pa.array(sizes, pa.int64())],
                [*others, "packed", "n_bytes"])

    return rows.select(*others, text).mapInArrow(pack, schema)


def unpack_text(packed: bytes | None) -> bytes:
    return b"" if packed is None else zstandard.ZstdDecompressor().decompress(packed)


def by_size(batches, n_bytes: int) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the column numbered ``n_bytes`` sums to a slice's size."""
    for batch in batches:
        total = np.cumsum(batch.column(n_bytes).to_numpy(zero_copy_only=False))
        first = 0
        while first < batch.num_rows:
            before = total[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(total, before + SLICE_BYTES, "right")))
            yield batch.slice(first, last - first)
            first = last


def deal_blocks(rows: DataFrame, group: str, order: list[str], sizes: DataFrame, most: int) -> DataFrame:
    """Give every group tasks in which each pair of its rows meets.

    Adds ``deal``. ``sizes`` has ``group`` and ``size``. A group of size
    ``most`` or less has one deal. A larger one is cut into blocks by a hash
    of the columns ``order``, and each pair of blocks is one deal: rows are copied once
    for every other block, no pair is left out, and a deal holds about
    ``most`` at the most.
    """
    blocks = sizes.where(F.col("size") > most) \
        .select(group, F.ceil(F.col("size") * 2 / most).cast("int").alias("n_blocks"))
    block = F.pmod(F.xxhash64(*order), F.col("n_blocks")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("n_blocks") - 1), lambda b: b != F.col("block"))
    deals = F.when(F.col("n_blocks").isNull(), F.array(F.lit(0))).otherwise(F.transform(
        others, lambda b: F.least(b, "block") * F.col("n_blocks") + F.greatest(b, "block")))
    return (rows.join(blocks, group, "left").withColumn("block", block)
            .withColumn("deal", F.explode(deals)).drop("n_blocks", "block"))

"""Approximate nearest neighbours along space-filling curves.

Vectors are projected onto a few random directions and ordered along a
Hilbert curve through the projected space; vectors close on the curve are
close in that space. Several projections with shifted origins give several
orderings. Spark cuts each into ranges; a query is compared with the ranges
around its own place in every ordering, exactly and on the original vectors,
and the best of all orderings are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.llm.shipping import ship_package
from tickloom.sources.tables import read_table

ORDERINGS = 4
DIRECTIONS = 8
BITS = 5
#: Bits of a place that order the vectors of one cell; cell and hash fit a long.
HASH_BITS = 63 - DIRECTIONS * BITS
#: Vectors in a range, and queries that one task compares with them.
RANGE_VECTORS = 16_384
TASK_QUERIES = 8_192
#: The share of each ordering that a query is compared with. Vectors without
#: any structure need about half for a recall over 0.9; clustered ones less.
COVERED = 0.5


def hilbert_keys(cells: np.ndarray) -> np.ndarray:
    """Places on the Hilbert curve of rows of cell coordinates (0 to 2**BITS - 1).

    From the coarsest bit down, each level's reflections and exchanges of axes
    are undone; Gray decoding then gives the place, whose bits interleave."""
    x = cells.astype(np.int64).T.copy()
    n = len(x)
    bit = 1 << (BITS - 1)
    while bit > 1:
        low = bit - 1
        for i in range(n):
            reflect = (x[i] & bit) != 0
            swap = np.where(reflect, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(reflect, low, swap)
            x[i] ^= swap
        bit >>= 1
    for i in range(1, n):
        x[i] ^= x[i - 1]
    carry = np.zeros_like(x[0])
    for k in range(BITS - 1, 0, -1):
        carry ^= np.where(x[-1] & (1 << k), (1 << k) - 1, 0)
    x ^= carry
    key = np.zeros_like(x[0])
    for k in range(BITS - 1, -1, -1):
        for i in range(n):
            key = (key << 1) | ((x[i] >> k) & 1)
    return key


def curve_places(vectors: np.ndarray, seed: int = 5) -> np.ndarray:
    """The place of each vector in every ordering (vector, ordering)."""
    random = np.random.default_rng(seed)
    lengths = np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-300)
    places = []
    for _ in range(ORDERINGS):
        directions = np.linalg.qr(random.standard_normal((vectors.shape[1], vectors.shape[1])))[0][:, :DIRECTIONS]
        # Unit vectors spread by about 1 / sqrt(n) along a direction: the cells cover four times that.
        spread = (vectors / lengths) @ directions * np.sqrt(vectors.shape[1]) / 8 + 0.5 + random.uniform(-0.06, 0.06, directions.shape[1])
        places.append(hilbert_keys(np.clip(spread * (1 << BITS), 0, (1 << BITS) - 1).astype(np.int64)))
    return np.stack(places, axis=1)


def by_ordering(placed: DataFrame) -> DataFrame:
    """A row for each vector and ordering, with its ``place``.

    Vectors in one cell of the curve follow each other by a hash of their id,
    another one in each ordering, so a crowded cell can be cut into ranges too.
    """
    rows = placed.select("vec_id", "vector", F.posexplode("places").alias("ordering", "cell"))
    within = F.shiftrightunsigned(F.xxhash64("vec_id", "ordering"), 64 - HASH_BITS)
    return rows.withColumn("place", F.shiftleft("cell", HASH_BITS).bitwiseOR(within)).drop("cell")


def range_of_place(rows: DataFrame, n_ranges: int) -> Column:
    """In which of ``n_ranges`` about equal ranges of ``rows`` a place lies: the
    number of cuts below it."""
    cuts = [[] for _ in range(ORDERINGS)]
    if n_ranges > 1:
        shares = [k / n_ranges for k in range(1, n_ranges)]
        for row in rows.groupBy("ordering").agg(F.percentile_approx("place", shares, 10_000).alias("cuts")).collect():
            cuts[row["ordering"]] = row["cuts"]
    return F.size(F.filter(F.lit(cuts).cast("array<array<long>>")[F.col("ordering")], lambda c: c < F.col("place")))


def nearest(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int):
    """For each query, its ``k`` largest inner products: query id, id, score."""
    order = np.argsort(ids, kind="stable")
    vectors, ids = vectors[order], ids[order]
    for at in range(0, len(queries), 128):
        rough = queries[at:at + 128] @ vectors.T
        rough[query_ids[at:at + 128, None] == ids[None, :]] = -np.inf
        least = np.partition(rough, -min(k, len(ids)), axis=1)[:, -min(k, len(ids))]
        for i, row in enumerate(rough):
            # Equal vectors must score equal, so near ties are worked out one by one.
            close = np.flatnonzero((row >= least[i] - 1e-9 * (1 + abs(least[i]))) & (row > -np.inf)) \
                if least[i] > -np.inf else np.flatnonzero(row > -np.inf)
            exact = (vectors[close] * queries[at + i]).sum(axis=1)
            best = np.lexsort((ids[close], -exact))[:k]
            yield np.full(len(best), query_ids[at + i]), ids[close][best], exact[best]


def search(vectors: DataFrame, is_query, k: int = 20, vector: str = "embedding", id_column: str = "vec_id") -> DataFrame:
    """The ``k`` nearest vectors found for each query row, by inner product.

    ``is_query`` is a condition on the column ``vec_id``. Returns ``query_id``,
    ``rank`` (from 1), ``vec_id`` and ``score``, ties going to the smaller id.
    Vectors that are null, zero, of an unusual length, or hold nulls or
    non-finite numbers take no part, nor do rows without an id. Rows that
    repeat an id count as that vector's. Of equal vectors only the ``k`` + 1
    smallest ids can be among anyone's nearest, so the others are left out
    as candidates.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    own = F.col("vector")
    rows = (vectors.select(vectors[id_column].cast("long").alias("vec_id"), vectors[vector].cast("array<double>").alias("vector"))
            .where(F.col("vec_id").isNotNull() & own.isNotNull()
                   & ~F.exists(own, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
                   & F.exists(own, lambda x: x != 0)))
    usual = rows.groupBy(F.size(own).alias("n")).count().orderBy(F.desc("count"), "n").first()
    result = "query_id long, vec_id long, score double"
    if usual is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    n_ranges = -(-usual["count"] // RANGE_VECTORS)
    reach = int(np.ceil(COVERED * n_ranges / 2))

    def place(batches):
        for batch in batches:
            if batch.num_rows:
                values = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(list(curve_places(values)), pa.list_(pa.int64()))], ["vec_id", "vector", "places"])

    placed = rows.where(F.size(own) == usual["n"]).mapInArrow(place, "vec_id long, vector array<double>, places array<long>")
    copies = Window.partitionBy("vector").orderBy("vec_id")
    different = by_ordering(placed.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1))
    in_range = range_of_place(different, n_ranges)
    n_slices = max(1, -(-int(placed.where(is_query).count() * min(1.0, 2 * COVERED)) // TASK_QUERIES))
    candidates = (different.withColumn("range", in_range)
                  .select("ordering", "range", F.explode(F.sequence(F.lit(0), F.lit(n_slices - 1))).alias("slice"),
                          F.lit(False).alias("asks"), "vec_id", "vector"))
    around = F.sequence(F.greatest(F.lit(0), F.col("range") - reach), F.least(F.lit(n_ranges - 1), F.col("range") + reach))
    queries = by_ordering(placed.where(is_query)).withColumn("range", in_range).select(
        "ordering", F.explode(around).alias("range"), F.pmod(F.xxhash64("vec_id"), F.lit(n_slices)).cast("int").alias("slice"),
        F.lit(True).alias("asks"), "vec_id", "vector")

    def compare(table: pa.Table) -> pa.Table:
        asks = table.column("asks").to_numpy()
        ids = table.column("vec_id").to_numpy()
        values = table.column("vector").combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(ids), -1)
        found = list(nearest(values[asks], ids[asks], values[~asks], ids[~asks], k)) if asks.any() and not asks.all() else []
        columns = [np.concatenate([f[c] for f in found]) if found else np.zeros(0) for c in range(3)]
        return pa.table({"query_id": pa.array(columns[0].astype(np.int64)), "vec_id": pa.array(columns[1].astype(np.int64)),
                         "score": pa.array(columns[2].astype(np.float64))})

    found = candidates.union(queries).groupBy("ordering", "range", "slice").applyInArrow(compare, result)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest stored vectors of every twentieth one."""
    return search(read_table(spark, base_dir, "embeddings"), F.col("vec_id") % 20 == 0)

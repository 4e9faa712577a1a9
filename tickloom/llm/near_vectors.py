"""Near-duplicate vectors by iterative quantisation and Hamming tables.

A learned rotation turns vectors so that they lie close to the corners of a
cube, with the variance spread evenly over its axes; the signs of the turned
components are a vector's binary code. Rotations are learned one after
another until codes are long enough. Cut into substrings, the code gives a
vector's keys in several tables: vectors that share a key in any table are
compared by their cosine, on the original components.

How many tables are needed is measured, not assumed: vectors of a sample get
made-up partners at exactly the least cosine, and tables are added until nearly
all of them meet. Longer keys for larger tables keep the number of
unrelated vectors under a key about the same.

Equal vectors are one class, so copies cost nothing. A key that many different
vectors share is cut into blocks, and each pair of blocks is a task of its own.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from tickloom.llm.components import connected_components
from tickloom.llm.shipping import ship_package
from tickloom.session import work_dir
from tickloom.sources.tables import read_table

#: Numbers in the sample of vectors that the rotations are learned from.
SAMPLE_NUMBERS = 1 << 20
ROTATION_STEPS = 30
#: The share of pairs at the least cosine that meet in some table, at least.
LEAST_MET = 0.995
#: Bits of a key at least, and unrelated vectors under one key at most, on average.
KEY_BITS, KEY_VECTORS = 8, 1000
#: Vectors of one key that a task compares with as many others.
BLOCK_VECTORS = 8192
#: Classes with more than one in so many rows are common: there are fewer than that.
COMMON_ONE_IN = 1000


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    """Rows of length 1; scaled first, so that squares neither vanish nor overflow."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def learned_rotation(units: np.ndarray, random: np.random.Generator) -> np.ndarray:
    """A rotation that brings the rows of ``units`` close to corners of the cube.

    From a random start, it alternates between each row's nearest corner and
    the rotation that fits those corners best."""
    rotation = np.linalg.qr(random.standard_normal((units.shape[1],) * 2))[0]
    for _ in range(ROTATION_STEPS):
        corners = np.where(units @ rotation >= 0, 1.0, -1.0)
        left, _, right = np.linalg.svd(corners.T @ units)
        rotation = right.T @ left.T
    return rotation


def table_keys(units: np.ndarray, rotations: np.ndarray, bits: int) -> np.ndarray:
    """Each row's key in every table: ``bits`` signs of turned components each."""
    signs = (units @ rotations >= 0).reshape(len(units), -1, bits)
    return signs @ (1 << np.arange(bits, dtype=np.int64))


def learn_tables(sample: np.ndarray, bits: int, least: float, seed: int = 13) -> np.ndarray:
    """Rotations side by side, ``bits`` columns for each table that is needed."""
    random = np.random.default_rng(seed)
    units = unit_rows(sample)
    own = np.resize(units, (max(len(units), 4000), units.shape[1]))
    aside = random.standard_normal(own.shape)
    aside -= (aside * own).sum(axis=1, keepdims=True) * own
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-9)
    partners = least * own + np.sqrt(1 - least * least) * aside
    rotations = np.zeros((units.shape[1], 0))
    while True:
        rotations = np.hstack([rotations, learned_rotation(units, random)])
        whole = rotations[:, :rotations.shape[1] // bits * bits]
        if whole.shape[1]:
            met = np.logical_or.accumulate(table_keys(own, whole, bits) == table_keys(partners, whole, bits), axis=1)
            enough = np.flatnonzero(met.mean(axis=0) >= LEAST_MET)
            if len(enough):
                return whole[:, :(enough[0] + 1) * bits]


def as_matrix(column) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def compare(vectors: np.ndarray, ids: np.ndarray, copies: np.ndarray, keys: np.ndarray, blocks: np.ndarray,
            table: int, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Links among vectors that share a key in ``table``.

    Returns for each row the number of vectors linked to it (``copies`` each), and the
    smallest id it is connected with. Pairs that already met in an earlier table
    don't count; nor do pairs within a block if rows of two blocks are given.
    """
    order = np.lexsort(keys[:, :table].T) if table else np.arange(len(ids))
    back = np.argsort(order)
    vectors, copies, keys, blocks = vectors[order], copies[order], keys[order], blocks[order]
    by_id = np.sort(ids)
    group = np.searchsorted(by_id, ids[order])
    units, across = unit_rows(vectors), blocks.min() != blocks.max()
    n_links = np.zeros(len(ids), np.int64)
    for at in range(0, len(ids), 256):
        rows = slice(at, at + 256)
        # Rows in order of their earlier keys mostly share them: what met there is left out.
        new = np.ones(len(ids), bool)
        mixed = []
        for k in range(table):
            own = keys[rows, k]
            if (own == own[0]).all():
                new &= keys[:, k] != own[0]
            else:
                mixed.append(k)
        others = np.flatnonzero(new)
        rough = units[rows] @ units[others].T
        near = rough >= least
        for i, j in zip(*np.nonzero(np.abs(rough - least) < 1e-9)):
            a, b = vectors[at + i], vectors[others[j]]
            near[i, j] = (a * b).sum() / np.sqrt((a * a).sum() * (b * b).sum()) >= least
        near &= others != np.arange(at, at + len(near))[:, None]
        if across:
            near &= blocks[others] != blocks[rows, None]
        for k in mixed:
            near &= keys[others, k] != keys[rows, k][:, None]
        n_links[rows] = near @ copies[others]
        for i in np.flatnonzero(near.any(axis=1)):
            met = group[others[near[i]]]
            if (met != group[at + i]).any():
                joined = np.unique(np.append(met, group[at + i]))
                group[np.isin(group, joined)] = joined[0]
    return n_links[back], by_id[group][back]


def linked_classes(classes: DataFrame, n_classes: int, length: int, least: float) -> DataFrame:
    """Links among different vectors (``id``, ``vector``, ``copies``): for each
    comparison that found any, ``id``, ``n_links`` and ``root``."""
    sample = classes.orderBy(F.xxhash64("id")).limit(max(1, SAMPLE_NUMBERS // length)).select("vector").toArrow()
    bits = max(KEY_BITS, int(np.ceil(np.log2(n_classes / KEY_VECTORS))))
    rotations = learn_tables(as_matrix(sample.column(0)), bits, least)

    def with_keys(batches):
        for batch in batches:
            if batch.num_rows:
                keys = table_keys(unit_rows(as_matrix(batch.column(2))), rotations, bits)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(keys), pa.list_(pa.int64()))],
                                                 ["id", "copies", "vector", "keys"])

    schema = classes.select("id", "copies", "vector").schema.add("keys", ArrayType(LongType()))
    path = work_dir(classes.sparkSession, "vector-keys")
    classes.select("id", "copies", "vector").mapInArrow(with_keys, schema).write.parquet(path)
    coded = classes.sparkSession.read.parquet(path)
    keyed = coded.select("*", F.posexplode("keys").alias("table", "key"))
    crowded = (coded.select(F.posexplode("keys").alias("table", "key")).groupBy("table", "key").count()
               .where(F.col("count") > BLOCK_VECTORS)
               .select("table", "key", F.ceil(F.col("count") / BLOCK_VECTORS).cast("int").alias("n_blocks")))
    n = F.coalesce("n_blocks", F.lit(1))
    pairs = F.transform(F.sequence(F.lit(0), n - 1), lambda b: F.least(b, "block") * n + F.greatest(b, "block"))
    dealt = (keyed.join(crowded, ["table", "key"], "left").withColumn("block", F.pmod(F.xxhash64("id"), n).cast("int"))
             .withColumn("deal", F.explode(pairs)).drop("n_blocks"))

    def link(group: pa.Table) -> pa.Table:
        ids = group.column("id").to_numpy()
        if len(ids) == 1:
            n_links, roots = np.zeros(1, np.int64), ids
        else:
            keys = group.column("keys").combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
            n_links, roots = compare(as_matrix(group.column("vector")), ids, group.column("copies").to_numpy(), keys,
                                     group.column("block").to_numpy(), group.column("table")[0].as_py(), least)
        some = (n_links > 0) | (roots != ids)
        return pa.table({"id": ids[some], "n_links": n_links[some], "root": roots[some]})

    return dealt.groupBy("table", "key", "deal").applyInArrow(link, "id long, n_links long, root long")


def group_near_vectors(vectors: DataFrame, least: float = 0.95, vector: str = "embedding",
                       id_column: str = "vec_id") -> DataFrame:
    """Link vectors whose cosine is at least ``least``, and group what is linked.

    Returns one row per input row: the id column, ``n_links`` (other vectors linked
    directly), ``component_id`` (the smallest id reachable over links, itself
    included) and ``kept`` (whether that is its own id). Linked with nothing are vectors that are null,
    empty, zero, or hold nulls or non-finite numbers. Vectors of another length than most
    are linked with equal ones only. Rows that repeat an id are vectors of their own. Rows without
    an id are linked with nothing, have no component and are kept. No link lies below ``least``;
    of pairs just at it, ``LEAST_MET`` are found, of nearer ones more.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    own = F.col("vector")
    same = ["same_a", "same_b"]
    rows = vectors.select(vectors[id_column].cast("long").alias("id"), vectors[vector].alias("vector"))
    fit = F.coalesce(F.col("id").isNotNull() & F.exists(own, lambda x: x != 0)
                     & ~F.exists(own, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))), F.lit(False))
    rows = rows.withColumns({"fit": fit, "same_a": F.xxhash64("vector"), "same_b": F.xxhash64(F.lit(1), "vector")})
    path = work_dir(spark, "vector-classes")
    rows.where("fit").groupBy(*same, "vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")).write.parquet(path)
    classes = spark.read.parquet(path)
    lengths = classes.groupBy(F.size("vector").alias("length")).agg(F.count("*").alias("n"), F.sum("copies").alias("rows"))
    usual = lengths.orderBy(F.desc("n"), "length").first()
    alone = rows.where("not fit").select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    if usual is not None:
        path = work_dir(spark, "vector-links")
        linked_classes(classes.where(F.size("vector") == usual["length"]), usual["n"], usual["length"], least).write.parquet(path)
        links = spark.read.parquet(path)
        roots = connected_components(links.select(F.col("id").alias("a"), F.col("root").alias("b")))
        judged = (classes.select(*same, "id", "copies").join(links.groupBy("id").agg(F.sum("n_links").alias("others")), "id", "left")
                  .join(roots, F.col("id") == F.col("node"), "left")
                  .select(*same, "copies", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                          F.coalesce("root", "id").alias("component_id")))
        # Rows of a common vector stay where they are; the others meet their class in a shuffle.
        is_common = F.col("copies") * COMMON_ONE_IN > usual["rows"]
        common = F.broadcast(judged.where(is_common))
        fits, result = rows.where("fit").select("id", *same), ["id", "n_links", "component_id"]
        alone = (alone.union(fits.join(common, same).select(*result))
                 .union(fits.join(common, same, "left_anti").join(judged.where(~is_common), same).select(*result)))
    return alone.select(F.col("id").alias(id_column), "n_links", "component_id",
                        F.coalesce(F.col("component_id") == F.col("id"), F.lit(True)).alias("kept"))


def near_duplicate_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of stored embeddings with a cosine of 0.95 and more."""
    return group_near_vectors(read_table(spark, base_dir, "embeddings"))

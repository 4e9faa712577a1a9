"""Centroid clustering in exact integers, with a tournament of bisectors.

The plane halfway between two centroids tells which one a vector is nearer
to: one inner product with the plane's normal, compared with a threshold. A
vector's nearest centroid is found by k - 1 such tests. The winner so far meets
each next centroid, and a vector on the plane stays with the smaller number.
Only the distance to the final winner is worked out.

Components are integers, so every test, sum and mean is exact and results don't
depend on how Spark deals the rows. Only centroids (k vectors) and one sum for
each centroid and component reach the driver.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm.shipping import ship_package
from tickloom.session import work_dir
from tickloom.sources.tables import read_table

#: Components are multiples of 1 / SCALE.
SCALE = 256
#: Vectors whose tests are worked out together.
BLOCK = 2048


class Tournament:
    """Finds the nearest of some centroids (an integer array, one row each)."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        squares = (centroids * centroids).sum(axis=1)
        #: From centroid a to b: x lies nearer to b if x . normals[a, b] > thresholds[a, b].
        self.normals = 2 * (centroids[None] - centroids[:, None])
        self.thresholds = squares[None] - squares[:, None]

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each row the nearest centroid's number and squared distance."""
        winner = np.zeros(len(vectors), np.int64)
        for rival in range(1, len(self.centroids)):
            side = np.einsum("ij,ij->i", vectors, self.normals[winner, rival]) - self.thresholds[winner, rival]
            winner[side > 0] = rival
        apart = vectors - self.centroids[winner]
        return winner, np.einsum("ij,ij->i", apart, apart)


def most_component(n: int) -> int:
    """The largest size of a component with which no test over ``n`` of them
    leaves 64 bits: a test sums n products of up to most * 4 * most."""
    return int(((1 << 62) / (4 * n)) ** 0.5)


def whole_numbers(column: pa.Array, n: int) -> np.ndarray:
    """A list column's vectors as rows of integers, floor(SCALE * x)."""
    values = np.floor(column.flatten().to_numpy(zero_copy_only=False) * float(SCALE)).reshape(-1, n)
    if len(values) and np.abs(values).max() > most_component(n):
        raise OverflowError(f"components beyond {most_component(n) // SCALE} can't be compared exactly in 64 bits")
    return values.astype(np.int64)


def usable(rows: DataFrame, n: int) -> DataFrame:
    """Rows whose ``vector`` has ``n`` components, none null or non-finite."""
    bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return rows.where((F.size("vector") == n) & ~bad)


def first_centroids(rows: DataFrame, k: int, n: int, seed: int) -> np.ndarray:
    """The ``k`` vectors with the smallest SHA-256 of ``<seed>:<id>``, in that order."""
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    drawn = rows.where("id is not null").orderBy(draw, "vector").limit(k).select("vector").collect()
    return whole_numbers(pa.array([row["vector"] for row in drawn], pa.list_(pa.float64())), n)


def cluster_sums(rows: DataFrame, tournament: Tournament, n: int) -> dict[int, tuple[int, list[int]]]:
    """Each non-empty cluster's vector count and exact component sums."""
    def assign(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                vectors = whole_numbers(batch.column(0).slice(at, BLOCK), n)
                cluster, _ = tournament.nearest(vectors)
                order = np.argsort(cluster, kind="stable")
                found, first, counts = np.unique(cluster[order], return_index=True, return_counts=True)
                sums = np.add.reduceat(vectors[order], first, axis=0)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found), pa.array(counts.astype(np.int64)), pa.array(list(sums), pa.list_(pa.int64()))],
                    ["cluster", "size", "sums"])

    exact = lambda i: F.sum(F.col("sums")[i].cast("decimal(38,0)"))
    parts = rows.select("vector").mapInArrow(assign, "cluster long, size long, sums array<long>")
    totals = parts.groupBy("cluster").agg(
        F.sum("size").alias("size"), F.array(*[exact(i) for i in range(n)]).alias("sums")).collect()
    return {row["cluster"]: (row["size"], [int(x) for x in row["sums"]]) for row in totals}


def cluster_vectors(vectors: DataFrame, k: int = 40, rounds: int = 5, components: int = 64, seed: int = 2,
                    vector: str = "embedding", id_column: str = "vec_id") -> DataFrame:
    """Assign vectors to ``k`` centroids that are moved ``rounds`` times.

    Only vectors with exactly ``components`` components take part, none null or
    non-finite; each component x counts as floor(256 * x). The first centroids
    are the vectors whose SHA-256 of ``<seed>:<id>`` is smallest (fewer if the
    table has fewer). Each round assigns all vectors and moves each centroid to
    the floor of its vectors' mean; a centroid without vectors stays. Ties go to
    the smaller number.

    Returns one row per vector: the id column, ``cluster``, ``distance``
    (squared, in those integers), ``cluster_inertia`` and ``inertia`` (its sum
    over the cluster and over all; null beyond 64 bits) and ``centroid_sha256``,
    of the centroid's components joined by commas. Rows that repeat an id each
    count; rows without one are assigned too, but never start a centroid. An
    empty table gives no rows. A component too large for exact 64-bit tests (see
    ``most_component``) raises an OverflowError.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    rows = usable(vectors.select(vectors[id_column].cast("long").alias("id"),
                                 vectors[vector].cast("array<double>").alias("vector")), components)
    centroids = first_centroids(rows, k, components, seed)
    schema = f"{id_column} long, cluster int, distance long"
    if not len(centroids):
        return spark.createDataFrame([], schema + ", cluster_inertia long, inertia long, centroid_sha256 string")
    for _ in range(rounds):
        for cluster, (size, sums) in cluster_sums(rows, Tournament(centroids), components).items():
            centroids[cluster] = [total // size for total in sums]
    tournament = Tournament(centroids)

    def assign(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                part = batch.slice(at, BLOCK)
                cluster, distance = tournament.nearest(whole_numbers(part.column(1), components))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(cluster.astype(np.int32)), pa.array(distance)],
                    [id_column, "cluster", "distance"])

    path = work_dir(spark, "clusters")
    rows.mapInArrow(assign, schema).write.parquet(path)
    assigned = spark.read.parquet(path)
    inertia = {row["cluster"]: int(row["inertia"]) for row in
               assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("inertia")).collect()}
    in_long = lambda x: x if x < 1 << 63 else None
    texts = [",".join(map(str, c)) for c in centroids.tolist()]
    about = [(i, in_long(total), in_long(sum(inertia.values())), hashlib.sha256(texts[i].encode()).hexdigest())
             for i, total in inertia.items()]
    per_cluster = spark.createDataFrame(about, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(per_cluster), "cluster").select(  # k rows
        id_column, "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def embedding_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored embeddings in 40 clusters after five rounds."""
    return cluster_vectors(read_table(spark, base_dir, "embeddings"))

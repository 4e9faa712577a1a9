"""Near-duplicate documents by MinHash with tensored banding.

Two documents are linked if their sets of five-word shingles are alike
(intersection to union) by a given share. Candidates share a table key. Keys
need many minhashes; here two small collections of half keys are computed, and
each pair of one half from either collection is a table key: for a share of
85 %, 81 tables of 8 minhashes from 72 minhashes, not 648. Lower shares take
more half keys, so that documents at the threshold always meet in some table
with a probability of 99.7 %.

Documents with equal sets are one class, represented by its smallest id.
Classes that share a table key are chained, not paired. In every chain, whole
shingle sets decide which classes are linked.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.llm.components import connected_components
from tickloom.llm.shipping import ship_package
from tickloom.llm.text import Chunk, hash_ranges, mix, text_chunks, word_spans
from tickloom.llm.transfer import deal_blocks
from tickloom.session import work_dir
from tickloom.sources.tables import read_table

SHINGLE_WORDS = 5
ROWS_PER_HALF = 4
#: How likely two documents at the threshold share a table key, at least.
LEAST_CHANCE = 0.997
#: Shingles that one task compares with each other at most.
MOST_SHINGLES = 4_000_000


def shingle_sets(chunk: Chunk):
    """Each text's distinct shingles, as sorted 64-bit hashes."""
    starts, ends, first = word_spans(chunk)
    words = hash_ranges(chunk.data, starts, ends, fold_case=True)
    rolled = np.zeros(max(0, len(words) - SHINGLE_WORDS + 1), np.uint64)
    for k in range(SHINGLE_WORDS):
        rolled = rolled * np.uint64(0x9E3779B97F4A7C15) + words[k:k + len(rolled)]
    rolled = mix(rolled)
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= SHINGLE_WORDS:
            own = np.sort(rolled[a:b - SHINGLE_WORDS + 1])
            yield own[np.concatenate([[True], own[1:] != own[:-1]])]
        elif b > a:  # fewer words: the whole sequence is the one shingle
            value = np.array([b - a], np.uint64)
            for word in words[a:b]:
                value = mix(value * np.uint64(0x9E3779B97F4A7C15) + word)
            yield value
        else:
            yield rolled[:0]


def half_keys_for(percent: float) -> int:
    """Half keys per collection with which documents so much alike meet."""
    same, n = min(0.9999, (percent / 100) ** ROWS_PER_HALF), 1
    while (1 - (1 - same) ** n) ** 2 < LEAST_CHANCE:
        n += 1
    return n


def minhash_constants(n_halves: int) -> tuple[np.ndarray, np.ndarray]:
    n = 2 * n_halves * ROWS_PER_HALF
    random = mix(np.arange(1, 2 * n + 1, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95))
    return (random[:n, None] >> np.uint64(32)).astype(np.uint32), (random[n:, None] >> np.uint64(32)).astype(np.uint32) | 1


def half_keys(shingles: np.ndarray, offsets: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """Both collections' half keys: hashes of four minhashes each."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    low = np.full(len(multipliers), np.iinfo(np.uint32).max, np.uint32)
    for at in range(0, len(short), 4096):  # stays in the processor's cache
        values = short[at:at + 4096] ^ offsets
        values *= multipliers
        np.minimum(low, values.min(axis=1), out=low)
    halves = np.zeros(len(multipliers) // ROWS_PER_HALF, np.uint64)
    for column in low.reshape(-1, ROWS_PER_HALF).T:
        halves = mix(halves * np.uint64(0x9E3779B97F4A7C15) + column)
    return halves


def signatures(docs: DataFrame, n_halves: int) -> DataFrame:
    """Per row (``id``, ``text``): set size, two hashes of the set, half keys."""
    def sign(batches):
        offsets, multipliers = minhash_constants(n_halves)
        for batch in batches:
            for chunk in text_chunks(batch.column(1)):
                sizes, sets, halves = [], [], []
                for shingles in shingle_sets(chunk):
                    sizes.append(len(shingles))
                    sets.append((shingles.sum(dtype=np.uint64), np.bitwise_xor.reduce(mix(shingles), initial=0)))
                    halves.append(half_keys(shingles, offsets, multipliers) if len(shingles) else None)
                sets = np.array(sets, np.uint64).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(chunk.first, chunk.n), pa.array(sizes, pa.int64()), pa.array(sets[:, 0]),
                     pa.array(sets[:, 1]), pa.array([None if h is None else h.view(np.int64) for h in halves], pa.list_(pa.int64()))],
                    ["id", "n_shingles", "set_a", "set_b", "halves"])

    return docs.mapInArrow(sign, "id long, n_shingles long, set_a long, set_b long, halves array<long>")


def chained_candidates(classes: DataFrame, n_halves: int) -> DataFrame:
    """Links between classes that share a table key: each to the key's smallest."""
    keys = (classes.select("id", F.posexplode(F.slice("halves", 1, n_halves)).alias("i", "first"), "halves")
            .select("id", "i", "first", F.posexplode(F.slice("halves", n_halves + 1, n_halves)).alias("j", "second"))
            .select("id", F.xxhash64("i", "first", "j", "second").alias("key")))
    so_far = Window.partitionBy("key").orderBy("id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return keys.withColumn("b", F.min("id").over(so_far)).where("id != b").select(F.col("id").alias("a"), "b").distinct()


def link_sets(ids: np.ndarray, sets: list[np.ndarray], percent: float) -> list[tuple[int, int]]:
    """Links that connect all sets which are alike, directly or through others.

    From each set in turn, all sets not yet reached are compared at once by
    counting the shingles they share. Reached sets are never compared with
    each other, so a group of copies takes a few steps, not one for each pair.
    """
    sizes = np.array([len(s) for s in sets])
    if len(sets) == 2:
        shared = len(np.intersect1d(*sets, assume_unique=True))
        return [(int(ids[0]), int(ids[1]))] if 100 * shared >= percent * (sizes.sum() - shared) else []
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, code = np.unique(np.concatenate(sets), return_inverse=True)
    order = np.argsort(code, kind="stable")
    first = np.concatenate([[0], np.cumsum(np.bincount(code))])
    owners, begins = owner[order], np.cumsum(sizes) - sizes
    waiting, links = np.ones(len(sets), bool), []
    for seed in range(len(sets)):
        if not waiting[seed]:
            continue
        waiting[seed] = False
        queue = [seed]
        while queue and waiting.any():
            at = queue.pop()
            own = code[begins[at]:begins[at] + sizes[at]]
            counts, starts = first[own + 1] - first[own], first[own]
            places = np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
            shared = np.bincount(owners[places], minlength=len(sets))
            near = waiting & (100 * shared >= percent * (sizes[at] + sizes - shared))
            for other in np.flatnonzero(near):
                links.append((int(ids[at]), int(ids[other])))
                queue.append(int(other))
            waiting &= ~near
    return links


def confirmed_links(docs: DataFrame, members: DataFrame, percent: float) -> DataFrame:
    """Links between classes of one chain, decided on whole sets.

    ``docs`` has ``id`` and ``text``; ``members`` has ``id``, ``chain`` and
    ``n_shingles`` of the classes that have candidates.
    """
    def read(batches):
        for batch in batches:
            for chunk in text_chunks(batch.column(2)):
                sets = [s.tobytes() for s in shingle_sets(chunk)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(chunk.first, chunk.n), batch.column(1).slice(chunk.first, chunk.n),
                     pa.array(sets, pa.binary())], ["chain", "id", "shingles"])

    def link(batches):
        def done(ids, sets):
            return link_sets(np.array(ids), sets, percent) if len(ids) > 1 else []
        group, ids, sets = None, [], []
        for batch in batches:
            links = []
            for chain, deal, own, shingles in zip(*(batch.column(k).to_pylist() for k in range(3)), batch.column(3)):
                if (chain, deal) != group:
                    links += done(ids, sets)
                    group, ids, sets = (chain, deal), [], []
                ids.append(own)
                sets.append(np.frombuffer(shingles.as_buffer(), np.uint64).copy())
            yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in links], pa.int64()) for k in (0, 1)], ["a", "b"])
        links = done(ids, sets)
        yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in links], pa.int64()) for k in (0, 1)], ["a", "b"])

    sizes = members.groupBy("chain").agg(F.sum("n_shingles").alias("size"))
    sets = docs.join(members, "id").select("chain", "id", "text").mapInArrow(read, "chain long, id long, shingles binary")
    return (deal_blocks(sets, "chain", ["id"], sizes, MOST_SHINGLES).select("chain", "deal", "id", "shingles")
            .repartition("chain", "deal").sortWithinPartitions("chain", "deal").mapInArrow(link, "a long, b long"))


def group_near_duplicates(docs: DataFrame, percent: float = 85, text: str = "text", id_column: str = "doc_id") -> DataFrame:
    """Group documents by near-duplicate links.

    Documents are linked if at least ``percent`` of their shingles are shared.

    Returns one row per input row: the id column, ``n_shingles``,
    ``component_id`` (the smallest id reachable over links, itself included)
    and ``kept`` (whether that is the row's own id). Words are runs without
    white space, with A-Z lower-cased; a text of fewer than five words is one
    shingle. Texts without words have no shingle and are linked with nothing.
    Rows that repeat an id are the same document. Rows without an id are
    linked with nothing, have no component and are kept.
    """
    spark = docs.sparkSession
    ship_package(spark)
    rows = docs.select(docs[id_column].cast("long").alias("id"), docs[text].alias("text"))
    path = work_dir(spark, "signatures")
    n_halves = half_keys_for(percent)
    signatures(rows, n_halves).write.parquet(path)
    signed = spark.read.parquet(path)
    with_set = signed.where("n_shingles > 0 and id is not null")
    same_set = ["n_shingles", "set_a", "set_b"]
    classes = with_set.groupBy(*same_set).agg(F.min("id").alias("class"))
    heads = with_set.join(classes, same_set).where(F.col("id") == F.col("class")).dropDuplicates(["id", *same_set])
    chains = connected_components(chained_candidates(heads, n_halves))
    members = chains.select(F.col("node").alias("id"), F.col("root").alias("chain")) \
        .union(chains.select("root", "root").distinct()) \
        .join(heads.groupBy("id").agg(F.max("n_shingles").alias("n_shingles")), "id")
    roots = connected_components(confirmed_links(rows, members, percent))
    component = F.when(F.col("id").isNotNull(), F.coalesce("root", "class", "id"))
    return (signed.join(classes, same_set, "left").join(roots, F.col("class") == F.col("node"), "left")
            .select(F.col("id").alias(id_column), "n_shingles", component.alias("component_id"),
                    F.coalesce(component == F.col("id"), F.lit(True)).alias("kept")))


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, linked from 85 %."""
    return group_near_duplicates(read_table(spark, base_dir, "documents"), percent=85)

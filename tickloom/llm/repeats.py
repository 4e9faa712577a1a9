"""Removal of long repeated passages, by sorted suffixes.

A byte is removed if a string of 200 bytes that covers it also starts
anywhere else in the corpus. Comparing all suffixes would move hundreds of
bytes for each byte of text, so suffixes are sampled: every string of 200
bytes is represented by the suffix at its anchor, the place in it whose next
32 bytes hash lowest. Equal strings have their anchors at the same place, so
no repetition is missed.

1. Neighbouring starts with one anchor form a stretch. Stretches are ordered
   by the 32 bytes at their anchor, eight at a time, then by a hash of their
   whole content. Spark samples splitters and partitions them by range; each
   partition sorts its rows and compares neighbours, and the outermost rows of
   neighbouring partitions are compared afterwards.
2. A stretch equal to a neighbour repeats as a whole.
3. Stretches that share the leading bytes only repeat in part at most. Their
   bytes are brought together, and all their strings of 200 bytes compared. If
   very many stretches share them, their strings are sorted and compared like
   the stretches before, so the work grows with the number of strings.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.taskcontext import TaskContext

from tickloom.llm.shipping import ship_package
from tickloom.llm.text import BASE, RangeHasher, mix, text_chunks
from tickloom.llm.transfer import by_size, pack_texts, unpack_text
from tickloom.session import work_dir
from tickloom.sources.tables import read_table

LENGTH = 200
LEADING = 32
#: Texts longer than this many bytes are searched in overlapping pieces.
PIECE = 1 << 23
POSITION_BITS = 24
#: Stretches with equal leading bytes that one task compares at most.
MOST_ALIKE = 40_000
#: The bytes at a stretch's anchor, as numbers in the order of the bytes.
WORDS = [f"w{i}" for i in range(LEADING // 8)]
WHOLE, PART = 1, 2            # what a comparison found about a row
FIRST, LAST = 4, 8            # the outermost rows of a partition


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def leading_words(data: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    """The bytes at each anchor as signed numbers that sort as the bytes do."""
    words = data[anchors[:, None] + np.arange(LEADING)].view(">u8").astype(np.uint64)
    return (words ^ np.uint64(1 << 63)).view(np.int64)


def find_stretches(data: np.ndarray, offsets: np.ndarray):
    """Stretches of some texts: leading words, content hash, text number, first
    start, and number of starts less one. Starts count from the text's begin."""
    for base in range(0, max(1, len(data) - LENGTH + 1), PIECE):
        piece = data[base:base + PIECE + LENGTH - 1]
        if len(piece) < LENGTH:
            return
        hasher = RangeHasher(piece)
        at = np.arange(len(piece) - LEADING + 1)
        leading = hasher(at, at + LEADING)
        low = np.uint64((1 << POSITION_BITS) - 1)
        anchors = (sliding_min((leading & ~low) | at.astype(np.uint64), LENGTH - LEADING + 1) & low).astype(np.int64)
        start = np.arange(len(anchors))
        text = np.searchsorted(offsets, start + base, "right") - 1
        fits = start + base + LENGTH <= offsets[text + 1]
        start, text, anchors = start[fits], text[fits], anchors[fits]
        if not len(start):
            continue
        new = np.flatnonzero(np.diff(anchors, prepend=-1) | np.diff(text, prepend=-1))
        last = start[np.append(new[1:], len(start)) - 1]
        first = start[new]
        yield (leading_words(piece, anchors[new]), hasher(first, last + LENGTH), text[new],
               first + base - offsets[text[new]], last - first)


def stretches(docs: DataFrame) -> DataFrame:
    """All stretches of the rows' texts (``key``, ``text``)."""
    def find(batches):
        for batch in batches:
            keys = batch.column(0).to_numpy(zero_copy_only=False)
            for chunk in text_chunks(batch.column(1)):
                own = keys[chunk.first:chunk.last]
                for words, content, text, first, more in find_stretches(chunk.data, chunk.offsets):
                    yield pa.RecordBatch.from_arrays(
                        [*[pa.array(np.ascontiguousarray(w)) for w in words.T], pa.array(content.view(np.int64)),
                         pa.array(own[text]), pa.array((first << 8) | more)], [*WORDS, "content", "key", "place"])

    return docs.select("key", "text").mapInArrow(
        find, ", ".join(f"{c} long" for c in [*WORDS, "content", "key", "place"]))


def compare_neighbours(batches):
    """Rows that equal a neighbour as a whole or in their leading bytes, and
    the outermost rows of the partition. Holds back one row between batches.

    The last three columns are ``content``, ``key`` and ``place``; those before
    are the leading bytes, which leave as one hash."""
    part = TaskContext.get().partitionId()
    names = ["leading", "content", "key", "place", "found", "part"]
    held, held_found = None, FIRST
    for batch in batches:
        if not batch.num_rows:
            continue
        *words, content, key, place = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
        leading = np.zeros(batch.num_rows, np.uint64)
        for word in words:
            leading = mix(leading * np.uint64(BASE) + word.astype(np.int64).view(np.uint64))
        rows = np.stack([leading.view(np.int64), content, key, place])
        if held is not None:
            rows = np.concatenate([held, rows], axis=1)
        found = np.zeros(rows.shape[1], np.int32)
        found[0] = held_found
        alike = rows[0, 1:] == rows[0, :-1]
        relation = np.where(alike, np.where(rows[1, 1:] == rows[1, :-1], WHOLE, PART), 0).astype(np.int32)
        found[1:] |= relation
        found[:-1] |= relation
        held, held_found = rows[:, -1:], found[-1]
        keep = np.flatnonzero(found[:-1])
        if len(keep):
            yield pa.RecordBatch.from_arrays(
                [pa.array(c[keep]) for c in rows] + [pa.array(found[keep]), pa.array(np.full(len(keep), part, np.int32))], names)
    if held is not None:
        yield pa.RecordBatch.from_arrays(
            [pa.array(c) for c in held] + [pa.array([held_found | LAST], pa.int32()), pa.array([part], pa.int32())], names)


def across_partitions(compared: DataFrame) -> DataFrame:
    """What the last row of a partition and the first of the next show."""
    edges = compared.where(F.col("found").bitwiseAND(FIRST | LAST) != 0)
    ends = edges.select("*", F.explode(F.filter(
        F.array(F.lit(FIRST), F.lit(LAST)), lambda side: F.col("found").bitwiseAND(side) != 0)).alias("side"))
    order = Window.orderBy("part", "side")  # two rows a partition
    result = None
    for other, side in ((F.lag, FIRST), (F.lead, LAST)):
        same = [other(c).over(order) == F.col(c) for c in ("leading", "content")]
        found = F.when(same[0] & same[1], WHOLE).when(same[0], PART).otherwise(0)
        rows = ends.withColumn("new", found).where((F.col("side") == side) & (F.col("new") > 0)) \
            .select("leading", "content", "key", "place", F.col("new").cast("int").alias("found"), "part")
        result = rows if result is None else result.union(rows)
    return result


def matches(rows: DataFrame) -> DataFrame:
    """Sort rows by all their columns and find those that equal a neighbour."""
    spark, order = rows.sparkSession, rows.columns
    path = work_dir(spark, "matches")
    (rows.repartitionByRange(*order).sortWithinPartitions(*order)
     .mapInArrow(compare_neighbours, "leading long, content long, key long, place long, found int, part int")
     .write.parquet(path))
    compared = spark.read.parquet(path)
    return compared.union(across_partitions(compared))


def hash_strings(stretches: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All strings of 200 bytes: the stretch of each, its start in it, and its hash."""
    stretches = stretches.cast(pa.large_binary())
    offsets = np.frombuffer(stretches.buffers()[1], np.int64)[stretches.offset:stretches.offset + len(stretches) + 1]
    data = np.frombuffer(stretches.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    counts = np.diff(offsets) - LENGTH + 1
    row = np.repeat(np.arange(len(stretches)), counts)
    inside = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
    start = offsets[row] + inside
    return row, inside, RangeHasher(data)(start, start + LENGTH)


def strings_in_common(alike: DataFrame) -> DataFrame:
    """Starts of repeated strings in stretches with equal leading bytes.

    ``alike`` has ``leading``, ``key``, ``start`` and ``bytes``. Tasks see whole
    groups, in order, a bounded number at a time.
    """
    def compare(rows: pa.Table):
        row, inside, hashes = hash_strings(rows.column("bytes").combine_chunks())
        _, which, n = np.unique(hashes, return_inverse=True, return_counts=True)
        hit = np.flatnonzero(n[which] > 1)
        if not len(hit):
            return None
        # runs of neighbouring starts
        new = np.flatnonzero((np.diff(hit, prepend=-2) != 1) | (np.diff(row[hit], prepend=-1) != 0))
        end = hit[np.append(new[1:], len(hit)) - 1]
        begin = hit[new]
        base = rows.column("start").to_numpy()
        return pa.RecordBatch.from_arrays(
            [rows.column("key").combine_chunks().take(pa.array(row[begin])),
             pa.array(base[row[begin]] + inside[begin]), pa.array(base[row[end]] + inside[end])],
            ["key", "first", "last"])

    def run(batches):
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) < 4_096:
                continue
            rows = pa.Table.from_batches(held)
            leading = rows.column("leading").to_numpy()
            whole = np.flatnonzero(leading[:-1] != leading[1:])
            if not len(whole):
                continue
            cut = int(whole[-1]) + 1
            held = rows.slice(cut).combine_chunks().to_batches()
            if (out := compare(rows.slice(0, cut))) is not None:
                yield out
        if held and (out := compare(pa.Table.from_batches(held))) is not None:
            yield out

    return (alike.repartition("leading").sortWithinPartitions("leading")
            .mapInArrow(run, "key long, first long, last long"))


def strings_by_sorting(alike: DataFrame) -> DataFrame:
    """The same as ``strings_in_common``, for groups of any size."""
    def read(batches):
        for whole in batches:
            for batch in (whole.slice(at, 4_096) for at in range(0, whole.num_rows, 4_096)):
                row, inside, hashes = hash_strings(batch.column(3))
                key, start = (batch.column(c).to_numpy() for c in (1, 2))
                same = pa.array(hashes.view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [same, same, pa.array(key[row]), pa.array((start[row] + inside) << 8)], ["leading", "content", "key", "place"])

    strings = alike.mapInArrow(read, "leading long, content long, key long, place long")
    found = matches(strings).where(F.col("found").bitwiseAND(WHOLE) != 0) \
        .select("key", F.shiftright("place", 8).alias("at")).distinct()
    run = F.col("at") - F.row_number().over(Window.partitionBy("key").orderBy("at"))
    return found.withColumn("run", run).groupBy("key", "run").agg(F.min("at").alias("first"), F.max("at").alias("last")).drop("run")


def repeated_starts(packed: DataFrame, found: DataFrame) -> DataFrame:
    """Runs of starts (``key``, ``first``, ``last``) of repeated strings."""
    first = F.shiftright("place", 8)
    whole = found.where(F.col("found").bitwiseAND(WHOLE) != 0) \
        .select("key", first.alias("first"), (first + F.col("place").bitwiseAND(255)).alias("last"))
    def cut_out(batches):
        for batch in by_size(batches, 2):
            leading, key, start, content = [], [], [], []
            for own, packed_text, wanted in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(3)):
                data = unpack_text(packed_text.as_py())
                for item in wanted.as_py():
                    begin = item["place"] >> 8
                    leading.append(item["leading"])
                    key.append(own)
                    start.append(begin)
                    content.append(data[begin:begin + (item["place"] & 255) + LENGTH])
            yield pa.RecordBatch.from_arrays(
                [pa.array(leading, pa.int64()), pa.array(key, pa.int64()), pa.array(start, pa.int64()),
                 pa.array(content, pa.binary())], ["leading", "key", "start", "bytes"])

    def with_bytes(stretches: DataFrame) -> DataFrame:
        wanted = stretches.groupBy("key").agg(F.collect_set(F.struct("leading", "place")).alias("wanted"))
        return packed.dropDuplicates(["key"]).join(wanted, "key").select("key", "packed", "n_bytes", "wanted") \
            .mapInArrow(cut_out, "leading long, key long, start long, bytes binary")

    partly = found.where(F.col("found").bitwiseAND(PART) != 0)
    large = partly.groupBy("leading").agg(F.count("*").alias("size")).where(F.col("size") > MOST_ALIKE).select("leading")
    if large.isEmpty():
        return whole.union(strings_in_common(with_bytes(partly)))
    return whole.union(strings_in_common(with_bytes(partly.join(large, "leading", "left_anti")))) \
        .union(strings_by_sorting(with_bytes(partly.join(large, "leading", "left_semi"))))


def spans_to_remove(ranges: list[dict], n_bytes: int) -> list[tuple[int, int]]:
    """Maximal byte spans covered by the strings that start in ``ranges``."""
    spans: list[list[int]] = []
    for first, last in sorted((r["first"], r["last"]) for r in ranges):
        if spans and first <= spans[-1][1]:
            spans[-1][1] = max(spans[-1][1], last + LENGTH)
        else:
            spans.append([first, last + LENGTH])
    return [(a, b) for a, b in spans]


def remove_repeats(docs: DataFrame, text: str = "text", facts: str = "repeats") -> DataFrame:
    """Remove every byte covered by a string of 200 bytes that also starts elsewhere.

    All occurrences go, the first one too, wherever they are; strings are
    judged on the texts as given. Returns the input's columns with ``text``
    replaced by what is left (characters that a cut broke are dropped), and a
    struct named by ``facts`` with ``n_bytes``, ``n_removed``, ``n_spans`` and
    ``kept_sha256``, the digest of the remaining bytes; it takes the place of an
    input column of that name. Null texts stay null and count as empty; texts
    under 200 bytes stay whole, very long ones are searched whole. Rows that
    repeat count as repetitions of each other. An empty table gives no rows.
    """
    spark = docs.sparkSession
    ship_package(spark)
    others = {c: f"c{i}" for i, c in enumerate(docs.columns) if c not in (text, facts)}
    row = F.struct(F.lit(0).alias("none"), *[docs[c].alias(name) for c, name in others.items()])
    rows = docs.select(row.alias("row"), docs[text].alias("text")).withColumn("key", F.xxhash64("row", "text"))
    ranges = repeated_starts(pack_texts(rows.select("key", "text")), matches(stretches(rows))) \
        .groupBy("key").agg(F.collect_list(F.struct("first", "last")).alias("ranges"))

    def cut(batches):
        for batch in by_size(batches, 2):
            texts, facts = [], []
            for packed, ranges in zip(batch.column(1), batch.column(3)):
                data, kept, at = unpack_text(packed.as_py()), [], 0
                spans = spans_to_remove(ranges.as_py() or [], len(data))
                for first, end in spans:
                    kept.append(data[at:first])
                    at = end
                left = b"".join([*kept, data[at:]])
                texts.append(left.decode("utf-8", "ignore") if packed.is_valid else None)
                facts.append({"n_bytes": len(data), "n_removed": len(data) - len(left), "n_spans": len(spans),
                              "kept_sha256": hashlib.sha256(left).hexdigest()})
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(texts, pa.string()), pa.array(facts, facts_type)], ["row", "text", "repeats"])

    facts_type = pa.struct([("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()),
                            ("kept_sha256", pa.string())])
    facts_schema = StructType.fromDDL("n_bytes long, n_removed long, n_spans long, kept_sha256 string")
    schema = rows.select("row", "text").schema.add("repeats", facts_schema)
    left = pack_texts(rows).join(ranges, "key", "left").select("row", "packed", "n_bytes", "ranges").mapInArrow(cut, schema)
    return left.select(*[F.col("text").alias(c) if c == text else F.col("row")[others[c]].alias(c)
                         for c in docs.columns if c != facts], F.col("repeats").alias(facts))


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """What the removal of repeated passages leaves of each document."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return remove_repeats(docs).select("doc_id", "repeats.*")

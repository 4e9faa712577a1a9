"""Spelling variants: words that differ by one letter, found in a trie.

The trie is a table of edges. All words walk down it at once: a state holds a
word, the position reached, the trie node there and the edits used, and each
level joins the states with the edges that leave their nodes. An edge that spells
what comes next in the word moves the state on. The first edit may replace a letter (take an
edge that starts with another one) or drop a letter of the word. A state that
has used its edit and ends where a stored word ends has found a neighbour.

Three things keep states few. Words walk forwards and backwards, and each walk
may edit only the second half, where few edges leave a node; one of the two
always reaches the first difference there. So the trie needs each word only from
its middle on. Chains without a branch are one edge, so long words take few
levels. And of two neighbours one finds the other: the longer drops a letter,
or the one with the smaller letter replaces it.
"""

from __future__ import annotations

import functools
import hashlib
import itertools
import re
import zlib
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm.shipping import ship_package
from tickloom.session import work_dir
from tickloom.sources.tables import read_table

#: Runs of A-Z, a-z and U+00C0 to U+00FF in UTF-8 bytes whose A-Z are lower-cased.
LETTERS = re.compile(rb"(?:[a-z]+|(?:\xc3[\x80-\xbf])+)+")
LETTER_BYTES = b"abcdefghijklmnopqrstuvwxyz\xc3" + bytes(range(0x80, 0xC0))
#: One in so many words of a document loses a letter, decided by a checksum.
SLIP_ONE_IN = 97
MIN_LETTERS, MIN_COUNT = 5, 3
#: Bytes of a text counted at once, and distinct words held before they are passed on.
PIECE_BYTES, MOST_WORDS = 1 << 20, 200_000
#: States at one trie node that one task joins with its edges.
NODE_STATES = 20_000
#: Longer words are named by their digest where rows refer to them.
LONG_WORD = 64
#: Rows that a task holds before it passes them on.
BATCH_ROWS = 50_000
MASK = (1 << 64) - 1


def pieces(text: bytes) -> Iterator[bytes]:
    """Cut a long text between words; a run of letters is never cut."""
    at = 0
    while len(text) - at > PIECE_BYTES:
        end = at + PIECE_BYTES
        while end < len(text) and text[end] in LETTER_BYTES:
            end += 1
        yield text[at:end]
        at = end
    yield text[at:]


def with_slip(word: bytes, key: int) -> str:
    """The word as text, one letter short if its checksum ``key`` says so."""
    text = word.decode()
    if key % SLIP_ONE_IN == 0:
        at = key % len(text)
        text = text[:at] + text[at + 1:]
    return text


def count_words(docs: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """Distinct words of ``docs`` (``id`` and ``text``) and their number ``n``.

    Tasks count within their documents first, so a frequent word reaches the
    shuffle once for each of them."""
    def count(batches):
        counts: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            words = pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())],
                                               ["word", "n"])
            counts.clear()
            return words

        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1).cast(pa.large_binary())):
                if not text.is_valid:
                    continue
                start = zlib.crc32(f"{doc_id.as_py() if doc_id.is_valid else ''}:".encode())
                for piece in pieces(text.as_buffer().to_pybytes().lower()):  # bytes lower-case A-Z only
                    for run, n in Counter(LETTERS.findall(piece)).items():
                        if len(run) >= MIN_LETTERS:
                            word = with_slip(run, zlib.crc32(run, start))
                            if len(word) >= MIN_LETTERS:
                                counts[word] += n
                    if len(counts) >= MOST_WORDS:
                        yield counted()
        yield counted()

    return (docs.select("id", "text").mapInArrow(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count))


def second_half(spelled: str, backwards: bool) -> Iterator[tuple]:
    """The word's way through the trie from its middle on; see ``trie_places``."""
    path = "<>"[backwards] + (spelled if len(spelled) <= LONG_WORD else hashlib.sha256(spelled.encode()).hexdigest())
    node, middle = 1 + backwards, len(spelled) // 2
    for depth, letter in enumerate(spelled):
        if depth >= middle:
            yield path, depth, node - (1 << 63), ord(letter), depth == middle, None
        node = ((node ^ ord(letter)) * 0x9E3779B97F4A7C15 + depth) & MASK
        node ^= node >> 29
    yield path, len(spelled), node - (1 << 63), None, False, spelled


def trie_places(words: DataFrame) -> DataFrame:
    """Where the words' second halves run in the trie, read forwards and backwards.

    A row for each depth from a word's middle to its end: ``path`` names word and
    direction, ``node`` is a hash of the letters before, ``follows`` the next
    letter. The end has none, and holds the word as ``spelled``."""
    types = [pa.string(), pa.int32(), pa.int64(), pa.int32(), pa.bool_(), pa.string()]
    names = ["path", "depth", "node", "follows", "starts", "spelled"]

    def places(batches):
        for batch in batches:
            rows = (row for word in batch.column(0).to_pylist() for backwards in (False, True)
                    for row in second_half(word[::-1] if backwards else word, backwards))
            while part := list(itertools.islice(rows, BATCH_ROWS)):
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*part), types)], names)

    return words.select("word").mapInArrow(
        places, "path string, depth int, node long, follows int, starts boolean, spelled string")


def stored(rows: DataFrame, name: str) -> DataFrame:
    """Rows written to the shared working folder, so a lost executor costs no earlier step."""
    path = work_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def build_trie(words: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The trie's edges, and for each word and direction its ``stops``.

    An edge leads from ``parent`` to ``child`` and spells ``label``. Nodes are the
    middles and ends of words and the places where words part; letters between them
    share an edge. A parent that many words pass has its edges once for each
    ``share``, so that its states can be dealt over as many tasks.
    """
    places = stored(trie_places(words), "trie-places")
    nodes = places.groupBy("node").agg(
        F.count("*").alias("n"), F.max(F.col("starts") | F.col("follows").isNull()).alias("bounds"),
        (F.min("follows") != F.max("follows")).alias("parts"))
    nodes = nodes.where("bounds or parts").select("node", F.ceil(F.col("n") / NODE_STATES).cast("int").alias("shares"))
    paths = stored(places.join(nodes, "node").groupBy("path").agg(
        F.max("spelled").alias("spelled"), F.sort_array(F.collect_list(F.struct("depth", "node", "shares"))).alias("stops")),
        "trie-paths")
    steps = F.expr("transform(sequence(1, size(stops) - 1), i -> struct(stops[i - 1] as a, stops[i] as b))")
    edges = paths.select("spelled", F.explode(steps).alias("s")).select(
        F.col("s.a.node").alias("parent"), F.explode(F.sequence(F.lit(0), F.col("s.a.shares") - 1)).alias("share"),
        F.col("s.b.node").alias("child"), F.col("s.b.shares").alias("child_shares"),
        F.expr("substring(spelled, s.a.depth + 1, s.b.depth - s.a.depth)").alias("label"))
    return stored(edges.distinct(), "trie-edges"), paths


STATE = ["path", "spelled", "position", "node", "shares", "edits"]


def with_dropped_letter(states: DataFrame) -> DataFrame:
    """States, and those that unedited ones reach by dropping their next letter."""
    may_drop = states.where((F.col("edits") == 0) & (F.col("position") < F.length("spelled")))
    return states.union(may_drop.withColumns({"position": F.col("position") + 1, "edits": F.lit(1)}).select(*STATE))


def next_level(states: DataFrame, edges: DataFrame) -> DataFrame:
    """Follow the edges that spell the word's next letters, the first of which an
    unedited state may replace by a greater one."""
    size = F.length("label")
    ahead = F.substring("spelled", F.col("position") + 1, size)
    exact = ahead == F.col("label")
    replaced = ((F.col("edits") == 0) & (F.length(ahead) == size) & (ahead < F.col("label"))
                & (F.substring(ahead, 2, size) == F.substring("label", 2, size)))
    here = F.pmod(F.hash("path"), F.col("shares"))
    moved = states.withColumn("own_share", here).join(
        edges, (F.col("node") == F.col("parent")) & (F.col("own_share") == F.col("share")) & (exact | replaced))
    return moved.select("path", "spelled", (F.col("position") + size).alias("position"), F.col("child").alias("node"),
                        F.col("child_shares").alias("shares"), (F.col("edits") + F.when(exact, 0).otherwise(1)).alias("edits"))


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of ``words`` that are one edit apart, in both orders: ``word``, ``other``."""
    edges, paths = build_trie(words)
    first = F.col("stops")[0]
    states = paths.select("path", "spelled", first["depth"].alias("position"), first["node"].alias("node"),
                          first["shares"].alias("shares"), F.lit(0).alias("edits"))
    at_end = F.col("position") == F.length("spelled")
    found = []
    while True:
        states = stored(with_dropped_letter(states), "trie-states")
        if states.isEmpty():
            break
        found.append(states.where(at_end & (F.col("edits") == 1)).select("path", "spelled", "node"))
        states = next_level(states.where(~at_end), edges)
    if not found:
        return words.select("word", F.col("word").alias("other")).where(F.lit(False))
    ends = paths.select(F.element_at("stops", -1)["node"].alias("node"), F.col("spelled").alias("met"))
    forwards = lambda c: F.when(F.col("path").startswith(">"), F.reverse(c)).otherwise(F.col(c))
    # Nodes are hashes, so words that meet are compared once more.
    pairs = (functools.reduce(DataFrame.union, found).join(ends, "node").where(F.levenshtein("spelled", "met", 1) == 1)
             .select(forwards("spelled").alias("word"), forwards("met").alias("other")))
    return pairs.union(pairs.select("other", "word")).distinct()


def follow_forms(forms: DataFrame) -> DataFrame:
    """The last word that each word's chain of forms leads to.

    ``forms`` has ``word`` and ``form``. Every pass doubles the steps taken; a form
    is at least twice as frequent as its word, so a few passes reach every end."""
    roots = stored(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")), "roots")
    while not roots.where("moved").isEmpty():
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
    return roots.select("word", "root")


def group_spellings(docs: DataFrame, text: str = "text", id_column: str = "doc_id") -> DataFrame:
    """Trace rare spellings back to the common words they are one edit away from.

    Words are runs of Latin letters (A-Z, a-z, U+00C0 to U+00FF), A-Z lower-cased.
    One in 97 words of a document, chosen by a checksum of id and word, loses a
    letter, so every corpus has known slips to find. Counted are words of
    five letters and more that occur three times or more.

    Returns for each: ``word``, ``form`` (of the words that one inserted, deleted
    or replaced letter makes of it, the most frequent one, ties to the first in code-point
    order, if at least twice as frequent, else null), ``root`` (where forms of forms
    end; the word itself without a form), ``n`` (occurrences), ``n_near`` (words
    one edit away) and ``form_n``. Null texts have no words, and a missing id counts as empty
    text. Repeated rows count each time. An empty table gives no rows.
    """
    ship_package(docs.sparkSession)
    words = stored(count_words(docs.select(docs[id_column].alias("id"), docs[text].alias("text"))), "words")
    counts = words.select(F.col("word").alias("other"), F.col("n").alias("other_n"))
    near = near_words(words).join(counts, "other").groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("rare"), "other")).alias("best"))
    often = -F.col("best.rare") >= 2 * F.col("n")
    judged = stored(words.join(near, "word", "left").select(
        "word", F.when(often, F.col("best.other")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(often, -F.col("best.rare")).alias("form_n")), "forms")
    return judged.join(follow_forms(judged.where("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def document_spellings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spelling variants among the words of all stored documents."""
    return group_spellings(read_table(spark, base_dir, "documents"))

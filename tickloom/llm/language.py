"""Language identification with bitmask n-gram filters.

The filter is a Bloom filter whose slots hold a bit for each language, in as
many words as the languages need. One
lookup of a character n-gram returns all languages that contain it. A text's
n-grams vote with these bits; each language's count is corrected for the
filter's known share of false positives, and the largest one decides.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm.shipping import ship_package
from tickloom.llm.text import Chunk, mix, text_chunks
from tickloom.sources.tables import read_table

NGRAM = 4
SLOTS = 1 << 21
HASHES = 2
#: Languages that share a mask word.
WORD_LANGUAGES = 63
#: An n-gram belongs to the languages in which it is at least this common,
#: compared with the language where it is most common. Corpora contain
#: passages in other languages; without this, every n-gram would be in all.
LEAST_SHARE = 0.2
#: Steps in which a share of the rows can be chosen.
SHARES = 1 << 40


@lru_cache(maxsize=1)
def letter_codes() -> np.ndarray:
    """For each code point its lower-case letter, or 0 if it is no letter."""
    table = np.zeros(0x110000, np.uint32)
    for i in range(0x110000):
        if chr(i).isalpha():
            low = chr(i).lower()
            table[i] = ord(low) if len(low) == 1 else i
    return table


def ngram_hashes(chunk: Chunk) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all n-grams of a chunk, the text each belongs to, and whether
    each text has a letter. An n-gram is four characters of which the middle
    two are letters; every other character counts as a word break."""
    points = np.frombuffer(chunk.data.tobytes().decode("utf-8", "replace").encode("utf-32-le", "replace"), np.uint32)
    leading = np.concatenate([[0], np.cumsum((chunk.data & 0xC0) != 0x80)])
    offsets = leading[chunk.offsets]
    codes = letter_codes()[points]
    letters = np.concatenate([[0], np.cumsum(codes != 0)])
    has_letter = letters[offsets[1:]] > letters[offsets[:-1]]
    # A break before and after each text keeps its first and last letters.
    padded = np.zeros(len(codes) + 2 * chunk.n + NGRAM, np.uint64)
    text = np.repeat(np.arange(chunk.n), np.diff(offsets))
    padded[np.arange(len(codes)) + 2 * text + 1] = codes
    starts = np.flatnonzero((padded[1:-2] != 0) & (padded[2:-1] != 0))
    gram = padded[starts]
    for k in range(1, NGRAM):
        gram = (gram << np.uint64(16)) ^ (gram >> np.uint64(43)) ^ padded[starts + k]
    text = np.searchsorted(offsets[1:] + 2 * np.arange(1, chunk.n + 1), starts + 1, "right")
    return mix(gram), text, has_letter


def slots(hashes: np.ndarray) -> list[np.ndarray]:
    return [((hashes >> np.uint64(21 * k)) % np.uint64(SLOTS)).astype(np.int64) for k in range(HASHES)]


class LanguageFilter:
    """The filter with its languages, most common first, and a row of slots for
    each mask word."""

    def __init__(self, languages: list[str], words: np.ndarray):
        self.languages, self.words = languages, words
        self.false_positives = np.array([
            float(((words[k // WORD_LANGUAGES] >> np.uint64(k % WORD_LANGUAGES)) & np.uint64(1)).mean()) ** HASHES
            for k in range(len(languages))])

    def predict(self, chunk: Chunk) -> tuple[list[str], np.ndarray]:
        """The language of each text with its share of the corrected votes."""
        hashes, text, has_letter = ngram_hashes(chunk)
        places = slots(hashes)
        total = np.bincount(text, minlength=chunk.n)
        votes = np.zeros((chunk.n, max(1, len(self.languages))))
        for k, wrong in enumerate(self.false_positives):
            if k % WORD_LANGUAGES == 0:
                word = self.words[k // WORD_LANGUAGES]
                found = np.bitwise_and.reduce([word[s] for s in places])
            hits = np.bincount(text, weights=((found >> np.uint64(k % WORD_LANGUAGES)) & np.uint64(1)), minlength=chunk.n)
            votes[:, k] = np.maximum(0, (hits - wrong * total) / max(1e-9, 1 - wrong))
        best = votes.argmax(axis=1)
        score = votes.max(axis=1) / np.maximum(votes.sum(axis=1), 1e-9)
        known = has_letter & bool(self.languages)
        names = [self.languages[b] if ok else "und" for b, ok in zip(best, known)]
        return names, np.where(known, np.minimum(score, 1.0), 0.0)


def learn_languages(labelled: DataFrame, max_documents: int = 5_000) -> LanguageFilter:
    """Learn a filter from the columns ``text`` and ``lang``.

    ``max_documents`` bounds the different texts that are used of each language:
    if there are more, about so many are chosen by a hash. All languages are
    learned, however rare, and also those that consist of copies of a few texts. Null texts and languages are left out.
    """
    spark = labelled.sparkSession
    ship_package(spark)
    rows = labelled.where("text is not null and lang is not null").select("text", "lang")
    counts = rows.groupBy("lang").agg(F.count("*").alias("n"), F.approx_count_distinct("text").alias("texts")).collect()
    languages = [r["lang"] for r in sorted(counts, key=lambda r: (-r["n"], r["lang"]))]
    most = {r["lang"]: int(max_documents / r["texts"] * SHARES) for r in counts if r["texts"] > max_documents}
    if most:
        limit = F.create_map(*[F.lit(x) for pair in most.items() for x in pair])[F.col("lang")]
        rows = rows.where(limit.isNull() | (F.pmod(F.xxhash64("text"), F.lit(SHARES)) < limit))
    number = {lang: k for k, lang in enumerate(languages)}

    def count(batches):
        for batch in batches:
            langs = np.array([number.get(x, -1) for x in batch.column(1).to_pylist()])
            for chunk in text_chunks(batch.column(0), 8 << 20):
                hashes, text, _ = ngram_hashes(chunk)
                lang = langs[chunk.first:chunk.last][text]
                for k in np.unique(lang[lang >= 0]):
                    grams, n = np.unique(hashes[lang == k], return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(grams.view(np.int64)), pa.array(np.full(len(grams), k, np.int32)), pa.array(n)],
                        ["gram", "lang", "n"])

    grams = rows.mapInArrow(count, "gram long, lang int, n long").groupBy("gram", "lang").agg(F.sum("n").alias("n"))
    grams = grams.checkpoint()
    totals = {r["lang"]: r["n"] for r in grams.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
    rate = F.col("n") / F.element_at(F.lit([float(totals.get(k, 1)) for k in range(len(languages))] or [1.0]), F.col("lang") + 1)
    by_gram = grams.withColumn("rate", rate).groupBy("gram").agg(
        F.max("rate").alias("most"), F.sum("n").alias("n"), F.collect_list(F.struct("lang", "rate")).alias("langs"))
    common = F.filter("langs", lambda x: x["rate"] >= LEAST_SHARE * F.col("most"))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("lang") % WORD_LANGUAGES)
    slot = F.array(*[F.pmod(F.shiftrightunsigned("gram", 21 * k), F.lit(SLOTS)) for k in range(HASHES)])
    filled = (by_gram.where("n > 1").select("gram", F.explode(common["lang"]).alias("lang"))
              .select(F.explode(slot).alias("slot"), F.floor(F.col("lang") / WORD_LANGUAGES).cast("int").alias("word"), bit.alias("mask"))
              .groupBy("word", "slot").agg(F.bit_or("mask").alias("mask")).toPandas())
    words = np.zeros((-(-len(languages) // WORD_LANGUAGES), SLOTS), np.uint64)
    words[filled["word"].to_numpy(np.int64), filled["slot"].to_numpy(np.int64)] = filled["mask"].to_numpy(np.int64).view(np.uint64)
    return LanguageFilter(languages, words)


def identify_language(docs: DataFrame, model: LanguageFilter, text: str = "text",
                      id_column: str = "doc_id") -> DataFrame:
    """Predict the language of every whole text.

    Returns one row per input row: the id column, ``lang_pred`` and ``score``
    (0 to 1). A text that is null or has no letter gets ``und`` and 0; ties go
    to the language that is more common in the labelled rows.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast((model.languages, model.words))

    def predict(batches):
        model = LanguageFilter(*shared.value)
        for batch in batches:
            for chunk in text_chunks(batch.column(1)):
                names, score = model.predict(chunk)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(chunk.first, chunk.n), pa.array(names, pa.string()), pa.array(score)],
                    ["id", "lang_pred", "score"])

    narrow = docs.select(docs[id_column].cast("long").alias("id"), docs[text].alias("text"))
    return narrow.mapInArrow(predict, "id long, lang_pred string, score double").withColumnRenamed("id", id_column)


def fold(id_column: Column, folds: int) -> Column:
    """A stable fold number of an id; a null id is in fold 0."""
    return F.coalesce(F.crc32(id_column.cast("string")) % folds, F.lit(0))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Languages of all documents, learned from three of four folds."""
    docs = read_table(spark, base_dir, "documents")
    model = learn_languages(docs.where(fold(docs["doc_id"], 4) != 2))
    return identify_language(docs, model).withColumn("held_out", fold(F.col("doc_id"), 4) == 2)

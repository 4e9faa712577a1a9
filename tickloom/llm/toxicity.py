"""Toxicity scores from a recurrent network over overlapping windows.

Every word enters as itself and by its first and last four characters, so
unseen forms of a word still resemble it. The network scores windows of 32
words that overlap by half and cover the whole text. A document's score comes
from its most toxic window and from how many windows are toxic.

Labels are given for documents, not for windows. Training therefore takes each
toxic document's currently most toxic window as its example, against the
windows of clean documents.
"""

from __future__ import annotations

import io
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm.language import fold
from tickloom.llm.recurrent import WINDOW, Adam, gradients, logits, new_parameters, sigmoid
from tickloom.llm.shipping import ship_package
from tickloom.llm.text import Chunk, RangeHasher, text_chunks, word_spans
from tickloom.sources.tables import read_table

ROWS = 1 << 18
STRIDE = WINDOW // 2
EDGE = 4
THRESHOLD = 0.7
EPOCHS = 10
MIN_TEXTS = 4
#: Examples of a training step; fewer if there are few examples, for enough steps.
BATCH = 512
#: Windows scored together.
SCORED = 4096


@lru_cache(maxsize=1)
def word_breaks() -> np.ndarray:
    """Bytes that end a word: ASCII other than letters, digits and apostrophes."""
    return np.array([b < 128 and not (chr(b).isalnum() or b == 39) for b in range(256)])


def word_rows(chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
    """Each word's three rows of the input table, and each text's first word."""
    starts, ends, first = word_spans(chunk, word_breaks())
    hasher = RangeHasher(chunk.data, fold_case=True)
    parts = (hasher(starts, ends), hasher(starts, np.minimum(ends, starts + EDGE)) + np.uint64(1),
             hasher(np.maximum(starts, ends - EDGE), ends) + np.uint64(2))
    return np.stack([(h % np.uint64(ROWS)).astype(np.int64) for h in parts], axis=1), first


def windows(first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word numbers (word, window), mask, and text number of all windows. The
    last window of a text ends with it; a text without words has none."""
    n_words = np.diff(first)
    counts = np.where(n_words > 0, 1 + np.maximum(0, -(-(n_words - WINDOW) // STRIDE)), 0)
    text = np.repeat(np.arange(len(n_words)), counts)
    number = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    begin = np.minimum(number * STRIDE, np.maximum(0, n_words[text] - WINDOW))
    inside = begin + np.arange(WINDOW)[:, None]
    mask = (inside < n_words[text]).astype(np.float32)
    return first[text] + np.minimum(inside, n_words[text] - 1), mask, text


class ToxicityModel:
    def __init__(self, parameters: dict[str, np.ndarray], weights: np.ndarray):
        self.p, self.weights = parameters, weights

    def window_logits(self, rows: np.ndarray, words: np.ndarray, mask: np.ndarray) -> np.ndarray:
        table = self.p["rows"]
        found = []
        for at in range(0, words.shape[1], SCORED):
            used = rows[words[:, at:at + SCORED]]
            inputs = table[used[:, :, 0]] + table[used[:, :, 1]] + table[used[:, :, 2]]
            found.append(logits(self.p, inputs, mask[:, at:at + SCORED]))
        return np.concatenate(found) if found else np.zeros(0, np.float32)

    def evidence(self, chunk: Chunk) -> np.ndarray:
        """Per text: 1, its highest logit, its share of toxic windows, and the
        logarithm of its number of windows."""
        rows, first = word_rows(chunk)
        words, mask, text = windows(first)
        found = self.window_logits(rows, words, mask)
        highest = np.full(chunk.n, -10.0)
        np.maximum.at(highest, text, np.clip(found, -10, 10))
        count = np.bincount(text, minlength=chunk.n)
        toxic = np.bincount(text, weights=found > 0, minlength=chunk.n) / np.maximum(1, count)
        return np.stack([np.ones(chunk.n), highest, np.sqrt(toxic), np.log1p(count)], axis=1)

    def score(self, chunk: Chunk) -> np.ndarray:
        return sigmoid(self.evidence(chunk) @ self.weights)


def fit_logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Logistic regression with a small ridge, by Newton's method."""
    w = np.zeros(x.shape[1])
    for _ in range(25):
        p = sigmoid(x @ w)
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(w))
        w -= np.linalg.solve(hessian, x.T @ (p - y) + 0.1 * w)
    return w


def train(texts: list[str], labels: np.ndarray, seed: int = 7) -> ToxicityModel:
    """Train from a bounded sample of labelled texts."""
    chunks = list(text_chunks(pa.array(texts, pa.string())))
    if not chunks or len(set(labels.tolist())) < 2:  # nothing to tell apart
        share = float(labels.mean()) if len(labels) else 0.0
        bias = np.log((share + 1e-3) / (1 - share + 1e-3))
        return ToxicityModel(new_parameters(1, seed) | {"rows": np.zeros((ROWS, 12), np.float32)}, np.array([bias, 0, 0, 0]))
    parts, n_texts = [], np.zeros(ROWS, np.int32)
    for chunk in chunks:
        rows, first = word_rows(chunk)
        owner = np.repeat(np.arange(chunk.n), np.diff(first))[:, None]
        n_texts += np.bincount(np.unique(rows * chunk.n + owner) // chunk.n, minlength=ROWS).astype(np.int32)
        parts.append((rows.astype(np.int32), np.diff(first)))
    # Inputs of fewer than MIN_TEXTS texts stay zero: the network would learn those texts by heart.
    common = n_texts >= MIN_TEXTS
    known = np.concatenate([[0], np.flatnonzero(common)])
    compact = np.where(common, np.cumsum(common), 0).astype(np.int32)[np.concatenate([rows for rows, _ in parts])]
    words, mask, text = windows(np.concatenate([[0], np.cumsum(np.concatenate([n for _, n in parts]))]))
    words = words.astype(np.int32)
    del parts
    p = new_parameters(len(known), seed)
    p["rows"][0] = 0
    model, adam, random = ToxicityModel(p, np.zeros(4)), Adam(p), np.random.default_rng(seed)
    toxic = labels[text] == 1
    clean = np.flatnonzero(~toxic)
    for epoch in range(EPOCHS):
        positive = np.flatnonzero(toxic)
        if epoch:  # the most toxic window of each toxic document
            order = positive[np.lexsort((model.window_logits(compact, words[:, positive], mask[:, positive]), text[positive]))]
            positive = order[np.append(np.diff(text[order]) != 0, True)]
        negative = random.choice(clean, min(len(clean), 6 * len(positive)), replace=False)
        chosen = random.permutation(np.concatenate([positive, negative]))
        size = min(BATCH, max(16, len(chosen) // 24))
        for at in range(0, len(chosen), size):
            own = chosen[at:at + size]
            used = compact[words[:, own]]
            x = p["rows"][used].sum(axis=2)
            g, d_x, _ = gradients(p, x, mask[:, own], toxic[own].astype(np.float32))
            flat = used.reshape(-1)
            spread = np.repeat(d_x.reshape(-1, d_x.shape[2]), used.shape[2], axis=0)
            g["rows"] = np.stack([np.bincount(flat, spread[:, k], len(known)) for k in range(spread.shape[1])], axis=1).astype(np.float32)
            g["rows"][0] = 0
            adam.step(g)
    table = np.zeros((ROWS, p["rows"].shape[1]), np.float32)
    table[known[1:]] = p["rows"][1:]
    model = ToxicityModel(p | {"rows": table}, np.zeros(4))
    model.weights = fit_logistic(np.concatenate([model.evidence(c) for c in chunks]), labels.astype(float))
    return model


def learn_toxicity(docs: DataFrame, labels: DataFrame, max_toxic: int = 1_500, max_clean: int = 3_000) -> ToxicityModel:
    """Train on labelled documents, in one task; only the weights reach the driver.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). ``max_toxic`` and
    ``max_clean`` bound the documents used of either kind, chosen by a hash of
    their id. Rows without an id or label are left out.
    """
    ship_package(docs.sparkSession)
    ids = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    order = F.xxhash64("doc_id")
    chosen = ids.where("toxic = 1").orderBy(order).limit(max_toxic).union(ids.where("toxic = 0").orderBy(order).limit(max_clean))
    rows = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "toxic")

    def fit(batches):
        texts, toxic = [], []
        for batch in batches:
            texts += batch.column(1).to_pylist()
            toxic += batch.column(2).to_pylist()
        if texts:
            model, weights = train(texts, np.array(toxic)), io.BytesIO()
            np.savez(weights, weights=model.weights, **{f"p_{name}": value for name, value in model.p.items()})
            yield pa.RecordBatch.from_arrays([pa.array([weights.getvalue()])], ["model"])

    found = rows.repartition(1).sortWithinPartitions("doc_id", "text").mapInArrow(fit, "model binary").collect()
    if not found:
        return train([], np.zeros(0))
    arrays = np.load(io.BytesIO(found[0]["model"]))
    return ToxicityModel({name[2:]: arrays[name] for name in arrays.files if name != "weights"}, arrays["weights"])


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", id_column: str = "doc_id") -> DataFrame:
    """Score every whole text.

    Returns one row per input row: the id column, ``score`` (0 to 1) and
    ``predicted`` (1 from a score of 0.7). Null texts and those without words
    have no toxic window and score accordingly low.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast((model.p, model.weights))

    def score(batches):
        model = ToxicityModel(*shared.value)
        for batch in batches:
            for chunk in text_chunks(batch.column(1)):
                scores = model.score(chunk)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(chunk.first, chunk.n), pa.array(scores.astype(np.float64)),
                     pa.array((scores >= THRESHOLD).astype(np.int32))], ["id", "score", "predicted"])

    narrow = docs.select(docs[id_column].cast("long").alias("id"), docs[text].alias("text"))
    return narrow.mapInArrow(score, "id long, score double, predicted int").withColumnRenamed("id", id_column)


def trained_model(spark: SparkSession, base_dir: str) -> ToxicityModel:
    """The model of the stored labels, learned from two of three folds."""
    labels = read_table(spark, base_dir, "labels")
    return learn_toxicity(read_table(spark, base_dir, "documents"), labels.where(fold(labels["doc_id"], 3) != 1))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity scores of all documents."""
    docs = read_table(spark, base_dir, "documents")
    return score_toxicity(docs, trained_model(spark, base_dir)).withColumn("held_out", fold(F.col("doc_id"), 3) == 1)

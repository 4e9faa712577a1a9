"""Packing documents into batches of similar length.

A batch pads every document to the length of its bucket, so bucket boundaries
decide how much padding is computed. They are chosen by dynamic programming
over the length histogram of the whole corpus, which finds the boundaries
with the least padding for a given number of buckets. Batches then fill up
to a token budget inside each bucket.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.sources.tables import read_table

#: Lengths up to this one have a histogram bin each; above, bins are at most
#: 1/1024 of the length wide. So the histogram has at most about 1,000 bins
#: for each doubling of the longest text, whatever the number of documents.
EXACT_LENGTHS = 2048
#: Documents of a bucket are dealt into shards of about this many, each of
#: which fills its own batches, so no task holds a whole bucket.
SHARD_DOCUMENTS = 5_000


def word_count(text: Column) -> Column:
    """Words of a text: runs without ASCII white space. Null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def length_bin(length: Column) -> Column:
    """The upper end of a length's histogram bin."""
    step = F.greatest(F.lit(1.0), F.pow(F.lit(2.0), F.floor(F.log2(F.greatest(length, F.lit(1)))) - 10))
    return (F.ceil(length / step) * step).cast("long")


def best_boundaries(lengths: np.ndarray, counts: np.ndarray, n_buckets: int) -> list[int]:
    """Boundaries that minimise the padding of all documents.

    ``best[j]`` is the least padding of the first ``j`` bins with the buckets
    so far. The best last cut never moves left as ``j`` grows, so each bucket
    takes n log n steps by divide and conquer.
    """
    n = len(lengths)
    n_docs = np.concatenate([[0], np.cumsum(counts)]).astype(float)
    best = np.concatenate([[0.0], lengths * n_docs[1:]])  # padded tokens with one bucket
    cuts = []
    for _ in range(1, min(n_buckets, n)):
        new, cut = best.copy(), np.zeros(n + 1, int)
        spans = [(1, n, 0, n - 1)]
        while spans:
            low, high, first, last = spans.pop()
            if low > high:
                continue
            j = (low + high) // 2
            i = np.arange(first, min(last, j - 1) + 1)
            cost = best[i] + lengths[j - 1] * (n_docs[j] - n_docs[i])
            k = int(np.argmin(cost))
            new[j], cut[j] = cost[k], i[k]
            spans += [(low, j - 1, first, int(i[k])), (j + 1, high, int(i[k]), last)]
        best = new
        cuts.append(cut)
    ends, j = [], n
    for cut in reversed([np.zeros(n + 1, int), *cuts]):
        if j > 0:
            ends.append(int(lengths[j - 1]))
            j = int(cut[j])
    return sorted(set(ends))


def pack_documents(docs: DataFrame, length: Column, id_column: str = "doc_id",
                   n_buckets: int = 16, batch_tokens: int = 65_536) -> DataFrame:
    """Assign every document to a length bucket and a batch.

    Returns one row per input row: the id column, ``n_tokens``,
    ``bucket_length`` (what the batch pads to), ``bucket_shard`` and
    ``batch`` (together with the bucket, the batch's name), ``slot`` (place in
    the batch) and ``padding``. A batch holds as many documents of its
    bucket's length as fit the budget, and at least one: a document longer
    than the budget gets a batch of its own. Documents without tokens (null
    or empty texts) are packed like others, with length 0. Rows that repeat
    are packed each. An empty table gives no rows.
    """
    lengths = docs.select(docs[id_column].alias("id"), length.alias("n_tokens")) \
        .withColumn("bin", length_bin(F.col("n_tokens")))
    histogram = sorted((row["bin"], row["count"]) for row in lengths.groupBy("bin").count().collect())
    bins = np.array([b for b, _ in histogram], dtype=np.int64)
    counts = np.array([c for _, c in histogram], dtype=np.int64)
    ends = best_boundaries(bins, counts, n_buckets) if len(bins) else [0]
    bucket = F.element_at(F.filter(F.lit(ends), lambda e: e >= F.col("bin")), 1)
    shards = [max(1, -(-int(counts[(bins <= end) & (bins > start)].sum()) // SHARD_DOCUMENTS))
              for start, end in zip([-1, *ends], ends)]
    n_shards = F.element_at(F.lit(shards), F.array_position(F.lit(ends), F.col("bucket_length")).cast("int"))
    capacity = F.greatest(F.lit(1), F.floor(F.lit(batch_tokens) / F.greatest(F.col("bucket_length"), F.lit(1))))
    in_shard = Window.partitionBy("bucket_length", "bucket_shard").orderBy("order", "id", "n_tokens")
    order = F.xxhash64("id", "n_tokens")
    return (lengths
            .withColumn("bucket_length", bucket.cast("long"))
            .withColumn("order", order)
            .withColumn("bucket_shard", F.pmod(F.shiftright("order", 20), n_shards).cast("int"))
            .withColumn("place", F.row_number().over(in_shard) - 1)
            .select(F.col("id").alias(id_column), "n_tokens", "bucket_length", "bucket_shard",
                    F.floor(F.col("place") / capacity).cast("long").alias("batch"),
                    (F.col("place") % capacity).cast("int").alias("slot"),
                    (F.col("bucket_length") - F.col("n_tokens")).alias("padding")))


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Batches for all documents, with words as tokens."""
    docs = read_table(spark, base_dir, "documents")
    return pack_documents(docs, word_count(docs["text"]))

"""URL filtering against a list of sites and path prefixes.

A listed entry names a host and the start of a path, and holds for the host's
subdomains too. A page can therefore only match keys made from its own URL:
each parent domain joined with the first characters of its path, for the path
lengths that occur in the list. A blocked Bloom filter of the listed keys is
asked while pages are read, so pages that are surely not listed get their
verdict at once. Only possible hits are shuffled; an exact hash join with the
list then removes the filter's false positives.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm.shipping import ship_package
from tickloom.sources.tables import read_table

#: Filter size in 64-bit blocks (8 MB). All bits of one key lie in one block,
#: so a test reads one word. Half a million listed keys keep the share of
#: false positives under 1 %; longer lists pass more keys on to the join,
#: which stays exact.
MAX_BLOCKS = 1 << 20
BITS_PER_KEY = 6

#: Site rules of the stored pages: verdict, host, start of the path.
PAGE_RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; empty without ``://``."""
    after = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.translate(F.regexp_extract(after, r"^([^/?#]*)", 1),
                       "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    path = F.regexp_extract(after, r"^[^/?#]*([^?#]*)", 1)
    return host, path


def block_and_mask(hashes: np.ndarray, n_blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """The block of each 64-bit hash, and its bits in that block."""
    hashes = hashes.astype(np.int64).view(np.uint64)
    blocks = (hashes >> np.uint64(40)) % np.uint64(n_blocks)
    mask = np.zeros(len(hashes), np.uint64)
    for k in range(BITS_PER_KEY):
        mask |= np.uint64(1) << ((hashes >> np.uint64(6 * k)) & np.uint64(63))
    return blocks.astype(np.int64), mask


def bloom_filter(keys: DataFrame, n_blocks: int) -> np.ndarray:
    """The filter's blocks. Spark builds them; the driver gets ``n_blocks`` words at most."""
    h = F.col("hash")
    mask = F.lit(0).cast("long")
    for k in range(BITS_PER_KEY):
        bit = F.shiftrightunsigned(h, 6 * k).bitwiseAND(F.lit(63)).cast("int")
        mask = mask.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), bit))
    rows = (keys.select(F.xxhash64("key").alias("hash"))
            .select((F.shiftrightunsigned(h, 40) % n_blocks).alias("block"), mask.alias("mask"))
            .groupBy("block").agg(F.bit_or("mask").alias("mask")).toPandas())
    words = np.zeros(n_blocks, np.uint64)
    words[rows["block"].to_numpy(np.int64)] = rows["mask"].to_numpy(np.int64).view(np.uint64)
    return words


def listed_keys(rules: DataFrame) -> DataFrame:
    """The key, name, part lengths and verdict of each different rule.

    Rules with a null part are left out; "block" wins among repeats of one rule.
    """
    return (rules.where("host is not null and path is not null and verdict is not null")
            .select(F.concat("host", "path").alias("rule"), F.concat_ws("\n", "host", "path").alias("key"),
                    F.length("host").alias("host_length"), F.length("path").alias("path_length"), "verdict")
            .groupBy("rule", "key", "host_length", "path_length").agg(F.max("verdict").alias("verdict")))


def with_possible_keys(parts: DataFrame, listed: DataFrame) -> DataFrame:
    """Add ``keys``: each row's keys that the filter of ``listed`` lets pass."""
    spark = parts.sparkSession
    size = listed.agg(F.count("*").alias("n"), F.collect_set("path_length").alias("lengths")).first()
    n_blocks = 1 << max(6, min(MAX_BLOCKS.bit_length() - 1, int(max(size["n"], 1) // 4).bit_length()))
    ship_package(spark)
    words = spark.sparkContext.broadcast(bloom_filter(listed, n_blocks))

    names = [*parts.columns, "keys"]

    def pass_filter(batches):
        for batch in batches:
            *others, keys, hashes = batch.columns
            blocks, mask = block_and_mask(hashes.flatten().to_numpy(zero_copy_only=False), len(words.value))
            maybe = (words.value[blocks] & mask) == mask
            ends = np.cumsum(keys.value_lengths().to_numpy(zero_copy_only=False))
            left = np.append(0, np.cumsum(maybe))[np.append(0, ends)]
            passed = pa.ListArray.from_arrays(pa.array(left, pa.int32()), keys.flatten().filter(pa.array(maybe)))
            yield pa.RecordBatch.from_arrays([*others, passed], names)

    labels = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    lengths = F.filter(F.lit(sorted(size["lengths"]) or [0]), lambda n: n <= F.length("path"))
    keys = F.flatten(F.transform(domains, lambda domain: F.transform(
        lengths, lambda n: F.concat_ws("\n", domain, F.substring("path", F.lit(1), n)))))
    rows = parts.withColumn("keys", F.when(F.col("host") != "", keys).otherwise(F.array().cast("array<string>")))
    return rows.withColumn("hashes", F.transform("keys", lambda key: F.xxhash64(key))).mapInArrow(pass_filter, rows.schema)


def filter_pages(pages: DataFrame, rules: DataFrame, default: str = "allow",
                 url: str = "url", id_column: str = "page_id") -> DataFrame:
    """Judge every page by the longest listed rule that fits its URL.

    ``rules`` has ``verdict``, ``host`` and ``path``. Returns one row per input
    row, repeated ones included: the id column, ``host``, ``path``, ``rule``
    (null if none fits) and ``verdict`` (``default`` if none fits). Of rules of
    equal length, the one with the longer host wins; "block" wins among repeats
    of one rule. Rules with a null part fit nothing.
    Null URLs and those without ``://`` have an empty host and path and get
    the default. Other columns of ``pages`` play no part.
    """
    host, path = url_parts(pages[url])
    listed = listed_keys(rules)
    parts = with_possible_keys(pages.select(pages[id_column].alias("id"), host.alias("host"), path.alias("path")), listed)
    possible = parts.where(F.size("keys") > 0)
    best = F.max(F.struct(F.col("host_length") + F.col("path_length"), "host_length", "rule", "verdict")).alias("best")
    judged = (possible.select("host", "path", "keys").distinct().select("host", "path", F.explode("keys").alias("key"))
              .join(listed, "key").groupBy("host", "path").agg(best).select("host", "path", "best.rule", "best.verdict"))
    verdicts = possible.drop("keys").join(judged, ["host", "path"], "left").select("id", "host", "path", "rule", "verdict")
    unlisted = parts.where(F.size("keys") == 0) \
        .select("id", "host", "path", F.lit(None).cast("string").alias("rule"), F.lit(None).cast("string").alias("verdict"))
    return verdicts.union(unlisted).select(
        F.col("id").alias(id_column), "host", "path", "rule", F.coalesce("verdict", F.lit(default)).alias("verdict"))


def judged_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Verdicts for all stored pages under the site rules."""
    rules = spark.createDataFrame(PAGE_RULES, "verdict string, host string, path string")
    return filter_pages(read_table(spark, base_dir, "pages"), rules)

"""From raw documents to packed training batches.

Each stage is a function of ``(spark, docs, base_dir)``. All but the last
return the columns of the stored documents, with rows or text removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm.near_duplicates import group_near_duplicates
from tickloom.llm.packing import pack_documents, word_count
from tickloom.llm.quality import judge_quality
from tickloom.llm.repeats import remove_repeats
from tickloom.llm.toxicity import score_toxicity, trained_model
from tickloom.session import work_dir
from tickloom.sources.tables import read_table

#: Documents that share so many of their shingles, in percent, are near copies.
NEAR_PERCENT = 80


def free_name(docs: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``docs`` has it."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name


def with_row_key(docs: DataFrame) -> tuple[DataFrame, str]:
    """Add a hash of the whole row, and tell its column's name.

    Ids can be missing or shared by different texts. Rows with one key are equal
    in every column, so a verdict on one of them holds for all.
    """
    key = free_name(docs, "row_key")
    return docs.withColumn(key, F.xxhash64(*docs.columns, *[docs[c].isNull() for c in docs.columns])), key


def without(rows: DataFrame, rejected: DataFrame, key: str) -> DataFrame:
    """Rows whose key isn't among ``rejected``, without the key."""
    return rows.join(rejected.select(key).distinct(), key, "left_anti").drop(key)


def drop_low_quality(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that fail the base rules or are outliers of their group.

    Null and empty texts fail the base rules."""
    rows, key = with_row_key(docs)
    return without(rows, judge_quality(rows, id_column=key).where("not kept"), key)


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that the network, trained on the stored labels, finds toxic."""
    rows, key = with_row_key(docs)
    scored = score_toxicity(rows, trained_model(spark, base_dir), id_column=key)
    return without(rows, scored.where("predicted = 1"), key)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the
    smallest id if any has one, and one of rows that are equal throughout."""
    rows, key = with_row_key(docs)
    groups = group_near_duplicates(rows, NEAR_PERCENT, id_column=key).select(key, "component_id").distinct()
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", key)).alias("first")
    kept = rows.select(key, "doc_id").join(groups, key).groupBy("component_id").agg(first)
    return rows.join(kept.select(f"first.{key}"), key, "left_semi").dropDuplicates([key]).drop(key)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Cut passages of 200 bytes and more that occur elsewhere in what is left."""
    left = remove_repeats(docs, facts=free_name(docs, "repeats"))
    return left.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Assign the remaining documents to length buckets and batches."""
    return pack_documents(docs, word_count(docs["text"]))


STAGES = [
    ("quality rules", drop_low_quality),
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the stored documents, storing what each one leaves."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        path = work_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, base_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

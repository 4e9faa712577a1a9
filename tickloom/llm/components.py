"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.session import work_dir


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each node can reach.

    ``links`` has ``a`` and ``b`` (long). Returns ``node`` and ``root`` for
    every node that isn't itself the smallest of its component. Links are
    turned into stars around ever smaller nodes: first each node hands its
    larger neighbours to its smallest one, then its smaller ones. The number
    of passes grows with the logarithm of the longest path. Each pass is
    written to the shared working folder, so a lost executor costs no earlier
    pass, and only a count and a checksum reach the driver.
    """
    spark = links.sparkSession

    def stored(rows: DataFrame) -> tuple[DataFrame, tuple]:
        path = work_dir(spark, "links")
        rows.write.parquet(path)
        rows = spark.read.parquet(path)
        state = rows.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        return rows, tuple(state)

    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, state = stored(links)
    while state[0]:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b") \
            .union(least).distinct()
        links, new = stored(small)
        if new == state:
            break
        state = new
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))

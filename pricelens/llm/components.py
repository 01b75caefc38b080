"""Connected components of a graph held in tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.llm.storage import stored

#: Rows of two numbers in each file of the tables between steps, so that small graphs do not make many small files.
FILE_ROWS = 1_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node of `edges` (a long, b long) with the smallest node that it reaches.

    Alternates two steps until nothing changes: every node hands its larger neighbours to its
    smallest one, then its smaller neighbours. Paths shorten by half or more each time, and no step
    gathers a node's neighbours in one row. Smallest neighbours are stored before they are joined, so
    that a node with very many edges can be split between tasks. Returns node, component; a table without edges gives no
    rows. Loops and repeated edges change nothing.
    """
    pairs = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = _summary(pairs)
    while True:
        files = before[0] // FILE_ROWS + 1
        both = pairs.union(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = stored(both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low")).coalesce(files))
        larger = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        larger = stored(larger.where("a <> b").distinct().coalesce(files))
        low = stored(larger.groupBy("a").agg(F.min("b").alias("low")).coalesce(files))
        joined = larger.join(low, "a")
        smaller = joined.select(F.col("b").alias("a"), F.col("low").alias("b")).union(joined.select("a", F.col("low").alias("b")))
        pairs = stored(smaller.where("a <> b").distinct().coalesce(files))
        after = _summary(pairs)
        if after == before:
            break
        before = after
    roots = pairs.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)


def _summary(pairs: DataFrame) -> tuple:
    """The number of pairs and a sum of their hashes, which tells whether a step changed them."""
    return tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

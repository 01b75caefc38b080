"""Exact duplicate documents by merging sorted runs of digests in a tree."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.llm.storage import stored
from pricelens.sources.tables import read_table

#: The merge tree has 2 ** RUN_BITS runs at its leaves. Each level merges 2 ** LEVEL_BITS neighbours into one.
RUN_BITS, LEVEL_BITS = 6, 3
#: A run is cut into ranges by the leading hex digits of its digests, so that a merge is many tasks.
RANGE_DIGITS = 3
_KEY = ["text_sha256", "proof", "size"]


def folded(text: Column) -> Column:
    """The text with A-Z, and nothing else, in lower case; null becomes empty."""
    return F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def _merged(runs: DataFrame) -> DataFrame:
    """One entry per run and text: the surviving id and the number of copies.

    A maximum over structs is taken over sorted rows: each task sorts by digest, and equal ones meet as neighbours.
    """
    best = runs.groupBy("range", "run", *_KEY).agg(F.max(F.struct("keep_id")).alias("best"), F.sum("group_size").alias("group_size"))
    return best.select("range", "run", *_KEY, "best.keep_id", "group_size")


def exact_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Find equal texts and the row of each that stays: the one with the largest doc_id.

    `docs` needs doc_id (unique) and text; other columns are ignored. Texts are equal when they are
    identical after lower-casing A-Z; null counts as empty. Returns one row per input row: doc_id,
    keep_id, group_size, kept, text_sha256 (lower-case hex).

    Digests are dealt into runs by doc_id and sorted within each. Round by round, the runs whose numbers
    differ in their last bits are merged, range by range: equal digests, verified by a second hash and
    the text's length, become one entry with the surviving id and a count. A text with very many copies
    so shrinks to one entry a run before runs meet.
    """
    digests = stored(docs.select("doc_id", folded(F.col("text")).alias("text")).select(
        "doc_id", F.sha2("text", 256).alias("text_sha256"), F.xxhash64("text").alias("proof"), F.octet_length("text").alias("size")))
    runs = _merged(digests.select(
        F.substring("text_sha256", 1, RANGE_DIGITS).alias("range"), F.pmod(F.xxhash64("doc_id"), F.lit(1 << RUN_BITS)).alias("run"),
        *_KEY, F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size")))
    for _ in range(0, RUN_BITS, LEVEL_BITS):
        runs = _merged(runs.withColumn("run", F.shiftright("run", LEVEL_BITS)).repartition("range", "run"))
    copied = stored(runs.where("group_size > 1").drop("range", "run"))
    return digests.join(copied, _KEY, "left").select(
        "doc_id", F.coalesce("keep_id", "doc_id").alias("keep_id"), F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (F.coalesce("keep_id", "doc_id") == F.col("doc_id")).alias("kept"), "text_sha256")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the folder's `documents` table with the equal document that stays."""
    return exact_duplicate_groups(read_table(spark, folder, "documents"))

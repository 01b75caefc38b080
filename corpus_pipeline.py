"""From raw documents to packed training sequences.

Each stage is a function of (spark, documents, folder of tables). All but the last return the
documents that go on, with the columns of `documents`. `run` writes every stage's result to the
shared folder and reads it again, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.llm.line_duplicates import without_repeated_lines
from pricelens.llm.membership import without_members
from pricelens.llm.mixing import mixed_documents
from pricelens.llm.near_duplicates import near_duplicate_groups
from pricelens.llm.packing import pack_documents
from pricelens.llm.quality import score_quality
from pricelens.llm.storage import stored
from pricelens.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    judged = score_quality(docs, read_table(spark, folder, "labels"))
    return without_members(stored(judged.where("not keep").select("doc_id").distinct()), docs, "doc_id")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop lines that repeat earlier ones, and documents that have nothing else."""
    cleaned = without_repeated_lines(docs)
    cleaned = cleaned.where((F.size("removed_lines") == 0) | F.col("text").rlike(r"\S")).select(*docs.columns)
    return cleaned.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else cleaned


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of near-duplicate documents, keep the one with the smallest doc_id."""
    groups = near_duplicate_groups(docs)
    return without_members(stored(groups.where("doc_id <> component_id").select("doc_id").distinct()), docs, "doc_id")


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat documents of small sources, so that the mix meets its target weights."""
    return mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put all tokens into sequences of at most 2048, with the word tokenizer in TOKENIZER_DIR."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality", keep_good_documents),
    ("repeated lines", drop_repeated_lines),
    ("near duplicates", keep_one_of_each_group),
    ("mix", mix),
    ("pack", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's `documents` table."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder))
    return docs

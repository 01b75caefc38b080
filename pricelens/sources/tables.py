"""Reading the input tables of a landing zone folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "hospitals", "index_texts", "mrf_files", "mrf_lines", "fetch_log", "medicare_benchmarks",
    "extract_ledger", "layout_snapshots", "payer_group_rules", "rate_exports", "refreshed_rates",
)


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table of a folder; column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(folder, name))


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """A table without rows that Spark plans as empty; without the limit, reading it would start a Python worker
    on every core."""
    return spark.createDataFrame([], schema).limit(0)

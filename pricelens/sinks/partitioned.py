"""Hospital-partitioned rate tables (silver and gold layers)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.schemas import CANONICAL_COLUMNS, CANONICAL_SCHEMA


def write_by_hospital(rates: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write canonical rows as Parquet partitioned by ``hospital_key`` and return the written table.

    Rows are range-partitioned on their hospital and place before the write, so each task writes few
    hospital folders, and a very large hospital is spread over several tasks whatever its files' format.
    """
    data = rates.select(*CANONICAL_COLUMNS)
    nparts = int(rates.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    place = ["hospital_key", "source_file_name", "source_row_index", "source_json_path", "payer_name", "plan_name"]
    data.repartitionByRange(nparts, *place).write.mode(mode).partitionBy("hospital_key").parquet(path)
    return read_by_hospital(rates.sparkSession, path)


def read_by_hospital(spark, path: str, hospitals=None) -> DataFrame:
    """Read a hospital-partitioned rate table; a hospital filter prunes partitions."""
    df = spark.read.schema(CANONICAL_SCHEMA).parquet(path)
    if hospitals is not None:
        df = df.where(F.col("hospital_key").isin(list(hospitals)))
    return df.select(*CANONICAL_COLUMNS)


def combine_hospital_rates(spark, path: str, roster: DataFrame, keys=None) -> DataFrame:
    """The stored rates of chosen hospitals in one table, unchanged, or of all that have any with ``keys`` None.

    Keys compare exactly. A column that stored rates lack is null. Raises ValueError for keys that the
    roster does not have, which it names, and when no chosen hospital has stored rates.
    """
    if keys is not None:
        keys = set(keys)
        known = {r.hospital_key for r in roster.where(F.col("hospital_key").isin(list(keys))).select("hospital_key").distinct().collect()}
        if keys - known:
            raise ValueError(f"not in the roster: {', '.join(sorted(keys - known))}")
    rates = read_by_hospital(spark, path, keys)
    if rates.isEmpty():
        raise ValueError("no chosen hospital has stored rates")
    return rates

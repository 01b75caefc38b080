"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pricelens.session import new_output_dir


def stored(df: DataFrame) -> DataFrame:
    """Write a table once and read it back, so that a lost executor costs no recomputation."""
    spark = df.sparkSession
    path = new_output_dir(spark, "llm")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)

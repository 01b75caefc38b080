"""Layout drift: this run's header fingerprints against the previous snapshot, per hospital."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def layout_drift(previous: DataFrame, current: DataFrame) -> DataFrame:
    """``new`` (only current), ``gone`` (only previous), ``unchanged`` (equal hashes) or ``changed``."""
    p = previous.select("hospital_key", F.col("header_sha256").alias("previous_sha256"))
    c = current.select("hospital_key", F.col("header_sha256").alias("current_sha256"),
                       F.col("file_name").alias("current_file_name"))
    j = p.join(c, "hospital_key", "full_outer")
    status = (F.when(F.col("previous_sha256").isNull(), F.lit("new"))
              .when(F.col("current_sha256").isNull(), F.lit("gone"))
              .when(F.col("previous_sha256") == F.col("current_sha256"), F.lit("unchanged"))
              .otherwise(F.lit("changed")))
    return j.select("hospital_key", "previous_sha256", "current_sha256", "current_file_name",
                    status.alias("drift_status"))

"""A rate table by hospital in which a version writes only the hospitals that changed.

A version's rates are in ``v=<number>/hospital_key=<key>`` under the table's root. A manifest, one row per
hospital, names the version that holds its current rates; all others stay where earlier versions wrote them.
The manifest is kept as a snapshot table, so readers see a whole version or none of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.schemas import CANONICAL_COLUMNS, CANONICAL_DDL
from pricelens.sinks.partitioned import write_by_hospital
from pricelens.sinks.snapshots import version_path
from pricelens.sources.tables import empty_table

#: ``benchmarks`` is the content id of the Medicare table that the hospital's rates were joined to.
MANIFEST_DDL = "hospital_key string, silver_relpath string, version long, benchmarks string"


def write_hospitals(rates: DataFrame, root: str, version: int) -> None:
    """Write the changed hospitals' rates as ``version``; writing it again replaces it."""
    write_by_hospital(rates, version_path(root, version), mode="overwrite")


def read_hospitals(spark: SparkSession, root: str, manifest: DataFrame) -> DataFrame:
    """The current rates of the manifest's hospitals; only folders that it names are read."""
    paths = [version_path(root, r.version) for r in manifest.select("version").distinct().collect()]
    if not paths:
        return empty_table(spark, CANONICAL_DDL)
    rates = spark.read.schema(f"{CANONICAL_DDL}, v long").option("basePath", root).parquet(*paths)
    current = manifest.select("hospital_key", F.col("version").alias("v"))
    return rates.join(current, ["hospital_key", "v"], "left_semi").select(*CANONICAL_COLUMNS)

"""Checks of hospitals' publications, from their index to the price file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.operators import compliance
from pricelens.plans.discovery import discovery_manifest
from pricelens.plans.landing import Landing
from pricelens.sources.tables import read_table


def publication_compliance(spark: SparkSession, folder: str) -> DataFrame:
    """Per roster hospital, the publication rules that it breaks."""
    land = Landing(spark, folder, only_selected=True)
    manifest, _ = discovery_manifest(spark, folder)
    _, documents = land.json_parts
    dates = land.preamble.select("file_id", "last_updated_on").union(documents.select("file_id", "last_updated_on"))
    names = land.files.select("file_id", "file_name")
    files = (land.selected.select("file_id", "hospital_key").join(names, "file_id")
             .join(land.templates.select("file_id", "family"), "file_id", "left").join(dates, "file_id", "left"))
    return compliance.publication_compliance(read_table(spark, folder, "hospitals"), manifest, files.select(
        "hospital_key", "file_name", F.col("family"), "last_updated_on"))

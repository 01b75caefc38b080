"""Roster, discovery and fetch-planning jobs over a folder's tables."""

from __future__ import annotations

import os

from pricelens.operators import discovery as disc
from pricelens.session import new_output_dir
from pricelens.sources.tables import read_table


def validate_roster(spark, folder, out_dir=None):
    """Valid roster rows; rows missing required values are written aside with a reason."""
    valid, quarantine = disc.validate_roster(read_table(spark, folder, "hospitals"))
    target = out_dir or new_output_dir(spark, "roster")
    quarantine.write.mode("errorifexists").parquet(os.path.join(target, "quarantine"))
    return valid


def select_roster(spark, folder, keys=None, tier=None):
    return disc.select_roster(read_table(spark, folder, "hospitals"), keys, tier)


def parse_index_entries(spark, folder):
    return disc.parse_index_entries(read_table(spark, folder, "index_texts"))


def discovery_manifest(spark, folder):
    return disc.discover_sources(read_table(spark, folder, "hospitals"), read_table(spark, folder, "index_texts"))


def discover_sources(spark, folder, out_dir=None):
    """The discovery manifest, written with each hospital's entry list as one snapshot."""
    from pyspark.sql import functions as F

    manifest, entries = discovery_manifest(spark, folder)
    lists = entries.groupBy("hospital_key").agg(
        F.array_sort(F.collect_list(F.struct("entry_pos", "location_name", "source_page_url", "mrf_url",
                                             "contact_name", "contact_email"))).alias("entries"))
    snapshot = manifest.join(lists, "hospital_key", "left").withColumn("discovered_at", F.current_timestamp())
    target = out_dir or new_output_dir(spark, "manifest")
    snapshot.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target).select(*manifest.columns)


def plan_fetches(spark, folder, force=False):
    manifest, _ = discovery_manifest(spark, folder)
    return disc.plan_fetches(manifest, read_table(spark, folder, "fetch_log"), read_table(spark, folder, "mrf_files"),
                             force)

"""Jobs over two rate exports of a folder: the published one (``rate_exports``) and its refresh (``refreshed_rates``)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from pricelens.operators import publishing as pub
from pricelens.operators import rate_history as history
from pricelens.session import new_output_dir
from pricelens.sinks.partitioned import write_by_hospital
from pricelens.sources.tables import read_table


def refresh_state_diff(spark: SparkSession, folder: str) -> DataFrame:
    """What the refresh did to each hospital's rates."""
    return pub.refresh_state_diff(read_table(spark, folder, "rate_exports"), read_table(spark, folder, "refreshed_rates"))


def publish_refresh(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Publish the refresh for every hospital that meets the quality expectations; return the report.

    Writes three tables under ``out_dir``: ``report``, ``rates`` (the published table, by hospital)
    and ``held_back`` (new rows that were not published, with the reason).
    """
    published, refreshed = read_table(spark, folder, "rate_exports"), read_table(spark, folder, "refreshed_rates")
    target = out_dir or new_output_dir(spark, "published")
    pub.publication_report(published, refreshed).write.parquet(os.path.join(target, "report"))
    report = spark.read.parquet(os.path.join(target, "report"))
    write_by_hospital(pub.published_rates(published, refreshed, report), os.path.join(target, "rates"))
    pub.held_back_rates(refreshed, report).write.parquet(os.path.join(target, "held_back"))
    return report


def rate_history(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The versions of every rate over both exports, each added as one run to a history table under ``out_dir``."""
    target = out_dir or new_output_dir(spark, "rate_history")
    for run, table in enumerate(("rate_exports", "refreshed_rates"), 1):
        history.add_run(spark, target, read_table(spark, folder, table), run)
    return history.read_history(spark, target)

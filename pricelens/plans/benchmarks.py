"""Benchmark jobs over a folder's Medicare table and rate export."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.operators import benchmarks as bm
from pricelens.operators import price_estimates
from pricelens.operators import provider_ids as ids
from pricelens.operators.dashboard import load_dashboard_rates
from pricelens.session import new_output_dir
from pricelens.sinks.partitioned import write_by_hospital
from pricelens.sources.tables import read_table


def raw_benchmarks(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "medicare_benchmarks")


def load_benchmarks(spark, folder):
    return bm.load_benchmarks(raw_benchmarks(spark, folder))


def build_provider_benchmarks(spark, folder):
    return bm.build_provider_benchmarks(load_benchmarks(spark, folder))


def benchmark_drg_summary(spark, folder):
    return bm.benchmark_drg_summary(load_benchmarks(spark, folder))


def snapshot_id(spark, folder) -> str:
    """Content id of the Medicare table (one aggregated value)."""
    return bm.benchmark_snapshot(raw_benchmarks(spark, folder)).first()["snapshot"]


def benchmark_rates(spark, folder, rates: DataFrame, snapshot: str | None = None) -> DataFrame:
    snap = snapshot if snapshot is not None else snapshot_id(spark, folder)
    return bm.rebenchmark_rates(rates, load_benchmarks(spark, folder), snap)


def rebenchmark_rates(spark, folder, snapshot=None, out_dir=None):
    """Re-benchmark the exported rates, write them partitioned by hospital and read them back.

    The per-hospital row counts are written beside the data as ``row_counts``.
    """
    out = benchmark_rates(spark, folder, read_table(spark, folder, "rate_exports"), snapshot)
    target = out_dir or new_output_dir(spark, "joined")
    written = write_by_hospital(out, os.path.join(target, "rates"))
    written.groupBy("hospital_key").agg(F.count(F.lit(1)).alias("rows")).coalesce(1).write.mode(
        "errorifexists").json(os.path.join(target, "row_counts"))
    return written


def dataset_dq_flags(spark, folder, snapshot=None):
    out = benchmark_rates(spark, folder, read_table(spark, folder, "rate_exports"), snapshot)
    return bm.dataset_dq_flags(out)


def estimate_commercial_prices(spark, folder):
    """What insurers pay at every Medicare provider, from the ratios of its peers."""
    rates = load_dashboard_rates(read_table(spark, folder, "rate_exports"))
    return price_estimates.estimate_commercial_prices(rates, build_provider_benchmarks(spark, folder))


def assign_provider_ids(spark, folder, out_dir=None):
    """Medicare ids of the roster's hospitals. Those with several candidates are also written apart, for review."""
    target = out_dir or new_output_dir(spark, "provider_ids")
    ids.assign_provider_ids(read_table(spark, folder, "hospitals"), load_benchmarks(spark, folder)).write.parquet(
        os.path.join(target, "assigned"))
    assigned = spark.read.parquet(os.path.join(target, "assigned"))
    assigned.where("method = 'ambiguous'").write.parquet(os.path.join(target, "ambiguous"))
    return assigned

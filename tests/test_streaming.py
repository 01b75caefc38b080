"""Streaming jobs end equal to their batch versions, whatever the batch split, order and restarts."""

import os

from pyspark.sql import functions as F

from landing_zone import write_zone
from pricelens.plans import landing, refresh
from compare import same_rows, spark_rows
from pricelens.streaming import landing as streams


def _split(df, path, parts, seed):
    """Write ``df`` shuffled into ``parts`` files, so a stream sees several batches in an arbitrary order."""
    df.withColumn("_r", F.rand(seed)).repartition(parts).sortWithinPartitions("_r").drop("_r").write.parquet(path)
    return path


def test_artifact_history_stream_equals_batch(spark, sf001, scratch):
    log = spark.read.parquet(os.path.join(sf001, "fetch_log.parquet"))
    # Repeat a third of the rows so that exact repeats arrive in other batches.
    noisy = log.unionByName(log.sample(fraction=0.34, seed=3))
    source = _split(noisy, os.path.join(scratch, "log"), 5, seed=11)
    state = os.path.join(scratch, "state")
    got = streams.stream_artifact_history(spark, sf001, history_dir=state, source=source, max_files_per_trigger=1)
    want = refresh.artifact_history(spark, sf001)
    ok, extra, missing = same_rows(spark_rows(got)[1], spark_rows(want)[1])
    assert ok, (extra, missing)
    assert got.groupBy("hospital_key").agg(F.sum(F.col("is_active").cast("int")).alias("n")).where("n != 1").count() == 0
    # A restart from the same checkpoint finds nothing new and leaves the table as it was.
    again = streams.stream_artifact_history(spark, sf001, history_dir=state, source=source, max_files_per_trigger=1)
    assert same_rows(spark_rows(again)[1], spark_rows(want)[1])[0]


def test_artifact_catalog_stream_equals_batch(spark, sf001, scratch):
    files = spark.read.parquet(os.path.join(sf001, "mrf_files.parquet"))
    source = _split(files, os.path.join(scratch, "files"), 4, seed=5)
    state = os.path.join(scratch, "catalog")
    got = streams.stream_artifact_catalog(spark, sf001, table_dir=state, source=source, max_files_per_trigger=1)
    want = landing.catalog_artifacts(spark, sf001)
    assert got.count() == got.select("file_id").distinct().count()
    ok, extra, missing = same_rows(spark_rows(got.select(*want.columns))[1], spark_rows(want)[1])
    assert ok, (extra, missing)
    again = streams.stream_artifact_catalog(spark, sf001, table_dir=state, source=source, max_files_per_trigger=1)
    assert again.count() == want.count()


def test_rate_refresh_stream_equals_batch_refresh(spark, sf0001, scratch):
    from pricelens.schemas import CANONICAL_COLUMNS

    files = spark.read.parquet(os.path.join(sf0001, "mrf_files.parquet"))
    source = _split(files, os.path.join(scratch, "files"), 3, seed=7)
    got = streams.stream_rate_refresh(spark, sf0001, state_dir=os.path.join(scratch, "stream"), source=source,
                                      max_files_per_trigger=1)
    want = refresh.incremental_refresh(spark, sf0001, state_dir=os.path.join(scratch, "batch"))
    stable = [c for c in CANONICAL_COLUMNS if c != "extracted_at"]
    ok, extra, missing = same_rows(spark_rows(got.select(*stable))[1], spark_rows(want.select(*stable))[1])
    assert ok, (list(extra)[:2], list(missing)[:2])


def test_rate_refresh_stream_starts_without_rates(spark, sf0001, scratch):
    """The files are made up: the first holds no charges in scope, the second, which lands later, holds one."""
    head = "description,code|1,code|1|type,payer_name,plan_name,standard_charge|negotiated_dollar\n"
    zone = write_zone(spark, scratch, [("0001", "a_standardcharges.csv", (head + "Scan,70000,CPT,P,Q,5\n").encode()),
                                       ("0002", "b_standardcharges.csv", (head + "Knee,27447,CPT,P,Q,900\n").encode())])
    for name in ("medicare_benchmarks", "extract_ledger"):
        spark.read.parquet(os.path.join(sf0001, f"{name}.parquet")).limit(0).write.parquet(os.path.join(zone, f"{name}.parquet"))
    files, source, state = spark.read.parquet(os.path.join(zone, "mrf_files.parquet")), os.path.join(scratch, "landed"), os.path.join(scratch, "state")
    files.where("file_id = 0").write.parquet(source)
    assert streams.stream_rate_refresh(spark, zone, state_dir=state, source=source).collect() == []
    files.where("file_id = 1").write.mode("append").parquet(source)
    found = streams.stream_rate_refresh(spark, zone, state_dir=state, source=source).collect()
    assert [(r.hospital_key, r.negotiated_amount) for r in found] == [("0002", 900.0)]

"""Incremental refresh: the first run extracts, a rerun is a no-op, and it equals a full extraction."""

import os

from pyspark.sql import functions as F

from landing_zone import write_zone
from pricelens.plans import refresh
from compare import same_rows, spark_rows
from pricelens.schemas import CANONICAL_COLUMNS
from pricelens.sinks.hospital_versions import MANIFEST_DDL, read_hospitals
from pricelens.sinks.partitioned import read_by_hospital
from pricelens.sources.tables import empty_table

# Columns that differ between runs by design: the run time.
RUN_STAMPS = {"extracted_at"}


def _stable(df):
    return df.select(*[c for c in CANONICAL_COLUMNS if c not in RUN_STAMPS])


def test_rerun_is_a_no_op(spark, sf0001, scratch):
    first = refresh.incremental_refresh(spark, sf0001, state_dir=scratch)
    n1 = first.count()
    ledger1 = refresh.current_ledger(spark, scratch)
    second = refresh.incremental_refresh(spark, sf0001, state_dir=scratch)
    assert second.count() == n1
    assert same_rows(spark_rows(_stable(first))[1], spark_rows(_stable(second))[1])[0]
    ledger2 = refresh.current_ledger(spark, scratch)
    # Nothing was re-extracted: every ledger row is unchanged, recorded time included.
    assert same_rows(spark_rows(ledger1)[1], spark_rows(ledger2)[1])[0]


def test_refresh_equals_full_extraction_with_benchmarks(spark, sf0001, scratch):
    from pricelens.operators import benchmarks as bm
    from pricelens.plans.landing import Landing
    from pricelens.sources.tables import read_table

    got = refresh.incremental_refresh(spark, sf0001, state_dir=scratch)
    raw = read_table(spark, sf0001, "medicare_benchmarks")
    snap = bm.benchmark_snapshot(raw).first()["snapshot"]
    want = bm.rebenchmark_rates(Landing(spark, sf0001).canonical(), bm.load_benchmarks(raw), snap)
    assert same_rows(spark_rows(_stable(got))[1], spark_rows(_stable(want))[1])[0]


def test_changed_ledger_reextracts_only_that_hospital(spark, sf0001, scratch):
    refresh.incremental_refresh(spark, sf0001, state_dir=scratch)
    ledger = refresh.current_ledger(spark, scratch)
    victim = ledger.orderBy("hospital_key").first()["hospital_key"]
    # Pretend the victim was extracted from other content last time.
    from pricelens.sinks import snapshots

    root = os.path.join(scratch, "ledger")
    v = snapshots.latest_version(spark, root)
    edited = ledger.withColumn("source_content_sha256", F.when(F.col("hospital_key") == victim, F.lit("x"))
                               .otherwise(F.col("source_content_sha256")))
    snapshots.write_version(edited, root, v + 1)
    before = snapshots.read_latest(spark, root)
    count = refresh.current_rates(spark, scratch).count()
    again = refresh.incremental_refresh(spark, sf0001, state_dir=scratch)
    assert again.count() == count
    # The new version's folder holds the victim alone; the other hospitals' files stay where they were.
    written = read_by_hospital(spark, snapshots.version_path(os.path.join(scratch, "rates"), v + 2))
    assert {r.hospital_key for r in written.select("hospital_key").distinct().collect()} <= {victim}
    after = refresh.current_ledger(spark, scratch)
    changed = (after.alias("a").join(before.alias("b"), "hospital_key")
               .where(F.col("a.recorded_at") != F.col("b.recorded_at")).select("hospital_key").collect())
    assert [r[0] for r in changed] == [victim]


def test_a_new_medicare_table_reaches_hospitals_that_did_not_change(spark, sf0001, scratch):
    """The files and the Medicare payments are made up for the test."""
    head = "description,code|1,code|1|type,payer_name,plan_name,standard_charge|negotiated_dollar\n"
    zone = write_zone(spark, os.path.join(scratch, "zone"), [
        (key, f"{key}_standardcharges.csv", (head + f"Knee,27447,CPT,P,Q,{amount}\n").encode())
        for key, amount in (("0001", 900), ("0002", 800))])
    table = os.path.join(zone, "medicare_benchmarks.parquet")
    spark.read.parquet(os.path.join(sf0001, "extract_ledger.parquet")).limit(0).write.parquet(os.path.join(zone, "extract_ledger.parquet"))
    spark.read.parquet(os.path.join(sf0001, "medicare_benchmarks.parquet")).limit(0).write.parquet(table)
    state = os.path.join(scratch, "state")
    first = {(r.hospital_key, r.negotiated_amount): r.cms_snapshot_hash for r in refresh.incremental_refresh(spark, zone, state).collect()}
    assert set(first) == {("0001", 900.0), ("0002", 800.0)}
    spark.read.parquet(os.path.join(sf0001, "medicare_benchmarks.parquet")).write.mode("overwrite").parquet(table)
    second = {(r.hospital_key, r.negotiated_amount): r.cms_snapshot_hash for r in refresh.incremental_refresh(spark, zone, state).collect()}
    assert set(second) == set(first) and len(set(second.values())) == 1 and set(second.values()) != set(first.values())


def test_empty_state_needs_no_tasks(spark, scratch):
    """Tasks over an empty table would only start Python workers, one on every core."""
    manifest = empty_table(spark, MANIFEST_DDL)
    for table in (manifest, read_hospitals(spark, scratch, manifest), refresh.current_rates(spark, scratch)):
        assert table.rdd.getNumPartitions() == 0 and table.collect() == []


def test_plan_reasons_follow_their_order(spark):
    from pricelens.operators.refresh import plan_incremental_extract

    current = spark.createDataFrame(
        [("a", "h1"), ("b", "h2"), ("c", "h3"), ("d", "h4"), ("e", "h5"), ("f", "")],
        "hospital_key string, current_sha256 string")
    ledger = spark.createDataFrame(
        [("b", "other", "0.1.0", "1", "p/b"), ("c", " h3 ", "0.0.9", "1", "p/c"),
         ("d", "h4", "0.1.0", "1", "p/d"), ("e", "h5", "0.1.0", "1", "p/e"), ("f", "", "0.1.0", "1", "p/f")],
        "hospital_key string, source_content_sha256 string, extractor_version string, "
        "canonical_schema_version string, silver_relpath string")
    outputs = spark.createDataFrame([("p/b",), ("p/c",), ("p/e",), ("p/f",)], "silver_relpath string")
    got = {r["hospital_key"]: (r["action"], r["reason"])
           for r in plan_incremental_extract(current, ledger, outputs=outputs).collect()}
    assert got == {"a": ("extract", "no_ledger"), "b": ("extract", "hash_changed"),
                   "c": ("extract", "version_changed"), "d": ("extract", "output_missing"),
                   "e": ("skip", "unchanged"), "f": ("extract", "hash_changed")}
    forced = plan_incremental_extract(current, ledger, force=True, outputs=outputs)
    assert {r["reason"] for r in forced.collect()} == {"forced"}

"""Incremental refresh jobs: artifact history, extraction plan, ledger, outcomes and coverage.

The refreshed state lives in snapshot tables (see ``pricelens.sinks.snapshots``) under
one state folder per deployment:

- ``rates``: the benchmarked in-scope rates of the hospitals that each version changed;
- ``outputs``: the manifest, which names the version that holds each hospital's current rates;
- ``ledger``: one row per hospital recording what its rates were extracted from;
- ``artifact_history``: one row per hospital, source URL and content.

A run writes the rates first and the ledger last, so a run that dies half-way is simply
run again: hospitals whose rates were not recorded in the ledger are extracted again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens import CANONICAL_SCHEMA_VERSION, EXTRACTOR_VERSION
from pricelens.operators import artifacts as art
from pricelens.operators import benchmarks as bm
from pricelens.operators import refresh as rf
from pricelens.plans.landing import Landing, run_timestamp
from pricelens.schemas import CANONICAL_COLUMNS, CANONICAL_DDL
from pricelens.session import new_output_dir
from pricelens.sinks import hospital_versions, snapshots
from pricelens.sources import landed
from pricelens.sources.tables import empty_table, read_table


def selected_hashes(land: Landing) -> DataFrame:
    """``hospital_key, file_id, current_sha256`` of each hospital's selected file; only those
    files are hashed."""
    sel = land.selected.select("hospital_key", "file_id")
    files = land.files.join(sel.select("file_id"), "file_id", "left_semi")
    lines = land.lines.join(sel, ["file_id", "hospital_key"], "left_semi")
    hashes = landed.content_hashes(files, lines)
    return sel.join(hashes, "file_id").withColumnRenamed("content_sha256", "current_sha256")


def hashes_of_paths(spark: SparkSession, files: DataFrame, lines: DataFrame, paths: DataFrame) -> DataFrame:
    """``file_path, file_name, content_sha256`` for the landed files at the given paths."""
    wanted = files.join(paths.select(F.col("local_path").alias("file_path")).distinct(), "file_path", "left_semi")
    keys = wanted.select("file_id", "hospital_key")
    hashes = landed.content_hashes(wanted, lines.join(keys, ["file_id", "hospital_key"], "left_semi"))
    return wanted.select("file_id", "file_path", "file_name").join(hashes, "file_id").drop("file_id")


# ---------------------------------------------------------------- artifact history

def artifact_history(spark: SparkSession, folder: str, history_dir: str | None = None) -> DataFrame:
    """Upsert the whole download log into the artifact history and write it as a new snapshot.

    ``history_dir`` is the history's snapshot folder; by default a fresh one, so the
    history is built from the log alone.
    """
    files, lines = read_table(spark, folder, "mrf_files"), read_table(spark, folder, "mrf_lines")
    log = read_table(spark, folder, "fetch_log")
    root = history_dir or new_output_dir(spark, "artifact_history")
    ok = log.where(F.col("http_status") == 200)
    downloads = art.landed_downloads(log, hashes_of_paths(spark, files, lines, ok))
    previous = snapshots.read_latest(spark, root)
    merged = art.merge_history(previous, downloads)
    written = snapshots.write_version(merged, root, snapshots.next_version(spark, root))
    return art.published(written)


# ---------------------------------------------------------------- incremental extraction

def plan_incremental_extract(spark: SparkSession, folder: str, force: bool = False,
                             extractor_version: str = EXTRACTOR_VERSION,
                             schema_version: str = CANONICAL_SCHEMA_VERSION,
                             outputs: DataFrame | None = None) -> DataFrame:
    """Skip or extract per hospital with a selected file, against the folder's ledger."""
    land = Landing(spark, folder)
    return rf.plan_incremental_extract(selected_hashes(land), read_table(spark, folder, "extract_ledger"), force,
                                       extractor_version, schema_version, outputs)


def update_extract_ledger(spark: SparkSession, folder: str, failed=None, ledger_dir: str | None = None,
                          extractor_version: str = EXTRACTOR_VERSION,
                          schema_version: str = CANONICAL_SCHEMA_VERSION, run_ts=None) -> DataFrame:
    """The ledger after extracting every planned hospital except ``failed`` (a list of keys).

    Each extracted hospital's output is its partition of the rate table,
    ``hospital_key=<key>``. The new ledger replaces the old one as a new snapshot in
    ``ledger_dir`` (one committed folder, so readers see the old or the new ledger whole).
    """
    run_ts = run_ts or run_timestamp()
    ledger = read_table(spark, folder, "extract_ledger")
    plan = plan_incremental_extract(spark, folder, extractor_version=extractor_version, schema_version=schema_version)
    written = plan.select("hospital_key", F.concat(F.lit("hospital_key="), F.col("hospital_key")).alias(
        "silver_relpath"))
    failed_df = spark.createDataFrame([(k,) for k in (failed or [])], "hospital_key string")
    new = rf.update_ledger(plan, ledger, run_ts, written, failed_df, extractor_version, schema_version)
    root = ledger_dir or new_output_dir(spark, "ledger")
    return snapshots.write_version(new, root, snapshots.next_version(spark, root)).select(*rf.LEDGER_COLUMNS)


def _file_errors(land: Landing) -> DataFrame:
    """Selected files that cannot be read: CSV without a header record, JSON that does not parse."""
    csv = land.csv_profile.where(F.col("status") != "ok").select(
        "file_id", F.concat(F.lit("csv: "), F.col("status")).alias("error"))
    _, docs = land.json_parts
    js = docs.where(~F.col("doc_ok")).select("file_id", F.lit("json: document does not parse").alias("error"))
    return csv.unionByName(js).join(land.selected.select("file_id"), "file_id", "left_semi")


def run_outcomes(spark: SparkSession, folder: str, force: bool = False) -> DataFrame:
    """One outcome per valid roster hospital for an extraction run against the folder's ledger."""
    land = Landing(spark, folder, only_selected=True)
    plan = rf.plan_incremental_extract(selected_hashes(land), read_table(spark, folder, "extract_ledger"), force)
    counts = land.canonical().groupBy("hospital_key").agg(F.count(F.lit(1)).alias("rows"))
    return rf.run_outcomes(land.roster, land.selected, plan, _file_errors(land), counts)


def refresh_hospitals(spark: SparkSession, folder: str, state_dir: str, force: bool = False,
                      files: DataFrame | None = None, hospitals: DataFrame | None = None,
                      run_ts=None, version: int | None = None) -> DataFrame:
    """One refresh of the state folder; returns the refreshed rate table.

    Hospitals are re-extracted when the plan says so; an output exists for a hospital
    when an earlier run of this state folder recorded one (possibly empty: a file with
    no rates in scope). Their new benchmarked rows replace their old ones. Other hospitals'
    files stay as they are, unless the Medicare table changed since they were written: then
    their rows are joined to it again, so that one table never mixes two Medicare snapshots.
    A hospital whose selected file cannot be read counts as failed: it keeps its old rows and
    ledger row and is tried again next run. The rates are written first, then the manifest that
    names them, then the ledger, all as ``version`` (default: the next one).
    """
    run_ts = run_ts or run_timestamp()
    rates_root, outputs_root, ledger_root = (os.path.join(state_dir, name) for name in ("rates", "outputs", "ledger"))
    v = version or max(snapshots.next_version(spark, root) for root in (outputs_root, ledger_root))
    manifest = snapshots.read_latest(spark, outputs_root, before=v)
    if manifest is None:
        manifest = empty_table(spark, hospital_versions.MANIFEST_DDL)
    ledger = snapshots.read_latest(spark, ledger_root, before=v)
    if ledger is None:
        ledger = read_table(spark, folder, "extract_ledger")
    land = Landing(spark, folder, run_ts=run_ts, files=files, hospitals=hospitals)
    plan = rf.plan_incremental_extract(selected_hashes(land), ledger, force, outputs=manifest)
    plan = land._keep(plan, "plan")
    todo = plan.where(F.col("action") == "extract").select("hospital_key")

    extract = Landing(spark, folder, run_ts=run_ts, files=land.files, hospitals=todo, only_selected=True)
    failed = land._keep(_file_errors(extract).join(extract.selected.select("file_id", "hospital_key"), "file_id")
                        .select("hospital_key").distinct(), "failed")
    done = land._keep(todo.join(failed, "hospital_key", "left_anti"), "done")
    raw_bench = read_table(spark, folder, "medicare_benchmarks")
    snapshot = bm.benchmark_snapshot(raw_bench).first()["snapshot"]
    kept = manifest.join(done, "hospital_key", "left_anti")
    stale = kept.where(F.col("benchmarks") != snapshot)
    changed = hospital_versions.read_hospitals(spark, rates_root, stale).unionByName(
        extract.canonical().join(done, "hospital_key", "left_semi").select(*CANONICAL_COLUMNS))
    # Stored before the write, which reads its input twice: to find ranges of rows, and to write them.
    changed = land._keep(bm.rebenchmark_rates(changed, bm.load_benchmarks(raw_bench), snapshot), "changed")
    hospital_versions.write_hospitals(changed, rates_root, v)

    recorded = done.withColumn("silver_relpath", F.concat(F.lit("hospital_key="), F.col("hospital_key")))
    moved = stale.select("hospital_key", "silver_relpath").unionByName(recorded).select(
        "*", F.lit(v).cast("long").alias("version"), F.lit(snapshot).alias("benchmarks"))
    manifest = snapshots.write_version(kept.where(F.col("benchmarks") == snapshot).unionByName(moved), outputs_root, v)
    snapshots.write_version(rf.update_ledger(plan, ledger, run_ts, recorded, failed), ledger_root, v)
    return hospital_versions.read_hospitals(spark, rates_root, manifest)


def current_rates(spark: SparkSession, state_dir: str) -> DataFrame:
    """The refreshed rate table of a state folder; empty before its first refresh."""
    manifest = snapshots.read_latest(spark, os.path.join(state_dir, "outputs"))
    if manifest is None:
        return empty_table(spark, CANONICAL_DDL)
    return hospital_versions.read_hospitals(spark, os.path.join(state_dir, "rates"), manifest)


def incremental_refresh(spark: SparkSession, folder: str, state_dir: str | None = None,
                        force: bool = False) -> DataFrame:
    """Bring the benchmarked rate table in ``state_dir`` up to date with the landed files.

    By default a fresh state folder, seeded with the folder's ledger: every hospital is
    then extracted, because none has rates yet. Run again on the same state folder, it
    extracts only hospitals whose selected file or versions changed.
    """
    return refresh_hospitals(spark, folder, state_dir or new_output_dir(spark, "state"), force)


def current_ledger(spark: SparkSession, state_dir: str) -> DataFrame | None:
    return snapshots.read_latest(spark, os.path.join(state_dir, "ledger"))


# ---------------------------------------------------------------- coverage

def source_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per roster hospital: its selected file's name, format, size and lines, and its exported
    rows with how many matched Medicare."""
    hospitals = read_table(spark, folder, "hospitals").select("hospital_key")
    files, lines = read_table(spark, folder, "mrf_files"), read_table(spark, folder, "mrf_lines")
    sel = landed.select_artifacts(files).select("hospital_key", "file_id")
    counts = landed.line_counts(lines.join(sel, ["file_id", "hospital_key"], "left_semi"))
    picked = sel.join(files.select("file_id", "file_name", "byte_size"), "file_id").join(counts, "file_id", "left")
    rates = read_table(spark, folder, "rate_exports").groupBy("hospital_key").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("cms_match_status") == "matched_ccn_roster").alias("matched_rows"))
    j = hospitals.join(picked, "hospital_key", "left").join(rates, "hospital_key", "left")
    rows = F.coalesce(F.col("rows"), F.lit(0)).cast("long")
    matched = F.coalesce(F.col("matched_rows"), F.lit(0)).cast("long")
    return j.select(
        "hospital_key", "file_name", landed.file_format(F.col("file_name")).alias("format"),
        F.col("byte_size").cast("long").alias("byte_size"),
        F.when(F.col("file_id").isNotNull(), F.coalesce(F.col("line_count"), F.lit(0))).cast("long").alias(
            "line_count"),
        rows.alias("rows"), matched.alias("matched_rows"),
        F.when(rows > 0, matched / rows).alias("match_share"))


SOURCE_COVERAGE_SQL = """
WITH std AS (
  SELECT * FROM mrf_files
  WHERE contains(file_name, '_standardcharges') AND regexp_matches(lower(file_name), '\\.(csv|json|jsonl)$')
    AND NOT starts_with(file_name, '_') AND byte_size > 0
), ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY hospital_key
    ORDER BY CASE WHEN contains(file_name, '_latin1_to_utf8') OR contains(file_name, '_latin-1_to_utf8') THEN 1 ELSE 0 END,
             modified_at DESC, file_path) AS rk
  FROM std
), sel AS (SELECT * FROM ranked WHERE rk = 1),
lc AS (SELECT file_id, count(DISTINCT line_no) AS line_count FROM mrf_lines GROUP BY file_id),
r AS (
  SELECT hospital_key, count(*) AS rows, count(*) FILTER (WHERE cms_match_status = 'matched_ccn_roster') AS matched_rows
  FROM rate_exports GROUP BY hospital_key
)
SELECT h.hospital_key, s.file_name,
       CASE WHEN lower(regexp_extract(s.file_name, '\\.([A-Za-z0-9]+)$', 1)) IN ('csv', 'json', 'jsonl')
            THEN lower(regexp_extract(s.file_name, '\\.([A-Za-z0-9]+)$', 1)) END AS format,
       s.byte_size, CASE WHEN s.file_id IS NOT NULL THEN coalesce(lc.line_count, 0) END AS line_count,
       coalesce(r.rows, 0) AS rows, coalesce(r.matched_rows, 0) AS matched_rows,
       CASE WHEN coalesce(r.rows, 0) > 0 THEN r.matched_rows / r.rows END AS match_share
FROM hospitals h LEFT JOIN sel s USING (hospital_key) LEFT JOIN lc ON lc.file_id = s.file_id
LEFT JOIN r ON r.hospital_key = h.hospital_key
"""

"""Incremental extraction: which hospitals to re-extract, the ledger after a run, and outcomes.

The ledger holds one row per hospital: the content hash of the file extracted last time,
the extractor and schema versions, and where the output was written. A hospital is
skipped only when nothing that determines its output has changed. All three steps are
joins of per-hospital tables (thousands of rows), keyed on ``hospital_key``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens import CANONICAL_SCHEMA_VERSION, EXTRACTOR_VERSION
from pricelens.operators.artifacts import FILE_HASHES_SQL

LEDGER_COLUMNS = ["hospital_key", "source_content_sha256", "extractor_version", "canonical_schema_version",
                  "silver_relpath", "recorded_at"]

PLAN_REASONS = ["forced", "no_ledger", "hash_changed", "version_changed", "output_missing", "unchanged"]


def _blank(c: Column) -> Column:
    return c.isNull() | (F.regexp_replace(c, r"(?U)^\s+|\s+$", "") == "")


def plan_incremental_extract(current: DataFrame, ledger: DataFrame, force: bool = False,
                             extractor_version: str = EXTRACTOR_VERSION,
                             schema_version: str = CANONICAL_SCHEMA_VERSION,
                             outputs: DataFrame | None = None) -> DataFrame:
    """Per hospital with a selected file: ``extract`` or ``skip``, and the first reason that applies.

    ``current`` has ``hospital_key, current_sha256``. ``outputs`` lists the
    ``silver_relpath`` values whose output exists; by default every ledger path counts.
    """
    led = ledger.select("hospital_key", F.col("source_content_sha256").alias("_sha"),
                        F.col("extractor_version").alias("_ev"), F.col("canonical_schema_version").alias("_sv"),
                        F.col("silver_relpath").alias("_path"), F.lit(True).alias("_has_ledger"))
    j = current.select("hospital_key", "current_sha256").join(led, "hospital_key", "left")
    if outputs is not None:
        present = outputs.select(F.col("silver_relpath").alias("_path")).distinct().withColumn("_exists", F.lit(True))
        j = j.join(present, "_path", "left")
        exists = F.coalesce(F.col("_exists"), F.lit(False))
    else:
        exists = F.col("_path").isNotNull()
    sha_same = (~_blank(F.col("current_sha256"))
                & (F.regexp_replace(F.col("_sha"), r"(?U)^\s+|\s+$", "") == F.col("current_sha256")))
    versions_same = (F.col("_ev") == F.lit(extractor_version)) & (F.col("_sv") == F.lit(schema_version))
    reason = (F.when(F.lit(bool(force)), "forced")
              .when(F.col("_has_ledger").isNull(), "no_ledger")
              .when(~F.coalesce(sha_same, F.lit(False)), "hash_changed")
              .when(~F.coalesce(versions_same, F.lit(False)), "version_changed")
              .when(~exists, "output_missing")
              .otherwise("unchanged"))
    return j.select("hospital_key", "current_sha256",
                    F.when(reason == "unchanged", "skip").otherwise("extract").alias("action"),
                    reason.alias("reason"))


def update_ledger(plan: DataFrame, ledger: DataFrame, run_ts, written: DataFrame,
                  failed: DataFrame | None = None, extractor_version: str = EXTRACTOR_VERSION,
                  schema_version: str = CANONICAL_SCHEMA_VERSION) -> DataFrame:
    """The ledger after a run.

    Hospitals planned for extraction that did not fail get the current hash, the run's
    versions and time, and the output path from ``written`` (``hospital_key,
    silver_relpath``). All other hospitals keep their old row; a failed hospital without
    one stays absent.
    """
    done = plan.where(F.col("action") == "extract").select("hospital_key", "current_sha256")
    if failed is not None:
        done = done.join(failed.select("hospital_key"), "hospital_key", "left_anti")
    fresh = done.join(written.select("hospital_key", "silver_relpath"), "hospital_key", "left").select(
        "hospital_key", F.col("current_sha256").alias("source_content_sha256"),
        F.lit(extractor_version).alias("extractor_version"), F.lit(schema_version).alias("canonical_schema_version"),
        "silver_relpath", F.lit(run_ts).cast("timestamp").alias("recorded_at"))
    kept = ledger.select(*LEDGER_COLUMNS).join(fresh.select("hospital_key"), "hospital_key", "left_anti")
    return kept.unionByName(fresh)


def run_outcomes(selected_roster: DataFrame, selected_files: DataFrame, plan: DataFrame,
                 file_errors: DataFrame, row_counts: DataFrame) -> DataFrame:
    """One outcome per selected roster hospital.

    ``skipped`` when the plan skips it; ``failed`` with a message when it has no
    standard-charge file or its file cannot be read; ``no_output`` when extraction found
    no rate rows in scope; else ``written`` with the row count.
    """
    j = (selected_roster.select("hospital_key")
         .join(selected_files.select("hospital_key", "file_id", "file_name"), "hospital_key", "left")
         .join(plan.select("hospital_key", "action", "reason"), "hospital_key", "left")
         .join(file_errors.select("file_id", "error"), "file_id", "left")
         .join(row_counts.select("hospital_key", "rows"), "hospital_key", "left"))
    rows = F.coalesce(F.col("rows"), F.lit(0)).cast("long")
    status = (F.when(F.col("file_id").isNull(), "failed")
              .when(F.col("action") == "skip", "skipped")
              .when(F.col("error").isNotNull(), "failed")
              .when(rows == 0, "no_output")
              .otherwise("written"))
    message = (F.when(F.col("file_id").isNull(), F.lit("no standard-charge file landed"))
               .when(F.col("action") == "skip", F.concat(F.lit("ledger: "), F.col("reason")))
               .when(F.col("error").isNotNull(), F.col("error"))
               .when(rows == 0, F.lit("no rates in procedure scope")))
    return j.select("hospital_key", F.col("file_name").alias("source_file_name"), status.alias("status"),
                    F.when(status == "written", rows).otherwise(F.lit(0).cast("long")).alias("rows"),
                    message.alias("message"))


# Reference statement for the incremental plan with its default parameters.
_PLAN_SQL = """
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
), cur AS (
  SELECT r.hospital_key, h.content_sha256 AS current_sha256
  FROM ranked r JOIN ({hashes}) h USING (file_id) WHERE rk = 1
), j AS (
  SELECT c.*, l.hospital_key IS NOT NULL AS has_ledger, trim(l.source_content_sha256) AS sha,
         l.extractor_version AS ev, l.canonical_schema_version AS sv, l.silver_relpath AS path
  FROM cur c LEFT JOIN extract_ledger l USING (hospital_key)
), r AS (
  SELECT hospital_key, current_sha256,
         CASE WHEN NOT has_ledger THEN 'no_ledger'
              WHEN coalesce(trim(current_sha256), '') = '' OR sha IS DISTINCT FROM current_sha256 THEN 'hash_changed'
              WHEN ev IS DISTINCT FROM '0.1.0' OR sv IS DISTINCT FROM '1' THEN 'version_changed'
              WHEN path IS NULL THEN 'output_missing'
              ELSE 'unchanged' END AS reason
  FROM j
)
SELECT hospital_key, current_sha256, CASE WHEN reason = 'unchanged' THEN 'skip' ELSE 'extract' END AS action, reason
FROM r
"""

PLAN_INCREMENTAL_EXTRACT_SQL = _PLAN_SQL.format(hashes=FILE_HASHES_SQL)

"""Comparing a refreshed rate table with the published one, and publishing it hospital by hospital."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.schemas import CANONICAL_COLUMNS

#: Where a rate stood in its source; these change when a hospital only rearranges its file.
PLACE_COLUMNS = ["source_file_url", "source_file_name", "source_row_index", "source_json_path"]

#: What a rate is for: rows equal in these are the same rate with other values.
RATE_KEY = ["hospital_key", "procedure_code", "procedure_code_type", "payer_name", "plan_name"]

#: A hospital's new rates are held back when this share of them, or more, has no amount.
MAX_NULL_AMOUNTS = 0.5


def _pair(rows: DataFrame, columns: list[str], step: str, done: list[str]) -> DataFrame:
    """Pair the removed and added rows that are equal in ``columns``, and count the pairs as ``step``."""
    sums = [F.sum(c).alias(c) for c in (*done, "removed", "added")]
    pairs = F.least("removed", "added")
    return rows.groupBy(*columns).agg(*sums).select(
        *columns, *done, pairs.alias(step), (F.col("removed") - pairs).alias("removed"),
        (F.col("added") - pairs).alias("added"))


def refresh_state_diff(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per hospital: rows unchanged, moved within their file, changed, removed and added.

    Rows pair one to one, repeats included: first those equal in everything but the extraction
    time, then those equal but for their place in the source, then those for the same procedure,
    payer and plan. Each step groups by fewer columns than the one before, so counts are enough
    and no row is joined with another.
    """
    same = [c for c in CANONICAL_COLUMNS if c != "extracted_at"]
    alike = [c for c in same if c not in PLACE_COLUMNS]
    rows = before.select(*same, F.lit(1).cast("long").alias("removed"), F.lit(0).cast("long").alias("added")).unionByName(
        after.select(*same, F.lit(0).cast("long").alias("removed"), F.lit(1).cast("long").alias("added")))
    rows = _pair(rows, same, "unchanged", [])
    rows = _pair(rows, alike, "moved", ["unchanged"])
    rows = _pair(rows, RATE_KEY, "changed", ["unchanged", "moved"])
    counts = ["unchanged", "moved", "changed", "removed", "added"]
    total = rows.groupBy("hospital_key").agg(*[F.sum(c).alias(c) for c in counts])
    kept = F.col("unchanged") + F.col("moved") + F.col("changed")
    return total.select("hospital_key", (kept + F.col("removed")).alias("rows_before"),
                        (kept + F.col("added")).alias("rows_after"), *counts)


def publication_report(published: DataFrame, refreshed: DataFrame) -> DataFrame:
    """Per hospital of either table: whether its new rates are accepted, why not, and the rows it then has."""
    rows = published.select("hospital_key", F.lit(False).alias("new"), "negotiated_amount").unionByName(
        refreshed.select("hospital_key", F.lit(True).alias("new"), "negotiated_amount"))
    counts = rows.groupBy("hospital_key").agg(
        F.count_if("new").alias("new_rows"), F.count_if(~F.col("new")).alias("old_rows"),
        F.count_if(F.col("new") & F.col("negotiated_amount").isNull()).alias("null_amounts"))
    share = F.when(F.col("new_rows") > 0, F.col("null_amounts") / F.col("new_rows"))
    reason = F.when(F.col("new_rows") == 0, "no_rows").when(share >= MAX_NULL_AMOUNTS, "null_amounts")
    return counts.select(
        "hospital_key", "new_rows", share.alias("null_amount_share"), reason.isNull().alias("accepted"),
        reason.alias("reason"), F.when(reason.isNull(), F.col("new_rows")).otherwise(F.col("old_rows")).alias("published_rows"))


def _of(rows: DataFrame, report: DataFrame, which: Column, *columns: str) -> DataFrame:
    """The rows of the hospitals for which ``which`` holds, with further columns of the report."""
    chosen = report.where(which).select(F.col("hospital_key").alias("_key"), *columns)
    return rows.join(chosen, F.col("hospital_key").eqNullSafe(F.col("_key"))).drop("_key")


def published_rates(published: DataFrame, refreshed: DataFrame, report: DataFrame) -> DataFrame:
    """New rows of accepted hospitals and earlier rows of the others."""
    accepted = F.col("accepted")
    return _of(refreshed, report, accepted).unionByName(_of(published, report, ~accepted))


def held_back_rates(refreshed: DataFrame, report: DataFrame) -> DataFrame:
    """New rows that were not published, with the reason."""
    return _of(refreshed, report, ~F.col("accepted"), "reason")

"""The combined export: fixed row order, one CSV, JSON lines, QA and metadata documents.

The order is a distributed range sort. Positions are computed without a global window:
``monotonically_increasing_id`` after the sort gives each row its partition and local
index, and a table of per-partition counts (one row per partition, so its size is
bounded by the partition count) turns them into global positions.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelens.functions.cleaning import utc_iso
from pricelens.operators.dashboard import DASHBOARD_RATES_SQL
from pricelens.schemas import CANONICAL_COLUMNS, CANONICAL_FIELDS, KEY_EXPORT_COLUMNS, conform
from pricelens.sinks.files import write_single_file

_STRING_SORT_KEYS = ["hospital_key", "payer_name_normalized", "procedure_code", "rate_type", "source_file_name"]


def export_sort_columns() -> list[Column]:
    """Ascending sort columns of the export order.

    Hospital, normalised payer, code, rate type, file name, row index (null as -1),
    JSON path as text, plan and payer, with null strings as the empty string; then
    every canonical column so that the order is total and repeatable.
    """
    keys = [F.coalesce(F.col(c), F.lit("")) for c in _STRING_SORT_KEYS]
    keys.append(F.coalesce(F.col("source_row_index"), F.lit(-1)))
    keys += [F.coalesce(F.col(c), F.lit("")) for c in ("source_json_path", "plan_name", "payer_name")]
    keys += [F.col(c).asc_nulls_first() for c in CANONICAL_COLUMNS]
    return keys


def export_sort_struct() -> Column:
    """The export order as one orderable struct (for ``min_by``)."""
    cols = export_sort_columns()
    plain = []
    for i, c in enumerate(cols):
        plain.append((c if i < 9 else F.col(CANONICAL_COLUMNS[i - 9])).alias(f"k{i}"))
    return F.struct(*plain)


# DuckDB ordering of the export (the same keys, nulls first in the tie-breakers).
EXPORT_ORDER_SQL = ", ".join(
    [f"coalesce({c}, '')" for c in _STRING_SORT_KEYS] + ["coalesce(source_row_index, -1)"]
    + [f"coalesce({c}, '')" for c in ("source_json_path", "plan_name", "payer_name")]
    + [f"{c} ASC NULLS FIRST" for c in CANONICAL_COLUMNS])

EXPORT_RATES_CSV_SQL = f"""
SELECT row_number() OVER (ORDER BY {EXPORT_ORDER_SQL}) - 1 AS export_pos, {", ".join(CANONICAL_COLUMNS)}
FROM rate_exports
"""

EXPORT_RATES_JSONL_SQL = f"SELECT {', '.join(CANONICAL_COLUMNS)} FROM rate_exports"


def with_export_positions(rates: DataFrame) -> DataFrame:
    """The canonical rows with ``export_pos``, their 0-based position in the export order."""
    spark = rates.sparkSession
    nparts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = conform(rates).repartitionByRange(nparts, *export_sort_columns()).sortWithinPartitions(
        *export_sort_columns()).withColumn("_seq", F.monotonically_increasing_id())
    counts = ordered.groupBy(F.shiftright("_seq", 33).alias("_pid")).agg(
        F.count(F.lit(1)).alias("_cnt"), F.min("_seq").alias("_first"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", "_first", F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_off"))
    # One row per partition: the broadcast side is bounded by the partition count.
    positioned = ordered.withColumn("_pid", F.shiftright("_seq", 33)).join(F.broadcast(offsets), "_pid")
    return positioned.select(
        (F.col("_off") + F.col("_seq") - F.col("_first")).alias("export_pos"), *CANONICAL_COLUMNS)


def _csv_frame(df: DataFrame, columns) -> DataFrame:
    types = dict(CANONICAL_FIELDS)
    out = []
    for c in columns:
        if str(types.get(c)) == "TimestampType()":
            out.append(utc_iso(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


CSV_OPTIONS = dict(header="true", escape='"', quote='"', emptyValue="", nullValue="",
                   ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false", quoteAll="false",
                   lineSep="\n")


def export_rates_csv(rates: DataFrame, out_dir: str, file_name: str = "combined.csv") -> DataFrame:
    """Write the rows as one CSV file in export order and return them with ``export_pos``.

    Fails when there are no rows. Null is an empty cell; timestamps are UTC ISO text.
    """
    positioned = with_export_positions(rates)
    positioned = positioned.persist()
    if positioned.isEmpty():
        positioned.unpersist()
        raise ValueError("the rate table holds no rows; nothing to export")
    body = _csv_frame(positioned.orderBy("export_pos"), CANONICAL_COLUMNS)
    write_single_file(body, os.path.join(out_dir, file_name), "csv", **CSV_OPTIONS)
    return positioned


def export_rates_jsonl(rates: DataFrame, out_dir: str, file_name: str = "combined.jsonl") -> DataFrame:
    """Write the rows as JSON lines in export order, keys sorted, nulls written out."""
    positioned = with_export_positions(rates)
    cols = sorted(CANONICAL_COLUMNS)
    body = _csv_frame(positioned.orderBy("export_pos"), cols)
    write_single_file(body, os.path.join(out_dir, file_name), "json", ignoreNullFields="false")
    return positioned.select(*CANONICAL_COLUMNS)


FILTERED_EXPORT_SQL = f"SELECT {', '.join(KEY_EXPORT_COLUMNS)} FROM ({DASHBOARD_RATES_SQL}) d"


def filtered_export(filtered: DataFrame, out_dir: str, all_columns: bool = False,
                    file_name: str = "filtered.csv") -> DataFrame:
    """Write already-filtered dashboard rows as one CSV with the key columns or all 54."""
    cols = CANONICAL_COLUMNS if all_columns else KEY_EXPORT_COLUMNS
    out = filtered.select(*cols)
    write_single_file(_csv_frame(out, cols), os.path.join(out_dir, file_name), "csv", **CSV_OPTIONS)
    return out


def write_document(doc: DataFrame, out_dir: str, file_name: str) -> str:
    """Write a one-row document as a single JSON file."""
    cols = []
    for f in doc.schema.fields:
        if f.dataType.typeName() == "timestamp":
            cols.append(utc_iso(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return write_single_file(doc.select(*cols), os.path.join(out_dir, file_name), "json",
                             ignoreNullFields="false")

"""Jobs over the landing zone: catalogue, encodings, layouts, fingerprints and rate extraction.

``Landing`` reads a folder's tables once and builds each intermediate table lazily.
Tables read by several later steps (decoded records, layouts, JSON elements, the file
profile) are written once as Parquet into a fresh folder of this run and read back:
each later step then starts from a small scan instead of re-planning the whole
lineage, and a lost executor costs only the step it was running. Every job function
takes (spark, folder).
"""

from __future__ import annotations

import os
from datetime import datetime, timezone
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.functions.cleaning import ein_from_file_name
from pricelens.functions.cleaning import template_family as family_of
from pricelens.functions.scope import DEFAULT_SCOPE, ProcedureScope
from pricelens.operators import csv_layouts as lay
from pricelens.operators import discovery as disc
from pricelens.operators import json_items as js
from pricelens.operators import rates as rt
from pricelens.operators.csv_records import assemble_records, number_records
from pricelens.session import new_output_dir
from pricelens.sources import landed
from pricelens.sources.tables import read_table


def run_timestamp() -> datetime:
    return datetime.now(timezone.utc).replace(microsecond=0, tzinfo=None)


class Landing:
    """Intermediate tables of one run over one landing zone."""

    def __init__(self, spark: SparkSession, folder: str, scope: ProcedureScope = DEFAULT_SCOPE, run_ts=None,
                 hospitals: DataFrame | None = None, files: DataFrame | None = None, only_selected: bool = False):
        """``hospitals`` (a ``hospital_key`` column) limits the run to those hospitals' files;
        ``files`` replaces the folder's ``mrf_files`` (for example, the files landed so far);
        ``only_selected`` reads only each hospital's selected file (what extraction needs)
        instead of every landed file (what the catalogue and layout profiles report on)."""
        self.spark, self.folder, self.scope = spark, folder, scope
        self.only_selected = only_selected
        self.run_ts = run_ts or run_timestamp()
        self.files = files if files is not None else read_table(spark, folder, "mrf_files")
        self.lines = read_table(spark, folder, "mrf_lines")
        if hospitals is not None:
            keys = hospitals.select("hospital_key").distinct()
            # The landing partition column of the lines is the hospital key, so a partitioned
            # lines table is pruned at the scan.
            self.files = self.files.join(keys, "hospital_key", "left_semi")
            self.lines = self.lines.join(keys, "hospital_key", "left_semi")
        self._run_dir = None

    @property
    def run_dir(self) -> str:
        if self._run_dir is None:
            self._run_dir = new_output_dir(self.spark, "landing")
        return self._run_dir

    def _keep(self, df: DataFrame, name: str) -> DataFrame:
        """Write an intermediate table of this run and continue from the written copy."""
        path = os.path.join(self.run_dir, name)
        df.write.mode("errorifexists").parquet(path)
        return self.spark.read.parquet(path)

    # ------------------------------------------------------------ files
    @cached_property
    def catalog(self) -> DataFrame:
        return self._keep(landed.catalog_artifacts(self.files, self.lines), "catalog")

    @cached_property
    def selected(self) -> DataFrame:
        return self._keep(landed.select_artifacts(self.files), "selected")

    def _scoped(self, files: DataFrame) -> DataFrame:
        """``files`` limited to the selected ones when the run reads only those."""
        if not self.only_selected:
            return files
        return files.join(self.selected.select("file_id"), "file_id", "left_semi")

    @cached_property
    def standard_files(self) -> DataFrame:
        f = F.col("file_name")
        return self._scoped(self.files).where(landed.is_standard_charges(f, F.col("byte_size"))).withColumn(
            "format", landed.file_format(f))

    def lines_of(self, files: DataFrame) -> DataFrame:
        """Lines of the given files; joining on the hospital key too lets a lines table
        partitioned by hospital skip the other hospitals' folders."""
        return self.lines.join(files.select("file_id", "hospital_key").distinct(), ["file_id", "hospital_key"],
                               "left_semi")

    # ------------------------------------------------------------ CSV
    @cached_property
    def csv_files(self) -> DataFrame:
        """CSV files that have lines."""
        files = self._scoped(self.files).where(F.lower("file_name").endswith(".csv"))
        has_lines = self.lines.join(files.select("file_id", "hospital_key"), ["file_id", "hospital_key"],
                                    "left_semi").select("file_id").distinct()
        return files.join(has_lines, "file_id", "left_semi")

    @cached_property
    def encodings(self) -> DataFrame:
        return self._keep(landed.census_encodings(self._scoped(self.files), self.lines), "encodings")

    @cached_property
    def csv_records(self) -> DataFrame:
        """The records of every CSV file with lines that later steps read.

        Every line is decoded and numbered, but only three kinds of record are kept (and
        written): the two preamble records, header candidates (text holding both
        ``description`` and ``code``) and records that mention a scope code. Header
        search, preamble and item matching each filter on one of these tests, so their
        results are unchanged, while the written table holds a small share of the input.
        """
        text = landed.decode_lines(self.lines_of(self.csv_files), self.encodings)
        numbered = number_records(text.select("file_id", "line_no", "text"))
        newline = self.files.select("file_id", F.when(F.col("newline") == "CRLF", F.lit("\r\n"))
                                    .otherwise(F.lit("\n")).alias("_nl"))
        numbered = numbered.join(newline, "file_id")
        records = assemble_records(numbered, F.col("_nl"))
        t = F.lower(F.col("text"))
        needed = ((F.col("record_no") <= 1) | (t.contains("description") & t.contains("code"))
                  | self.scope.code_prefilter(F.col("text")))
        return self._keep(records.where(needed), "csv_records")

    @cached_property
    def headers(self) -> DataFrame:
        return self._keep(lay.find_headers(self.csv_records), "headers")

    @cached_property
    def csv_profile(self) -> DataFrame:
        return lay.profile_csv_layouts(self.csv_files, self.headers)

    @cached_property
    def preamble(self) -> DataFrame:
        return self._keep(lay.read_csv_preamble(self.csv_records, self.csv_profile), "preamble")

    @cached_property
    def header_cells(self) -> DataFrame:
        return self._keep(lay.header_cells(self.headers), "header_cells")

    # ------------------------------------------------------------ JSON
    def _json_lines(self, fmt: str) -> DataFrame:
        ids = self._scoped(self.files).where(landed.file_format(F.col("file_name")) == fmt).select(
            "file_id", "hospital_key")
        text = landed.decode_lines(self.lines_of(ids), ids.withColumn("encoding", F.lit("utf-8")))
        return text.select("file_id", "line_no", "text")

    @cached_property
    def json_parts(self):
        """(elements of documents that parse, per-document status) of every JSON file."""
        depths = js.line_depths(self._json_lines("json"))
        shapes = self._keep(js.document_shapes(depths), "json_shapes")
        pieces = self._keep(js.document_pieces(depths, shapes), "json_pieces")
        outlines = self._keep(js.document_outlines(pieces, shapes), "json_outlines")
        elements = js.document_elements(pieces, outlines)
        docs = self._keep(js.document_status(outlines, elements), "json_docs")
        return elements.join(docs.where("doc_ok").select("file_id"), "file_id", "left_semi"), docs

    @cached_property
    def jsonl_items(self) -> DataFrame:
        return js.jsonl_items(self._json_lines("jsonl"))

    # ------------------------------------------------------------ templates
    @cached_property
    def templates(self) -> DataFrame:
        """Per standard-charge file: format, stated version, family and conformance issues."""
        std = self.standard_files.select("file_id", "hospital_key", "format")
        _, docs = self.json_parts
        csv_info = self.headers.select("file_id", "header_ncells").join(
            self.preamble.select("file_id", "version_raw", "preamble_names"), "file_id", "full")
        j = std.join(csv_info.withColumnRenamed("version_raw", "csv_version"), "file_id", "left").join(
            docs.select("file_id", "doc_ok", "top_keys", F.col("version_raw").alias("json_version")), "file_id", "left")
        version = (F.when(F.col("format") == "csv", F.col("csv_version"))
                   .when(F.col("format") == "json", F.col("json_version")))
        j = j.withColumn("version_raw", version).withColumn("family", family_of(F.col("version_raw")))
        issues = (F.when(F.col("format") == "csv", lay.csv_conformance_issues(
            F.col("header_ncells"), F.col("preamble_names"), F.col("family")))
                  .when(F.col("format") == "json", lay.json_conformance_issues(
                      F.col("doc_ok"), F.col("top_keys"), F.col("family")))
                  .otherwise(F.array().cast("array<string>")))
        kind = F.when(F.col("format") == "csv", F.lit("csv")).otherwise(F.lit("json"))
        return self._keep(j.select(
            "file_id", "hospital_key", "format", "version_raw", "family", issues.alias("issues"),
            F.when(F.col("family") != "unknown", F.concat(kind, F.lit("_"), F.col("family"))).alias("strategy_suffix")),
            "templates")

    # ------------------------------------------------------------ fingerprints
    @cached_property
    def fingerprints(self) -> DataFrame:
        std = self.standard_files.select("file_id", "hospital_key", "format", "newline")
        first = self.lines.where(F.col("line_no") == 0).select("file_id", "line")
        csv_fp = std.where(F.col("format") == "csv").join(first, "file_id", "left").select(
            "file_id", F.when(F.col("line").isNotNull(), F.sha2(F.concat(F.col("line"), landed.newline_bytes(
                F.col("newline"))), 256)).otherwise(F.lit(landed.EMPTY_SHA256)).alias("header_sha256"))
        _, docs = self.json_parts
        item_keys = F.json_object_keys("first_item_text")
        keys = F.coalesce(item_keys, F.col("top_keys"))
        json_fp = docs.select("file_id", F.when(F.col("doc_ok") & keys.isNotNull(),
                                                F.sha2(js.sorted_keys_json(keys), 256)).otherwise(
            F.lit(landed.EMPTY_SHA256)).alias("header_sha256"))
        first_obj = self.jsonl_items.groupBy("file_id").agg(F.min_by("item_text", "item_ref").alias("t"))
        jl_keys = F.json_object_keys("t")
        jsonl_fp = first_obj.select("file_id", F.when(jl_keys.isNotNull(), F.sha2(js.sorted_keys_json(jl_keys), 256))
                                    .otherwise(F.lit(landed.EMPTY_SHA256)).alias("header_sha256"))
        fps = csv_fp.unionByName(json_fp).unionByName(jsonl_fp)
        return std.join(fps, "file_id", "left").select(
            "file_id", "hospital_key", "format",
            F.coalesce("header_sha256", F.lit(landed.EMPTY_SHA256)).alias("header_sha256"))

    # ------------------------------------------------------------ extraction
    @cached_property
    def roster(self) -> DataFrame:
        valid, _ = disc.validate_roster(read_table(self.spark, self.folder, "hospitals"))
        return valid

    @cached_property
    def selected_csv_items(self) -> DataFrame:
        sel = self.selected.select("file_id")
        heads = self.headers.join(sel, "file_id", "left_semi")
        recs = self.csv_records.join(sel, "file_id", "left_semi")
        return rt.csv_items(recs, heads, lay.code_layouts(self.header_cells), self.scope)

    @cached_property
    def selected_json_items(self) -> DataFrame:
        sel = self.selected.select("file_id")
        elements, _ = self.json_parts
        items = elements.unionByName(self.jsonl_items).join(sel, "file_id", "left_semi")
        return rt.json_items_matched(items, self.scope)

    def payer_rates(self, layouts=("tall", "wide", "json")) -> DataFrame:
        parts = []
        fields = lay.field_layouts(self.header_cells)
        if "tall" in layouts:
            parts.append(rt.tall_rates(self.selected_csv_items, fields))
        if "wide" in layouts:
            parts.append(rt.wide_rates(self.selected_csv_items, fields, lay.wide_layouts(self.header_cells)))
        if "json" in layouts:
            parts.append(rt.json_rates(self.selected_json_items))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    @cached_property
    def file_profile(self) -> DataFrame:
        """Per selected file: lineage, stated version, family, issues and preamble metadata."""
        fetch = read_table(self.spark, self.folder, "fetch_log")
        urls = disc.successful_downloads(fetch, self.files).groupBy("local_path").agg(
            F.max_by("source_url", F.struct("downloaded_at", "download_id")).alias("source_file_url"))
        sel = self.selected.select("file_id").join(self.files, "file_id")
        prof = sel.select("file_id", "hospital_key", "file_name", "file_path",
                          ein_from_file_name(F.col("file_name")).alias("ein"))
        prof = prof.join(urls, prof["file_path"] == urls["local_path"], "left").drop("local_path", "file_path")
        prof = prof.join(self.templates.select("file_id", "version_raw", "family", F.col("issues").alias(
            "template_issues"), "strategy_suffix"), "file_id", "left")
        prof = prof.join(self.preamble.select("file_id", "transparency_hospital_name", "transparency_address",
                                              "npi_type_2"), "file_id", "left")
        return self._keep(prof, "file_profile")

    def canonical(self, layouts=("tall", "wide", "json")) -> DataFrame:
        resolved = rt.resolve_rates(self.payer_rates(layouts))
        return rt.canonical_rates(resolved, self.file_profile, self.roster, self.run_ts)


# ---------------------------------------------------------------- registered jobs

def catalog_artifacts(spark, folder):
    return Landing(spark, folder).catalog


def census_encodings(spark, folder):
    return Landing(spark, folder).encodings


def select_artifacts(spark, folder):
    return Landing(spark, folder).selected


def profile_csv_layouts(spark, folder, out_dir=None):
    """Layouts of every CSV file; files without a header are recorded as failed, not raised."""
    land = Landing(spark, folder)
    prof = land.csv_profile
    failed = prof.where(F.col("status") != "ok")
    failed.write.mode("errorifexists").parquet(os.path.join(out_dir or new_output_dir(spark, "csv_layouts"),
                                                            "failed_files"))
    return prof


def read_csv_preamble(spark, folder):
    return Landing(spark, folder).preamble.drop("preamble_names")


def csv_header_roles(spark, folder):
    return Landing(spark, folder).header_cells


def wide_payer_groups(spark, folder):
    return lay.wide_payer_groups(Landing(spark, folder).header_cells)


def template_family(spark, folder):
    return Landing(spark, folder).templates.select("file_id", "format", "version_raw", "family")


def check_template_conformance(spark, folder):
    t = Landing(spark, folder).templates
    return t.select("file_id", "hospital_key", "format", "version_raw", "family", "issues",
                    (F.size("issues") == 0).alias("is_conformant"))


def fingerprint_layouts(spark, folder):
    return Landing(spark, folder).fingerprints.select("file_id", "hospital_key", "format", "header_sha256")


def detect_layout_drift(spark, folder, out_dir=None):
    """Per hospital: new, changed, unchanged or gone, comparing this run's fingerprints with the last
    snapshot; the current fingerprints are written as the next snapshot."""
    from pricelens.operators.drift import layout_drift

    land = Landing(spark, folder)
    current = land.selected.join(land.fingerprints.select("file_id", "header_sha256"), "file_id").select(
        "hospital_key", "file_name", "header_sha256")
    previous = read_table(spark, folder, "layout_snapshots")
    target = out_dir or new_output_dir(spark, "layout_snapshots")
    current.withColumn("captured_at", F.lit(land.run_ts).cast("timestamp")).write.mode("errorifexists").parquet(target)
    return layout_drift(previous, spark.read.parquet(target))


def match_procedures(spark, folder):
    """Charge items of the selected files that fall in the procedure scope."""
    land = Landing(spark, folder, only_selected=True)
    c = land.selected_csv_items.select("file_id", "item_ref", "procedure_code", "procedure_code_type",
                                       "match_method", F.col("procedure_description").alias("description"))
    j = land.selected_json_items.select("file_id", "item_ref", "procedure_code", "procedure_code_type",
                                        "match_method", F.col("procedure_description").alias("description"))
    return c.unionByName(j).select(F.col("file_id").cast("long"), F.col("item_ref").cast("long"), "procedure_code",
                                   "procedure_code_type", "match_method", "description")


def extract_tall_csv_rates(spark, folder):
    return Landing(spark, folder, only_selected=True).canonical(("tall",))


def extract_wide_csv_rates(spark, folder):
    return Landing(spark, folder, only_selected=True).canonical(("wide",))


def extract_json_rates(spark, folder):
    return Landing(spark, folder, only_selected=True).canonical(("json",))


def extract_rates(spark, folder):
    return Landing(spark, folder, only_selected=True).canonical()


def resolve_rates(spark, folder):
    resolved = rt.resolve_rates(Landing(spark, folder, only_selected=True).payer_rates())
    return resolved.select("file_id", "item_ref", "source_json_path", "payer_name", "plan_name", "negotiated_amount",
                           "rate_raw", "rate_kind", "negotiated_value_source")


def rate_dq_flags(spark, folder):
    c = Landing(spark, folder, only_selected=True).canonical()
    return c.select("hospital_key", "source_file_name", "source_row_index", "source_json_path", "payer_name",
                    "plan_name", "negotiated_value_source", "dq_flags")

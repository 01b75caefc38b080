"""CSV price-file layouts as data: header record, tall/wide class, preamble and column roles.

Thousands of files have thousands of headers, so a layout is a row of a table (one per
file) holding column positions, joined to the file's records; the plan does not grow
with the number of files. Header cells are normalised by lower-casing, stripping and
removing whitespace around pipes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.functions.cleaning import blank_to_null, strip
from pricelens.operators.csv_records import normalize_header_cell, split_cells

WIDE_MEASURE_ENDINGS = ["negotiated_dollar", "negotiated_percentage", "negotiated_algorithm", "methodology"]

# Single-position roles: normalised header names (aliases share a role).
ROLE_NAMES = {
    "description": ["description"],
    "gross": ["standard_charge|gross"],
    "cash": ["standard_charge|discounted_cash"],
    "implant_manufacturer": ["implant_manufacturer"],
    "implant_product": ["implant_product"],
    "implant_code": ["implant_code"],
    "implant_rate": ["implant_rate"],
    "payer_name": ["payer_name"],
    "plan_name": ["plan_name"],
    "dollar": ["standard_charge|negotiated_dollar"],
    "estimate": ["estimated_amount", "standard_charge|estimated_amount"],
    "percentage": ["standard_charge|negotiated_percentage"],
    "algorithm": ["standard_charge|negotiated_algorithm"],
    "methodology": ["standard_charge|methodology", "methodology"],
    "notes": ["additional_payer_notes", "standard_charge|additional_payer_notes"],
    "min": ["standard_charge|min", "minimum"],
    "max": ["standard_charge|max", "maximum"],
}

# Wide payer measures: measure name in the header -> role of the column.
WIDE_STANDARD_MEASURES = {
    "negotiated_dollar": "dollar", "estimated_amount": "estimate", "negotiated_percentage": "percentage",
    "negotiated_algorithm": "algorithm", "methodology": "methodology",
}
WIDE_ROLES = ["dollar", "estimate", "percentage", "algorithm", "methodology", "notes", "p10", "p90"]


def is_header(ncells: Column) -> Column:
    return F.array_contains(ncells, "description") & F.exists(
        ncells, lambda c: (c == "code|1") | c.startswith("code|1|"))


def layout_of(ncells: Column) -> Column:
    tall = (F.array_contains(ncells, "payer_name") & F.array_contains(ncells, "plan_name")
            & (F.array_contains(ncells, "standard_charge|negotiated_dollar")
               | F.array_contains(ncells, "standard_charge|negotiated_percentage")))
    wide = F.exists(ncells, lambda c: c.startswith("standard_charge|") & (F.size(F.split(c, r"\|")) >= 4)
                    & F.element_at(F.split(c, r"\|"), -1).isin(WIDE_MEASURE_ENDINGS))
    return F.when(tall, F.lit("tall")).when(wide, F.lit("wide")).otherwise(F.lit("tall"))


def find_headers(records: DataFrame) -> DataFrame:
    """Per CSV file: the first header record (index, raw cells, normalised cells) and layout."""
    t = F.lower(F.col("text"))
    cand = records.where(t.contains("description") & t.contains("code")).withColumn(
        "cells", split_cells(F.col("text")))
    cand = cand.withColumn("ncells", F.transform("cells", normalize_header_cell)).where(is_header(F.col("ncells")))
    first = cand.groupBy("file_id").agg(F.min_by(F.struct("record_no", "cells", "ncells"), F.col("record_no")).alias("h"))
    return first.select("file_id", F.col("h.record_no").cast("int").alias("header_record"),
                        F.col("h.cells").alias("header_cells"), F.col("h.ncells").alias("header_ncells"),
                        layout_of(F.col("h.ncells")).alias("layout"))


def profile_csv_layouts(csv_files: DataFrame, headers: DataFrame) -> DataFrame:
    """One row per CSV file with lines: header record, tall/wide layout, and status ok or no_header."""
    j = csv_files.select("file_id", "hospital_key").join(headers, "file_id", "left")
    return j.select("file_id", "hospital_key", "header_record", "layout",
                    F.when(F.col("header_record").isNull(), F.lit("no_header")).otherwise(F.lit("ok")).alias("status"))


PREAMBLE_FIELDS = {
    "hospital_name": "hospital_name", "location_name": "location_name", "hospital_address": "hospital_address",
    "type_2_npi": "type_2_npi", "version": "version", "last_updated_on": "last_updated_on",
}


def read_csv_preamble(records: DataFrame, profile: DataFrame) -> DataFrame:
    """Hospital metadata from the names row (record 0) and values row (record 1) before the header."""
    files = profile.where(F.col("header_record") >= 2).select("file_id")
    pre = records.where(F.col("record_no") <= 1).join(files, "file_id", "left_semi").withColumn(
        "cells", split_cells(F.col("text")))
    rows = pre.groupBy("file_id").agg(
        F.max(F.when(F.col("record_no") == 0, F.col("cells"))).alias("names"),
        F.max(F.when(F.col("record_no") == 1, F.col("cells"))).alias("values"))
    pairs = F.filter(F.arrays_zip(F.col("names").alias("n"), F.col("values").alias("v")),
                     lambda z: z["n"].isNotNull() & z["v"].isNotNull())

    def value_of(name):
        hits = F.filter(pairs, lambda z: strip(z["n"]) == F.lit(name))
        return blank_to_null(F.try_element_at(hits, F.lit(-1))["v"])

    loc, hname = value_of("location_name"), value_of("hospital_name")
    return files.join(rows, "file_id", "left").select(
        "file_id", F.coalesce(loc, hname).alias("transparency_hospital_name"),
        value_of("hospital_address").alias("transparency_address"), value_of("type_2_npi").alias("npi_type_2"),
        value_of("version").alias("version_raw"), value_of("last_updated_on").alias("last_updated_on"),
        F.col("names").alias("preamble_names"))


def header_cells(headers: DataFrame) -> DataFrame:
    """One row per header cell with its role: code and type slots, item and tall fields, wide measures."""
    cells = headers.select("file_id", "layout", F.posexplode(F.arrays_zip(
        F.col("header_cells").alias("raw"), F.col("header_ncells").alias("n"))).alias("pos", "c"))
    n = F.col("c.n")
    raw = F.regexp_replace(strip(F.col("c.raw")), r"(?U)\s*\|\s*", "|")
    parts_n, parts_r = F.split(n, r"\|"), F.split(raw, r"\|")
    size = F.size(parts_n)
    head = F.element_at(parts_n, 1)
    role = F.lit(None).cast("string")
    for r, names in reversed(list(ROLE_NAMES.items())):
        role = F.when(n.isin(names), F.lit(r)).otherwise(role)
    code_slot = F.regexp_extract(n, r"^code\|([0-9]+)$", 1)
    type_slot = F.regexp_extract(n, r"^code\|([0-9]+)\|type$", 1)
    last = F.element_at(parts_n, -1)
    wide_measure = (
        F.when((size >= 4) & (head == "standard_charge"),
               F.try_element_at(F.create_map(*[x for k, v in WIDE_STANDARD_MEASURES.items()
                                               for x in (F.lit(k), F.lit(v))]), last))
        .when((size >= 3) & (head == "additional_payer_notes"), F.lit("notes"))
        .when((size >= 2) & (head == "10th_percentile"), F.lit("p10"))
        .when((size >= 2) & (head == "90th_percentile"), F.lit("p90"))
        .when((size >= 3) & (head == "estimated_amount"), F.lit("estimate")))
    key_parts = F.when(head == "standard_charge", F.slice(parts_r, 2, size - 2)).otherwise(
        F.slice(parts_r, 2, size - 1))
    kind = (F.when(code_slot != "", F.lit("code")).when(type_slot != "", F.lit("code_type"))
            .when(role.isNotNull(), F.lit("field")).when(wide_measure.isNotNull(), F.lit("wide")))
    out = cells.select(
        "file_id", "layout", F.col("pos").cast("int").alias("pos"), F.col("c.raw").alias("header"), n.alias("normalized"),
        kind.alias("kind"),
        F.when(code_slot != "", code_slot).when(type_slot != "", type_slot).cast("int").alias("slot"),
        F.when(kind == "field", role).when(kind == "wide", wide_measure).alias("role"),
        F.when(kind == "wide", F.array_join(key_parts, "|")).alias("payer_key"))
    return out


def wide_payer_groups(cells: DataFrame) -> DataFrame:
    """Payer and plan groups of wide headers: one row per (file, payer key)."""
    w = cells.where((F.col("layout") == "wide") & (F.col("kind") == "wide"))
    g = w.groupBy("file_id", "payer_key").agg(F.count(F.lit(1)).cast("int").alias("column_count"))
    toks = F.split(F.col("payer_key"), r"\|", -1)
    lead_id = F.element_at(toks, 1).rlike(r"^[0-9]+$") & (F.size(toks) >= 2)
    payer = F.when(lead_id, F.element_at(toks, 2)).otherwise(F.element_at(toks, 1))
    plan_toks = F.when(lead_id, F.slice(toks, 3, F.greatest(F.size(toks) - 2, F.lit(0)))).otherwise(
        F.slice(toks, 2, F.greatest(F.size(toks) - 1, F.lit(0))))
    plan = F.when(F.size(plan_toks) > 0, F.nullif(strip(F.array_join(plan_toks, "|")), F.lit("")))
    return g.select("file_id", "payer_key", payer.alias("payer_name"), plan.alias("plan_name"), "column_count")


def code_layouts(cells: DataFrame) -> DataFrame:
    """Small per-file layout for the scope test: ordered code slots and the description column."""
    slots = cells.where(F.col("kind").isin("code", "code_type")).groupBy("file_id", "slot").agg(
        F.max(F.when(F.col("kind") == "code", F.col("pos"))).alias("code_pos"),
        F.max(F.when(F.col("kind") == "code_type", F.col("pos"))).alias("type_pos"))
    per_file = slots.where(F.col("code_pos").isNotNull()).groupBy("file_id").agg(
        F.array_sort(F.collect_list(F.struct("slot", "code_pos", "type_pos"))).alias("code_slots"))
    desc = cells.where(F.col("role") == "description").groupBy("file_id").agg(F.max("pos").alias("desc_pos"))
    return per_file.join(desc, "file_id", "left")


def field_layouts(cells: DataFrame) -> DataFrame:
    """Per-file positions of item and tall fields (the last duplicate header wins)."""
    f = cells.where(F.col("kind") == "field")
    return f.groupBy("file_id").agg(*[
        F.max(F.when(F.col("role") == r, F.col("pos"))).alias(f"{r}_pos") for r in ROLE_NAMES])


def wide_layouts(cells: DataFrame) -> DataFrame:
    """Per wide file: payer groups with the position of each measure, sorted by payer key."""
    groups = wide_payer_groups(cells).drop("column_count")
    pos = cells.where((F.col("layout") == "wide") & (F.col("kind") == "wide")).groupBy("file_id", "payer_key").agg(
        *[F.max(F.when(F.col("role") == r, F.col("pos"))).alias(r) for r in WIDE_ROLES])
    g = groups.join(pos, ["file_id", "payer_key"])
    return g.groupBy("file_id").agg(F.array_sort(F.collect_list(F.struct(
        "payer_key", "payer_name", "plan_name", *WIDE_ROLES))).alias("payer_groups"))


def csv_conformance_issues(header_ncells: Column, preamble_names: Column, family: Column) -> Column:
    """Template conformance issue codes of a CSV file, in their fixed order."""
    squash = F.transform(F.coalesce(header_ncells, F.array().cast("array<string>")),
                         lambda c: F.regexp_replace(c, " ", ""))
    names = F.transform(F.coalesce(preamble_names, F.array().cast("array<string>")),
                        lambda c: F.regexp_replace(F.lower(strip(c)), " ", ""))
    raw_names = F.coalesce(preamble_names, F.array().cast("array<string>"))
    no_header = header_ncells.isNull()
    has_payer = F.array_contains(squash, "payer_name") | F.exists(
        squash, lambda c: c.startswith("standard_charge|") & c.endswith("|negotiated_dollar"))
    issues = F.array(
        F.when(no_header, F.lit("missing_table_header_row")),
        F.when(~no_header & ~F.array_contains(squash, "code|1"), F.lit("missing_code_1_column")),
        F.when(~no_header & ~F.array_contains(squash, "standard_charge|gross"), F.lit("missing_standard_charge_gross")),
        F.when(~no_header & ~has_payer, F.lit("missing_payer_negotiated_columns")),
        F.when((family == "v3") & ~F.array_contains(names, "type_2_npi") & ~F.array_contains(names, "type2_npi"),
               F.lit("v3_missing_type_2_npi_metadata")),
        F.when((family == "v3") & ~F.exists(names, lambda c: c.contains("attest")),
               F.lit("v3_missing_attestation_metadata")),
        F.when((family == "v2") & ~F.exists(raw_names, lambda c: F.lower(c).contains("best of its knowledge")),
               F.lit("v2_missing_affirmation_like_metadata")),
    )
    return F.array_compact(issues)


def json_conformance_issues(doc_ok: Column, top_keys: Column, family: Column) -> Column:
    keys = F.coalesce(top_keys, F.array().cast("array<string>"))
    return F.when(~F.coalesce(doc_ok, F.lit(False)), F.array(F.lit("json_parse_error_for_template_detection"))).otherwise(
        F.array_compact(F.array(
            F.when(~F.array_contains(keys, "standard_charge_information"), F.lit("missing_standard_charge_information")),
            F.when((family == "v3") & ~F.array_contains(keys, "attestation"), F.lit("v3_missing_attestation_object")),
            F.when((family == "v2") & ~F.array_contains(keys, "affirmation") & ~F.array_contains(keys, "attestation"),
                   F.lit("v2_missing_affirmation_or_attestation")))))

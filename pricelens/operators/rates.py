"""Charge items to canonical negotiated-rate rows, for every layout at once.

All layouts meet in one "payer rate" shape before rate resolution, flags and the
canonical projection, so each rule is written once:

    file_id, item_ref, source_row_index, source_json_path, procedure_code,
    procedure_code_type, procedure_description, match_method, gross_charge,
    discounted_cash, line_min, line_max, implant_*, line_flags, payer_name, plan_name,
    dollar, estimate, percentage_raw, algorithm_raw, methodology, rate_note,
    payer_min, payer_max, payer_flags, keep_without_rate

The scope test runs before any payer is expanded; a cheap code test on the raw text
runs before cells are split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelens import EXTRACTOR_VERSION
from pricelens.functions.cleaning import amount_is_bad, blank_to_null, normalize_payer_name, parse_amount
from pricelens.functions.scope import DEFAULT_SCOPE, ProcedureScope, best_procedure
from pricelens.operators.csv_records import split_cells
from pricelens.schemas import CANONICAL_COLUMNS, conform

UNPARSEABLE = "unparseable_numeric"

STRATEGY_TALL = "csv_tall_variant"
STRATEGY_WIDE = "csv_wide_standardcharges"
STRATEGY_JSON = "json_nested_standard_charge_information"

_S = T.StringType()
ITEM_SCHEMA = T.StructType([
    T.StructField("description", _S), T.StructField("code_information", T.ArrayType(_S)),
    T.StructField("standard_charges", T.ArrayType(_S)),
])
CODE_SCHEMA = T.StructType([T.StructField("code", _S), T.StructField("type", _S)])
CHARGE_SCHEMA = T.StructType([
    T.StructField("setting", _S), T.StructField("gross_charge", _S), T.StructField("discounted_cash", _S),
    T.StructField("minimum", _S), T.StructField("maximum", _S), T.StructField("payers_information", T.ArrayType(_S)),
])
PAYER_SCHEMA = T.StructType([T.StructField(n, _S) for n in (
    "payer_name", "plan_name", "negotiated_dollar", "estimated_amount", "methodology", "standard_charge_algorithm",
    "additional_payer_notes")])


def _flag(cond: Column, name: str = UNPARSEABLE) -> Column:
    return F.when(cond, F.lit(name))


def _cell(pos: Column) -> Column:
    return F.get(F.col("cells"), pos)


# --------------------------------------------------------------------------- CSV

def csv_items(records: DataFrame, headers: DataFrame, code_layout: DataFrame,
              scope: ProcedureScope = DEFAULT_SCOPE) -> DataFrame:
    """Data records of CSV files that match the scope: one row per matched item.

    Adds ``item_ref`` (0-based record index after the header), ``cells`` and the match.
    """
    data = records.join(headers.select("file_id", "header_record", "layout"), "file_id").where(
        F.col("record_no") > F.col("header_record"))
    data = data.where(scope.code_prefilter(F.col("text")))
    data = data.join(code_layout, "file_id").withColumn("cells", split_cells(F.col("text")))
    desc = blank_to_null(_cell(F.col("desc_pos")))
    pairs = F.filter(F.transform("code_slots", lambda s: F.struct(
        _cell(s["code_pos"]).alias("code"), _cell(s["type_pos"]).alias("type"))),
        lambda p: F.coalesce(blank_to_null(p["code"]).isNotNull(), F.lit(False)))
    m = best_procedure(pairs, desc, scope)
    # Expanded, not filtered: a filter would move below the cells and split the record again for each of its uses.
    data = data.select("*", F.inline(F.array_compact(F.array(m))))
    return data.select(
        "file_id", "layout", (F.col("record_no") - F.col("header_record") - 1).alias("item_ref"), "cells",
        "procedure_code", "procedure_code_type", "match_method", desc.alias("procedure_description"))


def _csv_line_columns() -> list[Column]:
    g, c, ir = _cell(F.col("gross_pos")), _cell(F.col("cash_pos")), _cell(F.col("implant_rate_pos"))
    return [
        parse_amount(g).alias("gross_charge"), parse_amount(c).alias("discounted_cash"),
        blank_to_null(_cell(F.col("implant_manufacturer_pos"))).alias("implant_manufacturer"),
        blank_to_null(_cell(F.col("implant_product_pos"))).alias("implant_product"),
        blank_to_null(_cell(F.col("implant_code_pos"))).alias("implant_code"),
        parse_amount(ir).alias("implant_rate"),
        (amount_is_bad(g) | amount_is_bad(c) | amount_is_bad(ir)).alias("_line_bad"),
    ]


def tall_rates(items: DataFrame, fields: DataFrame) -> DataFrame:
    """One payer per tall record; dropped when the payer is blank or no rate is present."""
    t = items.where(F.col("layout") == "tall").join(fields, "file_id")
    dollar, est = _cell(F.col("dollar_pos")), _cell(F.col("estimate_pos"))
    mn, mx = _cell(F.col("min_pos")), _cell(F.col("max_pos"))
    t = t.select(
        "*", *_csv_line_columns(),
        blank_to_null(_cell(F.col("payer_name_pos"))).alias("payer_name"),
        blank_to_null(_cell(F.col("plan_name_pos"))).alias("plan_name"),
        parse_amount(dollar).alias("dollar"), parse_amount(est).alias("estimate"),
        blank_to_null(_cell(F.col("percentage_pos"))).alias("percentage_raw"),
        blank_to_null(_cell(F.col("algorithm_pos"))).alias("algorithm_raw"),
        blank_to_null(_cell(F.col("methodology_pos"))).alias("methodology"),
        blank_to_null(_cell(F.col("notes_pos"))).alias("rate_note"),
        parse_amount(mn).alias("payer_min"), parse_amount(mx).alias("payer_max"),
        (amount_is_bad(mn) | amount_is_bad(mx)).alias("_minmax_bad"),
        F.array_compact(F.array(_flag(amount_is_bad(dollar)), _flag(amount_is_bad(est)))).alias("payer_flags"),
    ).where(F.col("payer_name").isNotNull())
    return t.select(
        *_common_item_columns(), "gross_charge", "discounted_cash",
        F.lit(None).cast("double").alias("line_min"), F.lit(None).cast("double").alias("line_max"),
        "implant_manufacturer", "implant_product", "implant_code", "implant_rate",
        F.array_compact(F.array(_flag(F.col("_line_bad") | F.col("_minmax_bad")))).alias("line_flags"),
        "payer_name", "plan_name", "dollar", "estimate", "percentage_raw", "algorithm_raw", "methodology", "rate_note",
        "payer_min", "payer_max", "payer_flags", F.lit(False).alias("keep_without_rate"),
        F.lit(STRATEGY_TALL).alias("strategy_base"))


def _common_item_columns() -> list:
    return ["file_id", "item_ref", F.col("item_ref").alias("source_row_index"),
            F.lit(None).cast("string").alias("source_json_path"), "procedure_code", "procedure_code_type",
            "procedure_description", "match_method"]


def wide_rates(items: DataFrame, fields: DataFrame, wide: DataFrame) -> DataFrame:
    """Unpivot wide payer groups into payer rows, dropping groups without a rate.

    A bad percentile on any kept payer flags every payer of the line.
    """
    w = items.where(F.col("layout") == "wide").join(fields, "file_id").join(wide, "file_id")

    def has_rate(g):
        return (parse_amount(g["dollar"]).isNotNull() | parse_amount(g["estimate"]).isNotNull()
                | blank_to_null(g["algorithm"]).isNotNull() | blank_to_null(g["percentage"]).isNotNull())

    # Groups are expanded as plain text, so that only columns somebody reads are parsed.
    texts = F.transform("payer_groups", lambda g: F.struct(
        g["payer_name"].alias("payer_name"), g["plan_name"].alias("plan_name"),
        *[_cell(g[c]).alias(c) for c in ("dollar", "estimate", "p10", "p90", "percentage", "algorithm", "methodology", "notes")]))
    w = w.select("*", *_csv_line_columns(), texts.alias("_groups"))
    w = w.withColumn("_pct_bad", F.exists("_groups", lambda g: (amount_is_bad(g["p10"]) | amount_is_bad(g["p90"])) & has_rate(g)))
    w = w.select("*", F.explode("_groups").alias("g")).where(has_rate(F.col("g")))
    d, e = F.col("g.dollar"), F.col("g.estimate")
    return w.select(
        *_common_item_columns(), "gross_charge", "discounted_cash",
        F.lit(None).cast("double").alias("line_min"), F.lit(None).cast("double").alias("line_max"),
        "implant_manufacturer", "implant_product", "implant_code", "implant_rate",
        F.array_compact(F.array(_flag(F.col("_line_bad") | F.col("_pct_bad")))).alias("line_flags"),
        F.col("g.payer_name").alias("payer_name"), F.col("g.plan_name").alias("plan_name"),
        parse_amount(d).alias("dollar"), parse_amount(e).alias("estimate"),
        blank_to_null("g.percentage").alias("percentage_raw"), blank_to_null("g.algorithm").alias("algorithm_raw"),
        blank_to_null("g.methodology").alias("methodology"), blank_to_null("g.notes").alias("rate_note"),
        parse_amount("g.p10").alias("payer_min"), parse_amount("g.p90").alias("payer_max"),
        F.array_compact(F.array(_flag(amount_is_bad(d)), _flag(amount_is_bad(e)))).alias("payer_flags"),
        F.lit(False).alias("keep_without_rate"), F.lit(STRATEGY_WIDE).alias("strategy_base"))


# --------------------------------------------------------------------------- JSON

def json_items_matched(items: DataFrame, scope: ProcedureScope = DEFAULT_SCOPE) -> DataFrame:
    """Parsed JSON items (``file_id, item_ref, item_text``) that match the scope."""
    it = items.where(scope.code_prefilter(F.col("item_text"))).withColumn(
        "_i", F.from_json("item_text", ITEM_SCHEMA)).where(F.col("_i").isNotNull())
    desc = blank_to_null(F.col("_i.description"))
    codes = F.filter(F.transform(F.coalesce(F.col("_i.code_information"), F.array().cast("array<string>")),
                                 lambda e: F.from_json(e, CODE_SCHEMA)),
                     lambda c: c.isNotNull() & F.coalesce(blank_to_null(c["code"]).isNotNull(), F.lit(False)))
    it = it.select("*", F.inline(F.array_compact(F.array(best_procedure(codes, desc, scope)))))
    return it.select(
        "file_id", "item_ref", "procedure_code", "procedure_code_type", "match_method",
        desc.alias("procedure_description"), F.col("_i.standard_charges").alias("standard_charges"))


def json_rates(matched: DataFrame) -> DataFrame:
    """Item -> charge -> payer rows. A blank payer is dropped and flags its siblings; payers
    without a rate are kept."""
    c = matched.select("*", F.posexplode(F.coalesce("standard_charges", F.array().cast("array<string>"))).alias(
        "sc_idx", "sc_text"))
    c = c.withColumn("sc", F.from_json("sc_text", CHARGE_SCHEMA)).where(F.col("sc").isNotNull())
    objects = F.filter(F.coalesce(F.col("sc.payers_information"), F.array().cast("array<string>")),
                       lambda p: F.json_object_keys(p).isNotNull())
    payers = F.transform(objects, lambda p: F.from_json(p, PAYER_SCHEMA))
    c = c.withColumn("_payers", payers)
    g, k, mn, mx = (F.col("sc.gross_charge"), F.col("sc.discounted_cash"), F.col("sc.minimum"), F.col("sc.maximum"))
    line_bad = amount_is_bad(g) | amount_is_bad(k) | amount_is_bad(mn) | amount_is_bad(mx)
    missing = F.exists("_payers", lambda p: blank_to_null(p["payer_name"]).isNull())
    c = c.withColumn("line_flags", F.array_compact(F.array(_flag(line_bad), _flag(missing, "missing_payer_name"))))
    setting = blank_to_null(F.col("sc.setting"))
    c = c.select("*", F.explode("_payers").alias("p")).where(blank_to_null(F.col("p.payer_name")).isNotNull())
    dollar, est = F.col("p.negotiated_dollar"), F.col("p.estimated_amount")
    algo = blank_to_null(F.col("p.standard_charge_algorithm"))
    notes = blank_to_null(F.col("p.additional_payer_notes"))
    amount = F.coalesce(parse_amount(dollar), parse_amount(est))
    note = F.nullif(F.concat_ws(" | ", F.concat(F.lit("setting="), setting), notes,
                                F.when(amount.isNotNull() & algo.isNotNull(),
                                       F.concat(F.lit("algorithm="), algo))), F.lit(""))
    path = F.concat(F.lit("standard_charge_information["), F.col("item_ref").cast("string"),
                    F.lit("].standard_charges["), F.col("sc_idx").cast("string"), F.lit("]"))
    return c.select(
        "file_id", "item_ref", F.lit(None).cast("long").alias("source_row_index"), path.alias("source_json_path"),
        "procedure_code", "procedure_code_type", "procedure_description", "match_method",
        parse_amount(g).alias("gross_charge"), parse_amount(k).alias("discounted_cash"),
        parse_amount(mn).alias("line_min"), parse_amount(mx).alias("line_max"),
        *[F.lit(None).cast(t).alias(n) for n, t in (("implant_manufacturer", "string"), ("implant_product", "string"),
                                                     ("implant_code", "string"), ("implant_rate", "double"))],
        "line_flags", blank_to_null(F.col("p.payer_name")).alias("payer_name"),
        blank_to_null(F.col("p.plan_name")).alias("plan_name"),
        parse_amount(dollar).alias("dollar"), parse_amount(est).alias("estimate"),
        F.lit(None).cast("string").alias("percentage_raw"), algo.alias("algorithm_raw"),
        blank_to_null(F.col("p.methodology")).alias("methodology"), note.alias("rate_note"),
        F.lit(None).cast("double").alias("payer_min"), F.lit(None).cast("double").alias("payer_max"),
        F.array_compact(F.array(_flag(amount_is_bad(dollar)), _flag(amount_is_bad(est)))).alias("payer_flags"),
        F.lit(True).alias("keep_without_rate"), F.lit(STRATEGY_JSON).alias("strategy_base"))


# --------------------------------------------------------------------------- shared rules

def resolve_rates(payer_rates: DataFrame) -> DataFrame:
    """Amount, raw text, kind and source from dollar, estimate, algorithm text and percentage text.

    The first present wins, zero counts as present; ``rate_raw`` is set only for the two
    text kinds. CSV payers without any rate are dropped; JSON payers are kept.
    """
    d, e = F.col("dollar"), F.col("estimate")
    a, p = F.col("algorithm_raw"), F.col("percentage_raw")
    source = (F.when(d.isNotNull(), F.lit("negotiated_dollar")).when(e.isNotNull(), F.lit("estimated_amount_fallback"))
              .when(a.isNotNull(), F.lit("negotiated_algorithm")).when(p.isNotNull(), F.lit("negotiated_percentage"))
              .otherwise(F.lit("none")))
    out = payer_rates.select(
        "*", F.coalesce(d, e).alias("negotiated_amount"),
        F.when(d.isNull() & e.isNull(), F.coalesce(a, p)).alias("rate_raw"),
        F.when(source == "negotiated_algorithm", F.lit("algorithm")).when(
            source == "negotiated_percentage", F.lit("percentage")).otherwise(F.lit("dollar")).alias("rate_kind"),
        source.alias("negotiated_value_source"))
    return out.where(F.col("keep_without_rate") | (F.col("negotiated_value_source") != "none"))


def rate_dq_flags(resolved: DataFrame, template_issues: Column) -> Column:
    """Ordered, de-duplicated flags: line, payer, rate kind, estimate fallback, zero, template issues."""
    amt, raw = F.col("negotiated_amount"), F.col("rate_raw")
    kind_flag = F.when(amt.isNull() & raw.isNotNull() & (F.col("rate_kind") == "percentage"),
                       F.lit("percent_of_charges_noncomparable")).when(
        amt.isNull() & raw.isNotNull() & (F.col("rate_kind") == "algorithm"), F.lit("algorithm_only_rate"))
    tail = F.array(
        kind_flag,
        F.when(F.col("negotiated_value_source") == "estimated_amount_fallback",
               F.lit("negotiated_amount_inferred_from_estimated")),
        F.when(amt == 0, F.lit("zero_negotiated_rate")))
    tmpl = F.transform(F.coalesce(template_issues, F.array().cast("array<string>")),
                       lambda i: F.concat(F.lit("template_nonconformant:"), i))
    all_flags = F.array_distinct(F.array_compact(F.concat(
        F.col("line_flags"), F.col("payer_flags"), tail, tmpl)))
    return F.when(F.size(all_flags) > 0, F.array_join(all_flags, "|"))


def canonical_rates(resolved: DataFrame, file_profile: DataFrame, roster: DataFrame, run_ts) -> DataFrame:
    """Project resolved payer rates onto the 54 canonical columns with roster and file lineage.

    ``file_profile``: ``file_id, hospital_key, file_name, ein, source_file_url, version_raw,
    family, strategy_suffix, template_issues, transparency_hospital_name,
    transparency_address, npi_type_2``. ``roster`` has one row per hospital.
    """
    j = resolved.join(file_profile, "file_id")
    side = roster.select("hospital_key", F.col("hospital_name").alias("_rh_name"), F.col("state").alias("_rh_state"),
                         F.col("ccn").alias("_rh_ccn"), F.col("mrf_url").alias("_rh_url"))
    j = j.join(side, "hospital_key", "left")
    strategy = F.when(F.col("strategy_suffix").isNotNull(),
                      F.concat(F.col("strategy_base"), F.lit("|"), F.col("strategy_suffix"))).otherwise(
        F.col("strategy_base"))
    stated = F.col("version_raw").isNotNull() & (F.size(F.coalesce("template_issues", F.array())) > 0)
    flags = rate_dq_flags(j, F.when(stated, F.col("template_issues")))
    out = j.select(
        "hospital_key", F.col("_rh_name").alias("hospital_name"), F.col("_rh_state").alias("state"),
        F.col("_rh_ccn").alias("ccn"), "ein", "npi_type_2", "transparency_hospital_name", "transparency_address",
        "procedure_code", "procedure_code_type", "procedure_description", "match_method",
        "payer_name", normalize_payer_name("payer_name").alias("payer_name_normalized"), "plan_name",
        F.lit("negotiated").alias("rate_type"), "negotiated_amount", F.lit("USD").alias("currency"), "rate_raw",
        "negotiated_value_source", F.col("methodology").alias("charge_methodology"), "rate_note",
        "gross_charge", "discounted_cash",
        F.coalesce("payer_min", "line_min").alias("deidentified_min"),
        F.coalesce("payer_max", "line_max").alias("deidentified_max"),
        "implant_manufacturer", "implant_product", "implant_code", "implant_rate",
        F.lit("no_match").alias("cms_match_status"),
        F.coalesce("source_file_url", "_rh_url").alias("source_file_url"),
        F.col("file_name").alias("source_file_name"), "source_row_index", "source_json_path",
        strategy.alias("parser_strategy"), F.col("version_raw").alias("template_version_raw"),
        F.col("family").alias("template_family"), F.lit(EXTRACTOR_VERSION).alias("extractor_version"),
        flags.alias("dq_flags"), F.lit(run_ts).cast("timestamp").alias("extracted_at"))
    return conform(out).select(*CANONICAL_COLUMNS)

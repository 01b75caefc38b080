"""Medicare inpatient benchmarks and the benchmark join.

The Medicare table is a national reference (one row per provider and DRG), so the
per-provider benchmark is small; the planner chooses its join by its size. Repeats are resolved with ``max_by``
aggregations rather than windows, so a hot key is combined map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.functions.cleaning import (
    blank_to_null, flag_tokens, normalize_billing_code, normalize_ccn, normalize_zip5, parse_amount,
)
from pricelens.functions.quantiles import group_quantiles
from pricelens.schemas import CANONICAL_COLUMNS, CMS_COLUMNS, conform

# DRGs of the default scope (major joint replacement of the lower extremity).
SCOPE_DRGS = ["469", "470"]


RAW_COLUMNS = [
    "row_pos", "rndrng_prvdr_ccn", "rndrng_prvdr_org_name", "rndrng_prvdr_city", "rndrng_prvdr_state_abrvtn",
    "rndrng_prvdr_zip5", "drg_cd", "drg_desc", "tot_dschrgs", "avg_submtd_cvrd_chrg", "avg_tot_pymt_amt",
    "avg_mdcr_pymt_amt",
]

# --- DuckDB forms of the same cleaning rules, used by the reference statements.
_STRIP = "nullif(regexp_replace({0}, '^\\s+|\\s+$', '', 'g'), '')"
_NUM = ("CASE WHEN lower(coalesce({s}, '')) IN ('', 'not payable', 'n/a', 'na', 'null', 'none') THEN NULL "
        "WHEN regexp_full_match(replace({s}, ',', ''), '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
        "THEN CAST(replace({s}, ',', '') AS DOUBLE) END")
_CCN = ("CASE WHEN regexp_full_match({s}, '[0-9]+') AND length({s}) < 6 THEN lpad({s}, 6, '0') "
        "WHEN regexp_full_match({s}, '[0-9]+') AND length({s}) > 6 THEN right({s}, 6) ELSE {s} END")


def _sql_num(col):
    return _NUM.format(s=_STRIP.format(col))


def _sql_ccn(col):
    return _CCN.format(s=_STRIP.format(col))


LOAD_BENCHMARKS_SQL = f"""
WITH t AS (
  SELECT row_pos, {_sql_ccn('rndrng_prvdr_ccn')} AS ccn,
         regexp_replace({_STRIP.format('drg_cd')}, '\\.0+$', '') AS drg_cd,
         {_STRIP.format('rndrng_prvdr_org_name')} AS provider_name, {_STRIP.format('rndrng_prvdr_city')} AS city,
         {_STRIP.format('rndrng_prvdr_state_abrvtn')} AS state,
         CASE WHEN regexp_full_match({_STRIP.format('rndrng_prvdr_zip5')}, '[0-9]+')
                   AND length({_STRIP.format('rndrng_prvdr_zip5')}) < 5
              THEN lpad({_STRIP.format('rndrng_prvdr_zip5')}, 5, '0') ELSE {_STRIP.format('rndrng_prvdr_zip5')} END AS zip5,
         {_sql_num('tot_dschrgs')} AS tot_dschrgs, {_sql_num('avg_submtd_cvrd_chrg')} AS avg_submtd_cvrd_chrg,
         {_sql_num('avg_mdcr_pymt_amt')} AS avg_mdcr_pymt_amt
  FROM medicare_benchmarks),
k AS (SELECT * FROM t WHERE ccn IS NOT NULL AND drg_cd IN ('469', '470'))
SELECT ccn, drg_cd, provider_name, city, state, zip5, tot_dschrgs, avg_submtd_cvrd_chrg, avg_mdcr_pymt_amt, row_pos
FROM k QUALIFY row_number() OVER (PARTITION BY ccn, drg_cd ORDER BY row_pos DESC) = 1
"""


def load_benchmarks(raw: DataFrame, drgs=None) -> DataFrame:
    """In-scope Medicare rows with normalised ids and numbers; the last row of a repeated (CCN, DRG) wins."""
    drgs = list(drgs or SCOPE_DRGS)
    clean = raw.select(
        F.col("row_pos").cast("long").alias("row_pos"),
        normalize_ccn("rndrng_prvdr_ccn").alias("ccn"),
        normalize_billing_code("drg_cd").alias("drg_cd"),
        blank_to_null("rndrng_prvdr_org_name").alias("provider_name"),
        blank_to_null("rndrng_prvdr_city").alias("city"),
        blank_to_null("rndrng_prvdr_state_abrvtn").alias("state"),
        normalize_zip5("rndrng_prvdr_zip5").alias("zip5"),
        parse_amount("tot_dschrgs").alias("tot_dschrgs"),
        parse_amount("avg_submtd_cvrd_chrg").alias("avg_submtd_cvrd_chrg"),
        parse_amount("avg_mdcr_pymt_amt").alias("avg_mdcr_pymt_amt"),
    ).where(F.col("ccn").isNotNull() & F.col("drg_cd").isin(drgs))
    vals = ["provider_name", "city", "state", "zip5", "tot_dschrgs", "avg_submtd_cvrd_chrg", "avg_mdcr_pymt_amt",
            "row_pos"]
    last = clean.groupBy("ccn", "drg_cd").agg(F.max_by(F.struct(*vals), F.col("row_pos")).alias("r"))
    return last.select("ccn", "drg_cd", *[F.col(f"r.{v}").alias(v) for v in vals])


BUILD_PROVIDER_BENCHMARKS_SQL = f"""
WITH b AS ({LOAD_BENCHMARKS_SQL})
SELECT ccn, string_agg(DISTINCT drg_cd, '|' ORDER BY drg_cd) AS drg_label,
       arg_min(provider_name, drg_cd) FILTER (WHERE provider_name IS NOT NULL) AS provider_name,
       arg_min(city, drg_cd) FILTER (WHERE city IS NOT NULL) AS city,
       arg_min(state, drg_cd) FILTER (WHERE state IS NOT NULL) AS state,
       arg_min(zip5, drg_cd) FILTER (WHERE zip5 IS NOT NULL) AS zip5,
       nullif(sum(tot_dschrgs), 0) AS tot_dschrgs,
       coalesce(sum(avg_mdcr_pymt_amt * tot_dschrgs) FILTER (WHERE avg_mdcr_pymt_amt IS NOT NULL AND tot_dschrgs > 0)
                / sum(tot_dschrgs) FILTER (WHERE avg_mdcr_pymt_amt IS NOT NULL AND tot_dschrgs > 0),
                avg(avg_mdcr_pymt_amt)) AS avg_mdcr_pymt_amt,
       coalesce(sum(avg_submtd_cvrd_chrg * tot_dschrgs) FILTER (WHERE avg_submtd_cvrd_chrg IS NOT NULL AND tot_dschrgs > 0)
                / sum(tot_dschrgs) FILTER (WHERE avg_submtd_cvrd_chrg IS NOT NULL AND tot_dschrgs > 0),
                avg(avg_submtd_cvrd_chrg)) AS avg_submtd_cvrd_chrg
FROM b GROUP BY ccn
"""


def _weighted(value: str) -> Column:
    v, d = F.col(value), F.col("tot_dschrgs")
    ok = v.isNotNull() & (d > 0)
    w = F.try_divide(F.sum(F.when(ok, v * d)), F.sum(F.when(ok, d)))
    return F.coalesce(w, F.avg(v)).alias(value)


def _first_by_drg(col: str) -> Column:
    return F.min_by(F.col(col), F.when(F.col(col).isNotNull(), F.col("drg_cd"))).alias(col)


def build_provider_benchmarks(bench: DataFrame) -> DataFrame:
    """One blended benchmark per provider: discharge-weighted payment and charge over its DRGs."""
    return bench.groupBy("ccn").agg(
        F.array_join(F.array_sort(F.collect_set("drg_cd")), "|").alias("drg_label"),
        _first_by_drg("provider_name"), _first_by_drg("city"), _first_by_drg("state"), _first_by_drg("zip5"),
        F.nullif(F.sum("tot_dschrgs"), F.lit(0.0)).alias("tot_dschrgs"),
        _weighted("avg_mdcr_pymt_amt"), _weighted("avg_submtd_cvrd_chrg"),
    ).select("ccn", "drg_label", "provider_name", "city", "state", "zip5", "tot_dschrgs", "avg_mdcr_pymt_amt",
             "avg_submtd_cvrd_chrg")


def provider_lookup(bench: DataFrame) -> DataFrame:
    """One row per provider: ``by_drg`` (DRG to its cms values) and ``combined`` (the blend)."""
    blend = build_provider_benchmarks(bench)
    drg_rows = bench.groupBy("ccn").agg(F.map_from_entries(F.collect_list(F.struct(
        F.col("drg_cd"), F.struct("ccn", "provider_name", "city", "state", "zip5", "tot_dschrgs",
                                  "avg_mdcr_pymt_amt", "avg_submtd_cvrd_chrg", "drg_cd")))).alias("by_drg"))
    looked = blend.select("ccn", F.struct("ccn", "provider_name", "city", "state", "zip5", "tot_dschrgs",
                                          "avg_mdcr_pymt_amt", "avg_submtd_cvrd_chrg",
                                          F.col("drg_label").alias("drg_cd")).alias("combined"))
    return looked.join(drg_rows, "ccn")


def percent_noncomparable(dq_flags: Column, methodology: Column) -> Column:
    """True when a rate is a percentage of charges: by its flag token or its methodology text."""
    m = F.lower(methodology)
    by_flag = F.array_contains(flag_tokens(dq_flags), "percent_of_charges_noncomparable")
    by_method = F.coalesce(m.contains("percent") | m.contains("% of"), F.lit(False))
    return by_flag | by_method


def rebenchmark_rates(rates: DataFrame, bench: DataFrame, snapshot: Column | str | None) -> DataFrame:
    """Stamp each rate with its provider's Medicare benchmark and ratio; the row count never changes.

    The rate's own DRG row is used when the provider has it, else the provider blend.
    """
    lookup = provider_lookup(bench)
    base = conform(rates).drop(*CMS_COLUMNS, "commercial_to_medicare_ratio", "cms_match_status",
                               "cms_match_confidence", "entity_resolution_method", "cms_snapshot_hash")
    base = base.withColumn("_ccn", normalize_ccn("ccn"))
    j = base.join(lookup, base["_ccn"] == lookup["ccn"], "left").drop(lookup["ccn"])
    exact = F.try_element_at(F.col("by_drg"), F.col("procedure_code"))
    exact_s = F.struct(
        exact["ccn"].alias("cms_ccn"), exact["provider_name"].alias("cms_provider_name"),
        exact["city"].alias("cms_city"), exact["state"].alias("cms_state"), exact["zip5"].alias("cms_zip5"),
        exact["drg_cd"].alias("cms_drg_cd"), exact["tot_dschrgs"].alias("cms_tot_dschrgs"),
        exact["avg_mdcr_pymt_amt"].alias("cms_avg_mdcr_pymt_amt"),
        exact["avg_submtd_cvrd_chrg"].alias("cms_avg_submtd_cvrd_chrg"))
    comb = F.col("combined")
    comb_s = F.struct(
        comb["ccn"].alias("cms_ccn"), comb["provider_name"].alias("cms_provider_name"),
        comb["city"].alias("cms_city"), comb["state"].alias("cms_state"), comb["zip5"].alias("cms_zip5"),
        comb["drg_cd"].alias("cms_drg_cd"), comb["tot_dschrgs"].alias("cms_tot_dschrgs"),
        comb["avg_mdcr_pymt_amt"].alias("cms_avg_mdcr_pymt_amt"),
        comb["avg_submtd_cvrd_chrg"].alias("cms_avg_submtd_cvrd_chrg"))
    cms = F.when(exact.isNotNull(), exact_s).otherwise(comb_s)
    matched = F.col("combined").isNotNull()
    j = j.withColumn("_cms", F.when(matched, cms)).withColumn("_matched", matched)
    amt, pay = F.col("negotiated_amount"), F.col("_cms.cms_avg_mdcr_pymt_amt")
    comparable = (F.col("_matched") & amt.isNotNull() & pay.isNotNull() & (pay > 0)
                  & ~percent_noncomparable(F.col("dq_flags"), F.col("charge_methodology")))
    snap = snapshot if isinstance(snapshot, Column) else F.lit(snapshot).cast("string")
    out = j.select(
        *[c for c in base.columns if not c.startswith("_")],
        *[F.col(f"_cms.{c}").alias(c) for c in CMS_COLUMNS],
        F.when(comparable, F.try_divide(amt, pay)).alias("commercial_to_medicare_ratio"),
        F.when(F.col("_matched"), F.lit("matched_ccn_roster")).otherwise(F.lit("no_match")).alias("cms_match_status"),
        F.when(F.col("_matched"), F.lit("high")).alias("cms_match_confidence"),
        F.when(F.col("_matched"), F.lit("config_ccn")).alias("entity_resolution_method"),
        snap.alias("cms_snapshot_hash"),
    )
    return out.select(*CANONICAL_COLUMNS)


# Order-independent content id of the Medicare table: SHA-256 over the row count and the
# sum of each row's leading 60 bits of SHA-256. Both engines compute it the same way.
_ROW_TEXT_SQL = "concat_ws(chr(31), CAST(row_pos AS VARCHAR), " + ", ".join(RAW_COLUMNS[1:]) + ")"
SNAPSHOT_SQL = f"""
SELECT sha256(CAST(count(*) AS VARCHAR) || ':' ||
              CAST(coalesce(sum(CAST(CAST('0x' || substr(sha256({_ROW_TEXT_SQL}), 1, 15) AS BIGINT)
                                     AS DECIMAL(38, 0))), 0) AS VARCHAR)) AS snapshot
FROM medicare_benchmarks
"""


def benchmark_snapshot(raw: DataFrame) -> DataFrame:
    """One row, column ``snapshot``: a content id of the Medicare table that ignores row order."""
    text = F.concat_ws("\x1f", F.col("row_pos").cast("string"), *[F.col(c) for c in RAW_COLUMNS[1:]])
    lead = F.conv(F.substring(F.sha2(text, 256), 1, 15), 16, 10).cast("decimal(38,0)")
    return raw.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum(lead), F.lit(0).cast("decimal(38,0)")).alias("s")).select(
        F.sha2(F.concat(F.col("n").cast("string"), F.lit(":"), F.col("s").cast("string")), 256).alias("snapshot"))


REBENCHMARK_RATES_SQL = f"""
WITH b AS ({LOAD_BENCHMARKS_SQL}),
p AS ({BUILD_PROVIDER_BENCHMARKS_SQL}),
snap AS ({SNAPSHOT_SQL}),
r AS (SELECT *, {_sql_ccn('ccn')} AS _ccn, row_number() OVER () AS _rid FROM rate_exports),
j AS (
  SELECT r.*, p.ccn IS NOT NULL AS _m, b.ccn IS NOT NULL AS _e,
         CASE WHEN b.ccn IS NOT NULL THEN b.ccn ELSE p.ccn END AS x_ccn,
         CASE WHEN b.ccn IS NOT NULL THEN b.provider_name ELSE p.provider_name END AS x_provider_name,
         CASE WHEN b.ccn IS NOT NULL THEN b.city ELSE p.city END AS x_city,
         CASE WHEN b.ccn IS NOT NULL THEN b.state ELSE p.state END AS x_state,
         CASE WHEN b.ccn IS NOT NULL THEN b.zip5 ELSE p.zip5 END AS x_zip5,
         CASE WHEN b.ccn IS NOT NULL THEN b.drg_cd ELSE p.drg_label END AS x_drg_cd,
         CASE WHEN b.ccn IS NOT NULL THEN b.tot_dschrgs ELSE p.tot_dschrgs END AS x_tot_dschrgs,
         CASE WHEN b.ccn IS NOT NULL THEN b.avg_mdcr_pymt_amt ELSE p.avg_mdcr_pymt_amt END AS x_pay,
         CASE WHEN b.ccn IS NOT NULL THEN b.avg_submtd_cvrd_chrg ELSE p.avg_submtd_cvrd_chrg END AS x_chrg
  FROM r LEFT JOIN p ON r._ccn = p.ccn LEFT JOIN b ON r._ccn = b.ccn AND r.procedure_code = b.drg_cd)
SELECT {", ".join(c for c in CANONICAL_COLUMNS[:30])},
       x_ccn AS cms_ccn, x_provider_name AS cms_provider_name, x_city AS cms_city, x_state AS cms_state,
       x_zip5 AS cms_zip5, x_drg_cd AS cms_drg_cd, x_tot_dschrgs AS cms_tot_dschrgs, x_pay AS cms_avg_mdcr_pymt_amt,
       x_chrg AS cms_avg_submtd_cvrd_chrg,
       CASE WHEN _m AND negotiated_amount IS NOT NULL AND x_pay IS NOT NULL AND x_pay > 0
                 AND NOT list_contains(list_transform(string_split(coalesce(dq_flags, ''), '|'), lambda x: trim(x)),
                                       'percent_of_charges_noncomparable')
                 AND NOT coalesce(contains(lower(charge_methodology), 'percent')
                                  OR contains(lower(charge_methodology), '% of'), false)
            THEN negotiated_amount / x_pay END AS commercial_to_medicare_ratio,
       CASE WHEN _m THEN 'matched_ccn_roster' ELSE 'no_match' END AS cms_match_status,
       CASE WHEN _m THEN 'high' END AS cms_match_confidence,
       CASE WHEN _m THEN 'config_ccn' END AS entity_resolution_method,
       {", ".join(CANONICAL_COLUMNS[43:53])}, (SELECT snapshot FROM snap) AS cms_snapshot_hash
FROM j
"""


def dataset_dq_flags(benchmarked: DataFrame) -> DataFrame:
    """Per source file: row count and the sorted set of dataset-level benchmark problems."""
    matched = F.col("cms_match_status") == "matched_ccn_roster"
    pay = F.col("cms_avg_mdcr_pymt_amt")
    agg = benchmarked.groupBy("source_file_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.bool_or(F.col("cms_match_status") == "no_match").alias("f_nomatch"),
        F.bool_or(matched & percent_noncomparable(F.col("dq_flags"), F.col("charge_methodology"))).alias("f_pct"),
        F.bool_or(matched & F.col("negotiated_amount").isNull()).alias("f_amt"),
        F.bool_or(matched & (pay.isNull() | (pay <= 0))).alias("f_pay"))
    flags = F.array(
        F.when(F.col("f_nomatch"), F.lit("join_no_cms_match")),
        F.when(F.col("f_pct"), F.lit("ratio_noncomparable_rate_type")),
        F.when(F.col("f_amt"), F.lit("ratio_missing_negotiated_amount")),
        F.when(F.col("f_pay"), F.lit("ratio_missing_cms_benchmark")))
    return agg.select("source_file_name", "rows", F.array_sort(F.array_compact(flags)).alias("flags"))


DATASET_DQ_FLAGS_SQL = f"""
WITH j AS ({REBENCHMARK_RATES_SQL}),
a AS (SELECT source_file_name, count(*) AS rows,
             bool_or(cms_match_status = 'no_match') AS f1,
             bool_or(cms_match_status = 'matched_ccn_roster' AND (
               list_contains(list_transform(string_split(coalesce(dq_flags, ''), '|'), lambda x: trim(x)),
                             'percent_of_charges_noncomparable')
               OR coalesce(contains(lower(charge_methodology), 'percent')
                           OR contains(lower(charge_methodology), '% of'), false))) AS f2,
             bool_or(cms_match_status = 'matched_ccn_roster' AND negotiated_amount IS NULL) AS f3,
             bool_or(cms_match_status = 'matched_ccn_roster' AND (cms_avg_mdcr_pymt_amt IS NULL
                                                                  OR cms_avg_mdcr_pymt_amt <= 0)) AS f4
      FROM j GROUP BY source_file_name)
SELECT source_file_name, rows,
       list_sort(list_filter([CASE WHEN f1 THEN 'join_no_cms_match' END,
                              CASE WHEN f2 THEN 'ratio_noncomparable_rate_type' END,
                              CASE WHEN f3 THEN 'ratio_missing_negotiated_amount' END,
                              CASE WHEN f4 THEN 'ratio_missing_cms_benchmark' END], lambda x: x IS NOT NULL)) AS flags
FROM a
"""

BENCHMARK_DRG_SUMMARY_SQL = f"""
WITH b AS ({LOAD_BENCHMARKS_SQL})
SELECT drg_cd, count(DISTINCT ccn) AS providers, count(avg_mdcr_pymt_amt) AS rows_with_payment,
       avg(avg_mdcr_pymt_amt) AS mean_payment, median(avg_mdcr_pymt_amt) AS median_payment,
       CASE WHEN coalesce(sum(avg_mdcr_pymt_amt) FILTER (WHERE avg_submtd_cvrd_chrg IS NOT NULL), 0) = 0 THEN NULL
            ELSE sum(avg_submtd_cvrd_chrg) FILTER (WHERE avg_mdcr_pymt_amt IS NOT NULL)
                 / sum(avg_mdcr_pymt_amt) FILTER (WHERE avg_submtd_cvrd_chrg IS NOT NULL) END AS charge_to_payment_ratio,
       sum(tot_dschrgs) AS total_discharges
FROM b GROUP BY drg_cd
"""


def benchmark_drg_summary(bench: DataFrame) -> DataFrame:
    """Per DRG: providers, payment mean and median, charge-to-payment ratio and discharges."""
    pay, chrg = F.col("avg_mdcr_pymt_amt"), F.col("avg_submtd_cvrd_chrg")
    both = pay.isNotNull() & chrg.isNotNull()
    agg = bench.groupBy("drg_cd").agg(
        F.count_distinct("ccn").alias("providers"), F.count(pay).alias("rows_with_payment"),
        F.avg(pay).alias("mean_payment"),
        F.sum(F.when(both, chrg)).alias("_c"), F.sum(F.when(both, pay)).alias("_p"),
        F.sum("tot_dschrgs").alias("total_discharges"))
    med = group_quantiles(bench, ["drg_cd"], "avg_mdcr_pymt_amt", {"median_payment": ("linear", 0.5)})
    out = agg.join(med.drop("n"), "drg_cd", "left")
    return out.select(
        "drg_cd", "providers", "rows_with_payment", "mean_payment", "median_payment",
        F.when(F.coalesce(F.col("_p"), F.lit(0.0)) != 0, F.col("_c") / F.col("_p")).alias("charge_to_payment_ratio"),
        "total_discharges")

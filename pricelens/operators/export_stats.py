"""Counts and quality summaries of an exported rate table.

All are grouped aggregations with map-side partial aggregation; the one-row documents
(QA summary, export metadata) fold small aggregated tables into maps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelens import CANONICAL_SCHEMA_VERSION, PIPELINE_VERSION
from pricelens.functions.cleaning import flag_tokens, normalize_payer_name, strip
from pricelens.operators.dashboard import DASHBOARD_RATES_SQL

# Trimming in the reference SQL: the same whitespace the library strips.
_TRIM = "regexp_replace({0}, '^\\s+|\\s+$', '', 'g')"

ROWS_BY_HOSPITAL_SQL = """
SELECT hospital_key, min(hospital_name) AS hospital_name, count(*) AS rows FROM rate_exports GROUP BY hospital_key
"""


def rows_by_hospital(rates: DataFrame) -> DataFrame:
    return rates.groupBy("hospital_key").agg(F.min("hospital_name").alias("hospital_name"),
                                             F.count(F.lit(1)).alias("rows"))


MATCH_STATUS_COUNTS_SQL = """
SELECT coalesce(cms_match_status, '(null)') AS cms_match_status, count(*) AS rows FROM rate_exports GROUP BY 1
"""


def match_status_counts(rates: DataFrame) -> DataFrame:
    return rates.groupBy(F.coalesce("cms_match_status", F.lit("(null)")).alias("cms_match_status")).agg(
        F.count(F.lit(1)).alias("rows"))


NULL_RATE_COLUMNS = ["negotiated_amount", "cms_avg_mdcr_pymt_amt", "commercial_to_medicare_ratio"]

NULL_RATES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, coalesce(round_even(avg(CASE WHEN {c} IS NULL THEN 1.0 ELSE 0.0 END), 6), 0.0)"
    f" AS null_rate FROM rate_exports" for c in NULL_RATE_COLUMNS)


def _null_rate_exprs():
    return [F.coalesce(F.bround(F.avg(F.col(c).isNull().cast("double")), 6), F.lit(0.0)).alias(c)
            for c in NULL_RATE_COLUMNS]


def null_rates(rates: DataFrame) -> DataFrame:
    """Null fraction (half-even to 6 places) of amount, Medicare payment and ratio."""
    one = rates.agg(*_null_rate_exprs())
    return one.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_rate")) for c in NULL_RATE_COLUMNS])))


def _strategy_label():
    s = F.col("parser_strategy")
    return F.when(s.isNull() | (strip(s) == ""), F.lit("(null)")).otherwise(s)


STRATEGY_COUNTS_SQL = f"""
WITH c AS (SELECT CASE WHEN parser_strategy IS NULL OR {_TRIM.format('parser_strategy')} = '' THEN '(null)'
                       ELSE parser_strategy END AS parser_strategy, count(*) AS rows FROM rate_exports GROUP BY 1)
SELECT parser_strategy, rows, CAST(row_number() OVER (ORDER BY rows DESC, parser_strategy) AS INTEGER) AS position
FROM c
"""


def strategy_counts(rates: DataFrame) -> DataFrame:
    """Rows per parser strategy, blank as ``(null)``, ranked by count then name."""
    c = rates.groupBy(_strategy_label().alias("parser_strategy")).agg(F.count(F.lit(1)).alias("rows"))
    w = Window.orderBy(F.desc("rows"), F.asc("parser_strategy"))
    return c.select("parser_strategy", "rows", F.row_number().over(w).cast("int").alias("position"))


def _token_labels():
    """Per row: its flag tokens, ``(none)`` for null or blank, ``(empty)`` for separators only."""
    f = F.col("dq_flags")
    toks = flag_tokens(f)
    blank = f.isNull() | (strip(f) == "")
    return F.when(blank, F.array(F.lit("(none)"))).when(F.size(toks) == 0, F.array(F.lit("(empty)"))).otherwise(toks)


DQ_TOKEN_COUNTS_SQL = f"""
WITH t AS (
  SELECT CASE WHEN dq_flags IS NULL OR {_TRIM.format('dq_flags')} = '' THEN ['(none)']
              WHEN len(list_filter(list_transform(string_split(dq_flags, '|'), lambda x: {_TRIM.format('x')}), lambda x: x <> '')) = 0
                THEN ['(empty)']
              ELSE list_filter(list_transform(string_split(dq_flags, '|'), lambda x: {_TRIM.format('x')}), lambda x: x <> '')
         END AS toks FROM rate_exports)
SELECT token, count(*) AS rows FROM (SELECT unnest(toks) AS token FROM t) GROUP BY token
"""


def dq_token_counts(rates: DataFrame) -> DataFrame:
    """Each flag token with its count; a token repeated in one value counts each time."""
    return rates.select(F.explode(_token_labels()).alias("token")).groupBy("token").agg(
        F.count(F.lit(1)).alias("rows"))


RATES_BY_LAYOUT_SQL = f"""
WITH l AS (SELECT hospital_key, {_TRIM.format("split_part(parser_strategy, '|', 1)")} AS lay FROM rate_exports)
SELECT CASE WHEN lay IS NULL OR lay = '' THEN '(null)' ELSE lay END AS layout,
       count(DISTINCT hospital_key) AS hospitals, count(*) AS rows
FROM l GROUP BY 1
"""


def rates_by_layout(rates: DataFrame) -> DataFrame:
    """Hospitals and rows per source layout (the strategy before its first pipe)."""
    lay = strip(F.split(F.col("parser_strategy"), r"\|").getItem(0))
    label = F.when(lay.isNull() | (lay == ""), F.lit("(null)")).otherwise(lay)
    return rates.groupBy(label.alias("layout")).agg(
        F.count_distinct("hospital_key").alias("hospitals"), F.count(F.lit(1)).alias("rows"))


FACET_VALUES_SQL = f"""
WITH d AS ({DASHBOARD_RATES_SQL})
SELECT 'hospital_name' AS facet, hospital_name AS value, count(*) AS rows FROM d WHERE hospital_name IS NOT NULL GROUP BY 2
UNION ALL SELECT 'state', state, count(*) FROM d WHERE state IS NOT NULL GROUP BY 2
UNION ALL SELECT 'charge_methodology', charge_methodology, count(*) FROM d
  WHERE charge_methodology IS NOT NULL AND {_TRIM.format('charge_methodology')} <> '' GROUP BY 2
UNION ALL SELECT 'cms_match_status', cms_match_status, count(*) FROM d WHERE cms_match_status IS NOT NULL GROUP BY 2
UNION ALL SELECT 'dq_flag', token, count(*) FROM (
  SELECT unnest(list_distinct(list_filter(list_transform(string_split(dq_flags, '|'), lambda x: {_TRIM.format('x')}),
                                          lambda x: x <> ''))) AS token
  FROM d WHERE dq_flags IS NOT NULL) GROUP BY 2
"""


def facet_values(rates: DataFrame) -> DataFrame:
    """Distinct values of each dashboard filter with the rows having them, in one aggregation."""
    m = F.col("charge_methodology")
    def pair(name, value):
        return F.struct(F.lit(name).alias("f"), value.alias("v"))

    facets = F.array(
        F.when(F.col("hospital_name").isNotNull(), pair("hospital_name", F.col("hospital_name"))),
        F.when(F.col("state").isNotNull(), pair("state", F.col("state"))),
        F.when(m.isNotNull() & (strip(m) != ""), pair("charge_methodology", m)),
        F.when(F.col("cms_match_status").isNotNull(), pair("cms_match_status", F.col("cms_match_status"))),
    )
    flags = F.transform(F.array_distinct(flag_tokens("dq_flags")), lambda t: pair("dq_flag", t))
    pairs = F.array_compact(F.concat(facets, flags))
    return rates.select(F.explode(pairs).alias("p")).groupBy(
        F.col("p.f").alias("facet"), F.col("p.v").alias("value")).agg(F.count(F.lit(1)).alias("rows"))


CLEAN_PAYER_NAMES_SQL = """
SELECT payer_name, nullif(trim(regexp_replace(lower(payer_name), '[^0-9a-z]+', ' ', 'g')), '') AS payer_name_normalized,
       count(*) AS rows
FROM rate_exports WHERE payer_name IS NOT NULL GROUP BY payer_name
"""


def clean_payer_names(rates: DataFrame) -> DataFrame:
    """Each distinct raw payer name with its normalised form and row count."""
    return rates.where(F.col("payer_name").isNotNull()).groupBy("payer_name").agg(
        F.count(F.lit(1)).alias("rows")).select(
        "payer_name", normalize_payer_name("payer_name").alias("payer_name_normalized"), "rows")


def _as_map(df: DataFrame, key: str, value: str):
    """Fold an aggregated two-column table into a one-row map sorted by key."""
    return df.agg(F.map_from_entries(F.array_sort(F.collect_list(F.struct(F.col(key), F.col(value))))).alias("m"))


def qa_summary(rates: DataFrame, run_ts=None) -> DataFrame:
    """One row: totals, counts by hospital, match status, strategy and flag token, and null rates.

    Each map is built from an aggregated table (bounded by the number of distinct keys)
    and the one-row pieces are joined on a constant key.
    """
    ts = F.lit(run_ts).cast("timestamp") if run_ts is not None else F.current_timestamp()
    totals = rates.agg(F.count(F.lit(1)).alias("rows_total"), *_null_rate_exprs()).select(
        "rows_total", F.create_map(*[x for c in ["negotiated_amount", "cms_avg_mdcr_pymt_amt",
                                                 "commercial_to_medicare_ratio"]
                                     for x in (F.lit(c), F.col(c))]).alias("null_rates"))
    by_h = _as_map(rates.groupBy("hospital_key").agg(F.count(F.lit(1)).alias("n")), "hospital_key", "n").withColumnRenamed(
        "m", "rows_by_hospital")
    by_s = _as_map(match_status_counts(rates), "cms_match_status", "rows").withColumnRenamed("m", "cms_match_status_counts")
    by_p = _as_map(rates.groupBy(_strategy_label().alias("k")).agg(F.count(F.lit(1)).alias("n")), "k", "n").withColumnRenamed(
        "m", "parser_strategy_distribution")
    by_t = _as_map(dq_token_counts(rates), "token", "rows").withColumnRenamed("m", "dq_flag_token_counts")
    parts = [p.withColumn("_k", F.lit(1)) for p in (totals, by_h, by_s, by_p, by_t)]
    row = parts[0]
    for p in parts[1:]:
        row = row.join(F.broadcast(p), "_k")
    empty = F.create_map().cast("map<string,bigint>")
    return row.select(
        ts.alias("generated_at"), "rows_total", F.coalesce("rows_by_hospital", empty).alias("rows_by_hospital"),
        F.coalesce("cms_match_status_counts", empty).alias("cms_match_status_counts"), "null_rates",
        F.coalesce("parser_strategy_distribution", empty).alias("parser_strategy_distribution"),
        F.coalesce("dq_flag_token_counts", empty).alias("dq_flag_token_counts"))


def export_metadata(rates: DataFrame, sort_key, with_jsonl: bool = False, run_ts=None) -> DataFrame:
    """One row: versions, row count, output names and the first snapshot hash in export order.

    ``sort_key`` is a struct column ordering rows as the CSV export does.
    """
    ts = F.lit(run_ts).cast("timestamp") if run_ts is not None else F.current_timestamp()
    h = F.col("cms_snapshot_hash")
    ok = h.isNotNull() & (strip(h) != "")
    agg = rates.agg(F.count(F.lit(1)).alias("row_count"),
                    F.min_by(F.when(ok, h), F.when(ok, sort_key)).alias("cms_snapshot_hash"))
    return agg.select(
        ts.alias("generated_at"), F.lit(PIPELINE_VERSION).alias("pipeline_version"),
        F.lit(CANONICAL_SCHEMA_VERSION).alias("output_schema_version"), "row_count",
        F.lit("combined.csv").alias("combined_csv"),
        F.lit("combined.jsonl" if with_jsonl else None).cast("string").alias("optional_combined_jsonl"),
        "cms_snapshot_hash")

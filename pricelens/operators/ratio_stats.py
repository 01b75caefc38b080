"""Commercial-to-Medicare ratio statistics of the dashboard and the published analyses.

Inputs are dashboard rates (see ``dashboard.load_dashboard_rates``). Exact quantiles
come from ``group_quantiles``, which spreads every group over range partitions, so a
hospital or payer holding a large share of the rows does not land in one task.
Small per-group results (one row per hospital or payer) are ranked with windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelens.functions.cleaning import normalize_payer_name
from pricelens.functions.quantiles import group_quantiles
from pricelens.operators.dashboard import (
    CLEAN_RATES_SQL, DASHBOARD_RATES_SQL, ELIGIBILITY_CASE_SQL, ELIGIBILITY_CLASSES, RATIO,
    RATIO_VIEW_SQL, clean_rates, eligibility, ratio_view,
)

MEDIAN = ("linear", 0.5)

HOSPITAL_RATIO_SUMMARY_SQL = f"""
WITH v AS (SELECT hospital_name, commercial_to_medicare_ratio AS r FROM ({RATIO_VIEW_SQL}) x
           WHERE hospital_name IS NOT NULL),
o AS (SELECT hospital_name, r, row_number() OVER (PARTITION BY hospital_name ORDER BY r) - 1 AS i,
             count(*) OVER (PARTITION BY hospital_name) AS n FROM v),
s AS (SELECT hospital_name, median(r) AS median,
             max(CASE WHEN i = floor((n - 1) * 0.25 + 0.5) THEN r END) AS q1,
             max(CASE WHEN i = floor((n - 1) * 0.75 + 0.5) THEN r END) AS q3,
             min(r) AS min_ratio, max(r) AS max_ratio, count(*) AS rows
      FROM o GROUP BY hospital_name)
SELECT hospital_name, median, q1, q3, min_ratio, max_ratio, rows,
       CAST(row_number() OVER (ORDER BY median DESC, hospital_name) AS INTEGER) AS position
FROM s
"""


def hospital_ratio_summary(rates: DataFrame) -> DataFrame:
    """Hospitals ranked by median ratio (capped view), with nearest-rank quartiles and range."""
    v = ratio_view(rates).where(F.col("hospital_name").isNotNull())
    q = group_quantiles(v, ["hospital_name"], RATIO, {
        "median": MEDIAN, "q1": ("nearest", 0.25), "q3": ("nearest", 0.75),
        "min_ratio": ("lower_index", 0.0), "max_ratio": ("nearest", 1.0),
    })
    rank = Window.orderBy(F.desc("median"), F.asc("hospital_name"))
    return q.select(
        "hospital_name", "median", "q1", "q3", "min_ratio", "max_ratio", F.col("n").alias("rows"),
        F.row_number().over(rank).cast("int").alias("position"))


RATIO_BOX_STATS_SQL = f"""
WITH v AS (SELECT hospital_name, commercial_to_medicare_ratio AS r FROM ({RATIO_VIEW_SQL}) x
           WHERE hospital_name IS NOT NULL),
q AS (SELECT hospital_name, quantile_cont(r, 0.25) AS q1, quantile_cont(r, 0.5) AS median,
             quantile_cont(r, 0.75) AS q3 FROM v GROUP BY hospital_name),
b AS (SELECT *, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT b.hospital_name, q1, median, q3, iqr,
       min(CASE WHEN r >= lo THEN r END) AS lower_whisker,
       max(CASE WHEN r <= hi THEN r END) AS upper_whisker,
       count(*) FILTER (WHERE r < lo OR r > hi) AS outliers,
       count(*) AS rows
FROM b JOIN v USING (hospital_name)
GROUP BY b.hospital_name, q1, median, q3, iqr
"""


def ratio_box_stats(rates: DataFrame) -> DataFrame:
    """Per hospital: interpolated quartiles, 1.5 x IQR whiskers and the outlier count."""
    v = ratio_view(rates).where(F.col("hospital_name").isNotNull()).select("hospital_name", RATIO)
    q = group_quantiles(v, ["hospital_name"], RATIO, {
        "q1": ("linear", 0.25), "median": MEDIAN, "q3": ("linear", 0.75)})
    q = q.withColumn("iqr", F.col("q3") - F.col("q1")).withColumn(
        "_lo", F.col("q1") - 1.5 * F.col("iqr")).withColumn("_hi", F.col("q3") + 1.5 * F.col("iqr"))
    r = F.col(RATIO)
    stats = v.join(q.select("hospital_name", "_lo", "_hi"), "hospital_name").groupBy("hospital_name").agg(
        F.min(F.when(r >= F.col("_lo"), r)).alias("lower_whisker"),
        F.max(F.when(r <= F.col("_hi"), r)).alias("upper_whisker"),
        F.count_if((r < F.col("_lo")) | (r > F.col("_hi"))).alias("outliers"),
        F.count(F.lit(1)).alias("rows"))
    return q.join(stats, "hospital_name").select(
        "hospital_name", "q1", "median", "q3", "iqr", "lower_whisker", "upper_whisker", "outliers", "rows")


RATIO_HISTOGRAM_SQL = f"""
WITH v AS (SELECT commercial_to_medicare_ratio AS r FROM ({RATIO_VIEW_SQL}) x),
s AS (SELECT min(r) AS lo, max(r) AS hi, (max(r) - min(r)) / 50 AS w FROM v HAVING count(*) > 0),
c AS (SELECT CASE WHEN s.hi = s.lo THEN 1 ELSE least(CAST(floor((v.r - s.lo) / s.w) AS BIGINT) + 1, 50) END AS bin,
             count(*) AS rows FROM v, s GROUP BY 1),
bins AS (SELECT CAST(b AS INTEGER) AS bin, s.lo + (b - 1) * s.w AS bin_lower, s.lo + b * s.w AS bin_upper
         FROM s, range(1, 51) t(b))
SELECT bins.bin, bin_lower, bin_upper, coalesce(c.rows, 0) AS rows FROM bins LEFT JOIN c USING (bin)
"""


def ratio_histogram(rates: DataFrame, bins: int = 50) -> DataFrame:
    """Equal-width histogram of capped ratios; the largest ratio falls in the last bin."""
    r = F.col(RATIO)
    v = ratio_view(rates).select(r.alias("r"))
    stats = v.agg(F.min("r").alias("lo"), F.max("r").alias("hi"), F.count(F.lit(1)).alias("n")).where(
        F.col("n") > 0).withColumn("w", (F.col("hi") - F.col("lo")) / bins).withColumn("_k", F.lit(1))
    # The statistics are one row, so broadcasting them is bounded.
    tagged = v.withColumn("_k", F.lit(1)).join(F.broadcast(stats), "_k")
    b = F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(
        F.least(F.floor((F.col("r") - F.col("lo")) / F.col("w")).cast("long") + 1, F.lit(bins)))
    counts = tagged.groupBy(b.cast("int").alias("bin")).agg(F.count(F.lit(1)).alias("rows"))
    edges = stats.select("lo", "w", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin")).select(
        "bin", (F.col("lo") + (F.col("bin") - 1) * F.col("w")).alias("bin_lower"),
        (F.col("lo") + F.col("bin") * F.col("w")).alias("bin_upper"))
    return edges.join(counts, "bin", "left").select(
        F.col("bin").cast("int").alias("bin"), "bin_lower", "bin_upper",
        F.coalesce("rows", F.lit(0)).cast("long").alias("rows"))


PAYER_STATS_SQL = f"""
SELECT payer_name, median(negotiated_amount) AS median_amount, avg(negotiated_amount) AS mean_amount,
       count(*) AS rows
FROM ({DASHBOARD_RATES_SQL}) d WHERE negotiated_amount IS NOT NULL GROUP BY payer_name
"""


def payer_stats(rates: DataFrame) -> DataFrame:
    """Per raw payer name: interpolated median and mean negotiated amount, and the row count."""
    v = rates.where(F.col("negotiated_amount").isNotNull())
    q = group_quantiles(v, ["payer_name"], "negotiated_amount", {"median_amount": MEDIAN})
    means = v.groupBy("payer_name").agg(F.avg("negotiated_amount").alias("mean_amount"))
    return q.join(means, [q["payer_name"].eqNullSafe(means["payer_name"])]).select(
        q["payer_name"], "median_amount", "mean_amount", F.col("n").alias("rows"))


TOP_PAYERS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY rows DESC, payer_name) AS INTEGER) AS position, payer_name,
       median_amount, mean_amount, rows
FROM ({PAYER_STATS_SQL}) p ORDER BY rows DESC, payer_name LIMIT 15
"""


def top_payers(rates: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` payers with the most rates; ties broken by name (a top-k report)."""
    top = payer_stats(rates).orderBy(F.desc("rows"), F.asc_nulls_first("payer_name")).limit(k)
    w = Window.orderBy(F.desc("rows"), F.asc_nulls_first("payer_name"))
    return top.select(F.row_number().over(w).cast("int").alias("position"), "payer_name",
                      "median_amount", "mean_amount", "rows")


PAYER_COMPARISON_SQL = f"""
WITH t AS ({TOP_PAYERS_SQL}),
m AS (SELECT payer_name, median(commercial_to_medicare_ratio) AS median_ratio
      FROM ({RATIO_VIEW_SQL}) x GROUP BY payer_name)
SELECT t.position, t.payer_name, t.median_amount, t.rows, m.median_ratio
FROM t LEFT JOIN m ON t.payer_name = m.payer_name
"""


def payer_comparison(rates: DataFrame) -> DataFrame:
    """The top payers' median amount beside their median capped ratio."""
    top = top_payers(rates)
    # At most 15 payers, so the semi-join side is bounded.
    v = ratio_view(rates).join(F.broadcast(top.select("payer_name")), "payer_name", "left_semi")
    med = group_quantiles(v, ["payer_name"], RATIO, {"median_ratio": MEDIAN})
    return top.join(med, "payer_name", "left").select(
        "position", "payer_name", "median_amount", "rows", "median_ratio")


RATIO_ELIGIBILITY_SQL = f"""
WITH d AS (SELECT {ELIGIBILITY_CASE_SQL} AS eligibility FROM ({DASHBOARD_RATES_SQL}) x),
c AS (SELECT eligibility, count(*) AS rows FROM d GROUP BY eligibility),
k AS (SELECT * FROM (VALUES ('no_benchmark'), ('null_amount'), ('non_comparable'), ('ratio_over_100'),
                            ('clean')) t(eligibility)),
tot AS (SELECT count(*) AS n FROM d)
SELECT k.eligibility, coalesce(c.rows, 0) AS rows,
       CASE WHEN tot.n = 0 THEN 0.0 ELSE coalesce(c.rows, 0) / tot.n END AS share
FROM k LEFT JOIN c USING (eligibility), tot
"""


def ratio_eligibility(rates: DataFrame) -> DataFrame:
    """Rows and share in each of the five exclusive eligibility classes (all five always present)."""
    counts = rates.groupBy(eligibility(rates).alias("eligibility")).agg(F.count(F.lit(1)).alias("rows"))
    spark = rates.sparkSession
    classes = spark.createDataFrame([(c,) for c in ELIGIBILITY_CLASSES], "eligibility string")
    joined = classes.join(counts, "eligibility", "left").select(
        "eligibility", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"))
    total = F.sum("rows").over(Window.partitionBy())
    return joined.select("eligibility", "rows", F.when(total == 0, F.lit(0.0)).otherwise(
        F.col("rows") / total).alias("share"))


RATIO_DISTRIBUTION_SQL = f"""
SELECT count(*) AS rows,
       quantile_cont(commercial_to_medicare_ratio, 0.25) AS q1,
       quantile_cont(commercial_to_medicare_ratio, 0.5) AS median,
       quantile_cont(commercial_to_medicare_ratio, 0.75) AS q3,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE commercial_to_medicare_ratio > 1) / count(*) END AS share_above_1x,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE commercial_to_medicare_ratio > 2) / count(*) END AS share_above_2x,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE commercial_to_medicare_ratio > 3) / count(*) END AS share_above_3x
FROM ({CLEAN_RATES_SQL}) c
"""


def ratio_distribution(rates: DataFrame) -> DataFrame:
    """Count, interpolated quartiles and shares above 1x, 2x and 3x Medicare over clean ratios."""
    c = clean_rates(rates).select(RATIO).withColumn("_all", F.lit(0))
    r = F.col(RATIO)
    shares = c.groupBy("_all").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(r > 1).alias("a1"), F.count_if(r > 2).alias("a2"),
        F.count_if(r > 3).alias("a3"))
    q = group_quantiles(c, ["_all"], RATIO, {"q1": ("linear", 0.25), "median": MEDIAN, "q3": ("linear", 0.75)})
    one = rates.sparkSession.range(1).select(F.lit(0).alias("_all"))
    row = one.join(shares, "_all", "left").join(q.drop("n"), "_all", "left")
    n = F.coalesce(F.col("n"), F.lit(0))
    return row.select(
        n.cast("long").alias("rows"), "q1", "median", "q3",
        *[F.when(n > 0, F.col(a) / n).alias(f"share_above_{i}x") for i, a in ((1, "a1"), (2, "a2"), (3, "a3"))])


PAYER_GROUP_SUMMARY_SQL = f"""
WITH c AS (SELECT *, nullif(trim(regexp_replace(lower(payer_name), '[^0-9a-z]+', ' ', 'g')), '') AS pn
           FROM ({CLEAN_RATES_SQL}) x),
m AS (SELECT c.commercial_to_medicare_ratio AS r, arg_min(g.group_name, g.priority * 1000000 + g.rule_id) AS group_name
      FROM (SELECT row_number() OVER () AS rid, * FROM c) c JOIN payer_group_rules g
        ON c.pn IS NOT NULL AND regexp_matches(c.pn, g.pattern)
      GROUP BY c.rid, c.commercial_to_medicare_ratio)
SELECT group_name, count(*) AS rows, quantile_cont(r, 0.25) AS q1, quantile_cont(r, 0.5) AS median,
       quantile_cont(r, 0.75) AS q3, min(r) AS min_ratio, max(r) AS max_ratio
FROM m GROUP BY group_name
"""


def assign_payer_groups(rates: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``group_name``: the matching rule with the smallest (priority, rule_id), matched by regex
    anywhere in the normalised payer name.

    Only distinct payer names meet the rules; a name's group then joins back to its rates.
    """
    named = rates.withColumn("_name", normalize_payer_name("payer_name"))
    names = named.where(F.col("_name").isNotNull()).select("_name").distinct()
    best = names.join(rules, F.expr("rlike(_name, pattern)")).groupBy("_name").agg(
        F.min_by("group_name", F.struct("priority", "rule_id")).alias("group_name"))
    return named.drop("group_name").join(best, "_name", "left").drop("_name")


def payer_group_summary(rates: DataFrame, rules: DataFrame) -> DataFrame:
    """Clean-ratio quartiles and range per payer group."""
    g = assign_payer_groups(clean_rates(rates), rules).where(F.col("group_name").isNotNull())
    q = group_quantiles(g, ["group_name"], RATIO, {
        "q1": ("linear", 0.25), "median": MEDIAN, "q3": ("linear", 0.75),
        "min_ratio": ("lower_index", 0.0), "max_ratio": ("nearest", 1.0)})
    return q.select("group_name", F.col("n").alias("rows"), "q1", "median", "q3", "min_ratio", "max_ratio")


METHODOLOGY_SUMMARY_SQL = f"""
SELECT charge_methodology, count(*) AS rows, median(commercial_to_medicare_ratio) AS median,
       min(commercial_to_medicare_ratio) AS min_ratio, max(commercial_to_medicare_ratio) AS max_ratio
FROM ({CLEAN_RATES_SQL}) c GROUP BY charge_methodology
"""


def methodology_summary(rates: DataFrame) -> DataFrame:
    """Rows, median and range of clean ratios per methodology (null is its own group)."""
    q = group_quantiles(clean_rates(rates), ["charge_methodology"], RATIO, {
        "median": MEDIAN, "min_ratio": ("lower_index", 0.0), "max_ratio": ("nearest", 1.0)})
    return q.select("charge_methodology", F.col("n").alias("rows"), "median", "min_ratio", "max_ratio")


HOSPITAL_PAYER_PROFILE_SQL = f"""
WITH c AS (SELECT * FROM ({CLEAN_RATES_SQL}) x WHERE hospital_name IS NOT NULL),
h AS (SELECT hospital_name, count(*) AS rows, median(commercial_to_medicare_ratio) AS median,
             min(commercial_to_medicare_ratio) AS min_ratio, max(commercial_to_medicare_ratio) AS max_ratio
      FROM c GROUP BY hospital_name),
mm AS (SELECT hospital_name, coalesce(charge_methodology, '(null)') AS k, count(*) AS v FROM c GROUP BY 1, 2),
mix AS (SELECT hospital_name, map_from_entries(list(struct_pack(k := k, v := v) ORDER BY k)) AS methodology_mix
        FROM mm GROUP BY hospital_name),
p AS (SELECT hospital_name, payer_name, count(*) AS rows, median(commercial_to_medicare_ratio) AS median
      FROM c GROUP BY hospital_name, payer_name),
pr AS (SELECT *, row_number() OVER (PARTITION BY hospital_name ORDER BY rows DESC, payer_name) AS rk FROM p),
lp AS (SELECT hospital_name,
              list(struct_pack(payer_name := payer_name, rows := rows, median := median) ORDER BY rk) AS leading_payers
       FROM pr WHERE rk <= 3 GROUP BY hospital_name)
SELECT h.hospital_name, h.rows, h.median, h.min_ratio, h.max_ratio, mix.methodology_mix, lp.leading_payers
FROM h JOIN mix USING (hospital_name) JOIN lp USING (hospital_name)
"""


def hospital_payer_profile(rates: DataFrame, leading: int = 3) -> DataFrame:
    """Per hospital: clean-ratio median and range, methodology mix and its leading payers."""
    c = clean_rates(rates).where(F.col("hospital_name").isNotNull())
    h = group_quantiles(c, ["hospital_name"], RATIO, {
        "median": MEDIAN, "min_ratio": ("lower_index", 0.0), "max_ratio": ("nearest", 1.0)})
    mix = c.groupBy("hospital_name", F.coalesce("charge_methodology", F.lit("(null)")).alias("k")).agg(
        F.count(F.lit(1)).alias("v")).groupBy("hospital_name").agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("k", "v")))).alias("methodology_mix"))
    p = group_quantiles(c, ["hospital_name", "payer_name"], RATIO, {"median": MEDIAN})
    rk = Window.partitionBy("hospital_name").orderBy(F.desc("n"), F.asc_nulls_first("payer_name"))
    lp = p.withColumn("_rk", F.row_number().over(rk)).where(F.col("_rk") <= leading).groupBy("hospital_name").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("_rk", "payer_name", "n", "median"))),
                    lambda e: F.struct(e["payer_name"].alias("payer_name"), e["n"].alias("rows"),
                                       e["median"].alias("median"))).alias("leading_payers"))
    return h.join(mix, "hospital_name").join(lp, "hospital_name").select(
        "hospital_name", F.col("n").alias("rows"), "median", "min_ratio", "max_ratio", "methodology_mix",
        "leading_payers")


OUTLIER_AUDIT_SQL = f"""
WITH d AS (SELECT *, {ELIGIBILITY_CASE_SQL} AS elig FROM ({DASHBOARD_RATES_SQL}) x WHERE hospital_name IS NOT NULL)
SELECT hospital_name, count(*) AS rows,
       count(*) FILTER (WHERE commercial_to_medicare_ratio > 100) AS ratio_over_100,
       count(*) FILTER (WHERE negotiated_amount = 999999999) AS placeholder_amounts,
       count(*) FILTER (WHERE negotiated_value_source = 'estimated_amount_fallback') AS estimated_rows,
       count(*) FILTER (WHERE negotiated_amount = 0) AS zero_amounts,
       median(commercial_to_medicare_ratio) FILTER (WHERE elig = 'clean' AND charge_methodology = 'case rate')
         AS case_rate_median
FROM d GROUP BY hospital_name
"""


def outlier_audit(rates: DataFrame) -> DataFrame:
    """Per hospital: ratios above 100, placeholder, estimated and zero amounts, and the case-rate median."""
    d = rates.where(F.col("hospital_name").isNotNull())
    r, amt = F.col(RATIO), F.col("negotiated_amount")
    counts = d.groupBy("hospital_name").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(r > 100).alias("ratio_over_100"),
        F.count_if(amt == 999999999).alias("placeholder_amounts"),
        F.count_if(F.col("negotiated_value_source") == "estimated_amount_fallback").alias("estimated_rows"),
        F.count_if(amt == 0).alias("zero_amounts"))
    case_rate = clean_rates(d).where(F.col("charge_methodology") == "case rate")
    med = group_quantiles(case_rate, ["hospital_name"], RATIO, {"case_rate_median": MEDIAN})
    return counts.join(med.drop("n"), "hospital_name", "left").select(
        "hospital_name", "rows", "ratio_over_100", "placeholder_amounts", "estimated_rows", "zero_amounts",
        "case_rate_median")


OVERVIEW_KPIS_SQL = f"""
WITH d AS ({DASHBOARD_RATES_SQL}),
v AS (SELECT commercial_to_medicare_ratio AS r, row_number() OVER (ORDER BY commercial_to_medicare_ratio) - 1 AS i,
             count(*) OVER () AS n FROM ({RATIO_VIEW_SQL}) x),
k AS (SELECT count(*) AS rows, count(DISTINCT hospital_name) AS hospitals,
             count(negotiated_amount) AS rows_with_amount,
             CASE WHEN count(*) = 0 THEN 0.0
                  ELSE 100.0 * count(*) FILTER (WHERE cms_match_status = 'matched_ccn_roster') / count(*) END
               AS pct_matched FROM d)
SELECT k.*, (SELECT max(r) FROM v WHERE i = n // 2) AS median_ratio FROM k
"""


def overview_kpis(rates: DataFrame) -> DataFrame:
    """Headline figures: rows, hospitals, rows with an amount, percent matched and the upper median ratio."""
    k = rates.agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("hospital_name").alias("hospitals"),
        F.count("negotiated_amount").alias("rows_with_amount"),
        F.count_if(F.col("cms_match_status") == "matched_ccn_roster").alias("_m")).withColumn("_all", F.lit(0))
    med = group_quantiles(ratio_view(rates).withColumn("_all", F.lit(0)), ["_all"], RATIO,
                          {"median_ratio": ("lower_index", 0.5)})
    out = k.join(med.drop("n"), "_all", "left")
    return out.select(
        "rows", "hospitals", "rows_with_amount",
        F.when(F.col("rows") == 0, F.lit(0.0)).otherwise(100.0 * F.col("_m") / F.col("rows")).alias("pct_matched"),
        "median_ratio")


RATE_VS_BENCHMARK_SQL = f"""
WITH v AS (SELECT hospital_name, payer_name, cms_avg_mdcr_pymt_amt AS medicare_payment, negotiated_amount
           FROM ({RATIO_VIEW_SQL}) x WHERE cms_avg_mdcr_pymt_amt IS NOT NULL AND negotiated_amount IS NOT NULL)
SELECT v.*, greatest((SELECT max(medicare_payment) FROM v), (SELECT max(negotiated_amount) FROM v)) AS parity_max
FROM v
"""


def rate_vs_benchmark(rates: DataFrame) -> DataFrame:
    """(Medicare payment, negotiated amount) pairs with the shared maximum for a parity line."""
    v = ratio_view(rates).where(
        F.col("cms_avg_mdcr_pymt_amt").isNotNull() & F.col("negotiated_amount").isNotNull()).select(
        "hospital_name", "payer_name", F.col("cms_avg_mdcr_pymt_amt").alias("medicare_payment"),
        "negotiated_amount", F.lit(1).alias("_k"))
    mx = v.groupBy("_k").agg(F.greatest(F.max("medicare_payment"), F.max("negotiated_amount")).alias("parity_max"))
    # One row per constant key, so the broadcast side is a single row.
    return v.join(F.broadcast(mx), "_k").drop("_k")

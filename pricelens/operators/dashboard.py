"""The dashboard's view of the combined rate export: loading, filters and ratio classes.

Every filter is a plain ``where`` so Catalyst pushes it into the Parquet scan where it
can, and nothing is gathered on the driver.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.functions.cleaning import flag_tokens, strip
from pricelens.schemas import CANONICAL_COLUMNS, conform

RATIO = "commercial_to_medicare_ratio"
DEFAULT_RATIO_CAP = 10.0

# The export with methodology compared in lower case, as every dashboard query reads it.
DASHBOARD_RATES_SQL = """
SELECT * REPLACE (lower(charge_methodology) AS charge_methodology) FROM rate_exports
"""

RATIO_VIEW_SQL = f"""
SELECT * FROM ({DASHBOARD_RATES_SQL}) d
WHERE commercial_to_medicare_ratio IS NOT NULL AND NOT isnan(commercial_to_medicare_ratio)
  AND commercial_to_medicare_ratio <= 10
"""

# Ratio eligibility class of each dashboard row, first matching class wins.
ELIGIBILITY_CASE_SQL = """
CASE WHEN cms_avg_mdcr_pymt_amt IS NULL OR cms_avg_mdcr_pymt_amt <= 0 THEN 'no_benchmark'
     WHEN negotiated_amount IS NULL THEN 'null_amount'
     WHEN commercial_to_medicare_ratio IS NULL THEN 'non_comparable'
     WHEN commercial_to_medicare_ratio > 100 THEN 'ratio_over_100'
     ELSE 'clean' END
"""

CLEAN_RATES_SQL = f"""
SELECT * FROM ({DASHBOARD_RATES_SQL}) d WHERE ({ELIGIBILITY_CASE_SQL}) = 'clean'
"""

DIMENSION_FILTER_SQL = f"""
SELECT * FROM ({DASHBOARD_RATES_SQL}) d
WHERE hospital_name IS NOT NULL AND state IS NOT NULL AND cms_match_status IS NOT NULL
"""

METHODOLOGY_FILTER_SQL = DASHBOARD_RATES_SQL
PAYER_SEARCH_SQL = DASHBOARD_RATES_SQL
DQ_FLAG_FILTER_SQL = DASHBOARD_RATES_SQL

ELIGIBILITY_CLASSES = ["no_benchmark", "null_amount", "non_comparable", "ratio_over_100", "clean"]


def load_dashboard_rates(rates: DataFrame) -> DataFrame:
    """The combined export with the 54 canonical columns and methodology lower-cased."""
    return conform(rates).withColumn("charge_methodology", F.lower("charge_methodology"))


def ratio_view(rates: DataFrame, cap: float | None = DEFAULT_RATIO_CAP) -> DataFrame:
    """Rows with a usable ratio: non-null, not NaN and, unless ``cap`` is None, at most ``cap``."""
    r = F.col(RATIO)
    cond = r.isNotNull() & ~F.isnan(r)
    if cap is not None:
        cond = cond & (r <= F.lit(float(cap)))
    return rates.where(cond)


def _in_set(col: str, values: Iterable[str] | None) -> Column:
    if values is None:
        return F.col(col).isNotNull()
    values = list(values)
    if not values:
        return F.lit(False)
    return F.col(col).isin(values)


def dimension_filter(rates: DataFrame, hospitals=None, states=None, statuses=None) -> DataFrame:
    """Rows whose hospital name, state and match status are all in the chosen sets.

    ``None`` means every non-null value; an empty set keeps nothing; null never matches.
    """
    cond = _in_set("hospital_name", hospitals) & _in_set("state", states) & _in_set(
        "cms_match_status", statuses)
    return rates.where(F.coalesce(cond, F.lit(False)))


def methodology_filter(rates: DataFrame, methods=None) -> DataFrame:
    """Rows whose methodology is one of ``methods`` or missing; an empty set is no filter."""
    methods = list(methods or [])
    if not methods:
        return rates
    m = F.col("charge_methodology")
    return rates.where(m.isNull() | m.isin(methods))


def payer_search(rates: DataFrame, pattern: str | None = None) -> DataFrame:
    """Rows whose lower-cased payer name contains a match of the lower-cased regex ``pattern``."""
    if pattern is None or not pattern.strip():
        return rates
    return rates.where(F.coalesce(F.lower("payer_name").rlike(pattern.lower()), F.lit(False)))


def dq_flag_filter(rates: DataFrame, flags=None) -> DataFrame:
    """Rows carrying any chosen flag token; ``(none)`` picks rows without flags; empty is no filter."""
    flags = list(flags or [])
    if not flags:
        return rates
    tokens = [f for f in flags if f != "(none)"]
    cond = F.lit(False)
    if tokens:
        cond = cond | F.coalesce(F.arrays_overlap(flag_tokens("dq_flags"), F.array(*[F.lit(t) for t in tokens])),
                                 F.lit(False))
    if "(none)" in flags:
        cond = cond | F.coalesce(strip("dq_flags"), F.lit("")).__eq__("")
    return rates.where(cond)


def eligibility(rates: DataFrame) -> Column:
    """Why a row can or cannot enter ratio statistics (first class that applies)."""
    pay, amt, r = F.col("cms_avg_mdcr_pymt_amt"), F.col("negotiated_amount"), F.col(RATIO)
    return (
        F.when(pay.isNull() | (pay <= 0), "no_benchmark")
        .when(amt.isNull(), "null_amount")
        .when(r.isNull(), "non_comparable")
        .when(r > 100, "ratio_over_100")
        .otherwise("clean")
    )


def clean_rates(rates: DataFrame) -> DataFrame:
    """Rows of the clean eligibility class, the input of the published ratio analyses."""
    return rates.where(eligibility(rates) == "clean")


def select_columns(rates: DataFrame, columns=None) -> DataFrame:
    return rates.select(*(columns or CANONICAL_COLUMNS))

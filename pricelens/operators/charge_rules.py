"""Conditional rules of the published price template, checked on single charges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _rules() -> dict[str, tuple[Column, Column]]:
    """Per rule: which charges it is about, and what must hold for them."""
    dollar, estimate = F.col("dollar").isNotNull(), F.col("estimate").isNotNull()
    text_only = ~dollar & (F.col("percentage_raw").isNotNull() | F.col("algorithm_raw").isNotNull())
    low, high = F.coalesce("payer_min", "line_min"), F.coalesce("payer_max", "line_max")
    method = F.lower("methodology")
    priced = dollar | text_only
    return {
        "dollar_needs_minimum_and_maximum": (dollar, low.isNotNull() & high.isNotNull()),
        "minimum_not_above_maximum": (low.isNotNull() & high.isNotNull(), low <= high),
        "dollar_within_minimum_and_maximum": (dollar & (low <= high), F.col("dollar").between(low, high)),
        "percentage_or_algorithm_needs_estimate": (text_only, estimate),
        "negotiated_charge_needs_plan": (priced, F.col("plan_name").isNotNull()),
        "negotiated_charge_needs_methodology": (priced, method.isNotNull()),
        "other_methodology_needs_notes": (priced & (method == "other"), F.col("rate_note").isNotNull()),
        "payer_needs_a_charge": (F.lit(True), priced | estimate),
    }


def count_broken_rules(charges: DataFrame) -> DataFrame:
    """Per file and rule: ``charges`` that the rule is about, and how many are ``broken``.

    ``charges`` has one row per item, payer and plan, as the rate operators give them. All rules are counted in
    one pass; a file has a row for each rule that is about any of its charges.
    """
    rules = _rules()
    holds = {name: F.coalesce(about, F.lit(False)) for name, (about, _) in rules.items()}
    counts = charges.groupBy("file_id").agg(*(F.count_if(about).alias(f"{name}_n") for name, about in holds.items()), *(
        F.count_if(holds[name] & ~F.coalesce(must, F.lit(False))).alias(f"{name}_bad") for name, (_, must) in rules.items()))
    rows = F.array(*(F.struct(F.lit(name).alias("rule"), F.col(f"{name}_n").alias("charges"), F.col(f"{name}_bad").alias("broken")) for name in rules))
    return counts.select("file_id", F.inline(rows)).where("charges > 0")

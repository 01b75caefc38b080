"""What commercial insurers pay at Medicare providers, estimated from other providers' ratios."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelens.functions.cleaning import normalize_ccn
from pricelens.operators.dashboard import RATIO, clean_rates
from pricelens.operators.price_comparison import medians


def _middle(ratios: DataFrame, keys: list[str]) -> DataFrame:
    """Per group: the number of its providers, and the three ratios from position ``providers // 2`` on.

    These are all that the group's median can be made of, with or without one of its members.
    """
    counted = ratios.groupBy(*keys, "own_ratio").agg(F.count("*").alias("n"))
    group = Window.partitionBy(*keys)
    placed = counted.select(*keys, "own_ratio", F.sum("n").over(group).alias("providers"),
                            F.sum("n").over(group.orderBy("own_ratio").rowsBetween(Window.unboundedPreceding, 0)).alias("upto"))
    at = lambda k: F.min(F.when(F.col("upto") >= F.floor(F.col("providers") / 2) + k, F.col("own_ratio")))
    return placed.groupBy(*keys).agg(F.struct(
        F.max("providers").alias("providers"), at(0).alias("a"), at(1).alias("b"), at(2).alias("c")).alias("middle"))


def _median_of_others(middle: str, own: Column) -> Column:
    """The group's median without one provider whose ratio is ``own``, or with all of them if that is null."""
    a, b, c = (F.col(f"{middle}.{k}") for k in "abc")
    even = F.col(f"{middle}.providers") % 2 == 0
    # Without a value, each position from that value on holds what the next one held.
    first, second = F.when(own > a, a).otherwise(b), F.when(own > b, b).otherwise(c)
    return (F.when(own.isNull() & even, (a + b) / 2).when(own.isNull(), b)
            .when(even, first).otherwise((first + second) / 2))


def estimate_commercial_prices(rates: DataFrame, providers: DataFrame) -> DataFrame:
    """One row per provider that Medicare pays: its own median ratio, its peers' and the amount this implies.

    ``rates`` are dashboard rates, ``providers`` the blended benchmarks. Peers are the other providers of
    the state that have rates, or else those of the whole country. A provider's own rates are no part of
    its estimate, so that ``own_ratio`` beside ``expected_ratio`` shows how good estimates are.
    """
    counted = clean_rates(rates).select(normalize_ccn("ccn").alias("ccn"), F.col(RATIO).alias("ratio")).where(
        "ccn is not null").groupBy("ccn", "ratio").agg(F.count("*").alias("n"))
    place = F.nullif(F.upper(F.trim("state")), F.lit(""))
    rows = providers.where("avg_mdcr_pymt_amt > 0").select(
        "ccn", "state", F.col("avg_mdcr_pymt_amt").alias("medicare_payment"), place.alias("_place")).join(
        medians(counted, ["ccn"], "ratio", "own_ratio"), "ccn", "left")
    known = rows.where("own_ratio is not null")
    rows = rows.join(_middle(known.where("_place is not null"), ["_place"]).withColumnRenamed("middle", "near"), "_place", "left")
    # One row for the whole country, made from one ratio a provider.
    rows = rows.join(_middle(known.withColumn("_all", F.lit(1)), ["_all"]).withColumnRenamed("middle", "wide"), F.col("_all") == 1, "left")
    own = F.col("own_ratio")
    others = lambda group: F.coalesce(F.col(f"{group}.providers"), F.lit(0)) - F.when(own.isNotNull(), 1).otherwise(0)
    basis = F.when(others("near") > 0, "state").when(others("wide") > 0, "national")
    found = rows.withColumn("basis", basis).withColumn(
        "peers", F.when(F.col("basis") == "state", others("near")).when(F.col("basis") == "national", others("wide")).otherwise(0).cast("long"))
    found = found.withColumn("expected_ratio", F.when(F.col("basis") == "state", _median_of_others("near", own)).when(
        F.col("basis") == "national", _median_of_others("wide", own)))
    return found.select("ccn", "state", "medicare_payment", "own_ratio", "basis", "peers", "expected_ratio",
                        (F.col("expected_ratio") * F.col("medicare_payment")).alias("estimated_amount"))

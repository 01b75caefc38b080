"""Finding the Medicare provider id of hospitals that come without one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.functions.cleaning import blank_to_null, normalize_ccn, normalize_payer_name

#: Medicare cuts provider names at this length, so a name as long as this may be only the beginning.
CUT_LENGTH = 50


def _state(c: str) -> Column:
    return F.upper(blank_to_null(c))


def assign_provider_ids(hospitals: DataFrame, bench: DataFrame) -> DataFrame:
    """One row per hospital: its ccn, the method that gave it, and the candidates found by name and state.

    A stated id stays (``config_ccn``). Otherwise the providers of the same state and name count,
    without regard to case and punctuation: one gives the id (``name_state``), several leave it open
    (``ambiguous``), none gives ``none``. ``bench`` has ccn, provider_name and state.
    """
    rows = hospitals.select("hospital_key", normalize_ccn("ccn").alias("known"), _state("state").alias("state"),
                            normalize_payer_name("hospital_name").alias("name"))
    providers = bench.select("ccn", _state("state").alias("state"), normalize_payer_name("provider_name").alias("name"),
                             (F.length("provider_name") >= CUT_LENGTH).alias("cut")).distinct()
    # Every beginning of a hospital's name is a key, so names that were cut are found by equality too.
    name = F.col("name")
    beginnings = F.transform(F.sequence(F.lit(1), F.length(name)), lambda n: name.substr(F.lit(1), n))
    wanted = rows.where("known is null and name is not null").select("state", "name").distinct().select(
        "state", name.alias("whole"), F.explode(beginnings).alias("name"))
    found = wanted.join(providers, ["state", "name"]).where("cut or name = whole").groupBy(
        "state", F.col("whole").alias("name")).agg(F.array_sort(F.collect_set("ccn")).alias("candidates"))
    nothing = F.array().cast("array<string>")
    joined = rows.join(found, ["state", "name"], "left").withColumn(
        "candidates", F.when(F.col("known").isNull(), F.coalesce("candidates", nothing)).otherwise(nothing))
    n = F.size("candidates")
    method = (F.when(F.col("known").isNotNull(), "config_ccn").when(n == 1, "name_state").when(n > 1, "ambiguous")
              .otherwise("none"))
    return joined.select("hospital_key", F.coalesce("known", F.when(n == 1, F.get("candidates", F.lit(0)))).alias("ccn"),
                         method.alias("method"), "candidates")

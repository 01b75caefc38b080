"""Every version of every rate over successive runs of the rate table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.operators.publishing import PLACE_COLUMNS
from pricelens.schemas import CANONICAL_FIELDS, conform
from pricelens.sinks.snapshots import committed_versions, latest_version, read_version, version_path, write_version

#: What makes a rate: all columns but its place in the source and the time it was read.
RATE_FIELDS = [(name, kind) for name, kind in CANONICAL_FIELDS if name not in {*PLACE_COLUMNS, "extracted_at"}]
RATE_COLUMNS = [name for name, _ in RATE_FIELDS]
HISTORY_COLUMNS = [*RATE_COLUMNS, "copies", "valid_from", "valid_to"]
_HISTORY_DDL = ", ".join(f"{name} {kind.simpleString()}" for name, kind in RATE_FIELDS) + ", copies long, valid_from int, valid_to int"


def continue_history(current: DataFrame | None, rates: DataFrame, run: int) -> DataFrame:
    """The stretches that end with ``run``, and those that hold in it.

    ``current`` has the stretches that held in the run before (HISTORY_COLUMNS, with no ``valid_to``).
    Old and new rows of a rate meet by grouping, which treats nulls as equal, so one shuffle is enough.
    """
    new = conform(rates).groupBy(*RATE_COLUMNS).agg(F.count("*").alias("new"))
    rows = new.select(*RATE_COLUMNS, "new", F.lit(None).cast("long").alias("old"), F.lit(None).cast("int").alias("since"))
    if current is not None:
        rows = rows.union(current.select(*RATE_COLUMNS, F.lit(None).cast("long"), "copies", "valid_from"))
    met = rows.groupBy(*RATE_COLUMNS).agg(*[F.max(c).alias(c) for c in ("new", "old", "since")])
    same, this, never = F.col("old").eqNullSafe(F.col("new")), F.lit(run).cast("int"), F.lit(None).cast("int")

    def stretch(copies, since, until):
        return F.struct(F.col(copies).alias("copies"), since.alias("valid_from"), until.alias("valid_to"))

    stretches = F.when(same, F.array(stretch("old", F.col("since"), never))).otherwise(
        F.array(stretch("old", F.col("since"), this), stretch("new", this, never)))
    return met.select(*RATE_COLUMNS, F.inline(stretches)).where("copies is not null")


def add_run(spark: SparkSession, root: str, rates: DataFrame, run: int) -> None:
    """Add a run's rates to the history table under ``root``, which the first run creates.

    A run writes the stretches that it ends and those that hold in it; what ended earlier is neither
    read nor written again. Adding the latest run once more replaces it; earlier runs are fixed.
    """
    latest = latest_version(spark, root)
    if latest is not None and run < latest:
        raise ValueError(f"run {run} is older than the latest run in the history, {latest}")
    before = latest_version(spark, root, before=run)
    current = None
    if before is not None:
        current = read_version(spark, root, before, f"{_HISTORY_DDL}, ended boolean").where("not ended")
    changed = continue_history(current, rates, run)
    write_version(changed.withColumn("ended", F.col("valid_to").isNotNull()), root, run, ["ended"])


def read_history(spark: SparkSession, root: str) -> DataFrame:
    """One row per rate and unbroken stretch of runs with the same number of copies of it."""
    runs = committed_versions(spark, root)
    rows = spark.read.schema(f"{_HISTORY_DDL}, v int, ended boolean").option("basePath", root).parquet(
        *[version_path(root, run) for run in runs])
    return rows.where(F.col("ended") | (F.col("v") == runs[-1])).select(*HISTORY_COLUMNS)


def rates_in_run(history: DataFrame, run: int) -> DataFrame:
    """The rate table as it was in ``run``, repeated rows included."""
    held = history.where((F.col("valid_from") <= run) & (F.col("valid_to").isNull() | (F.col("valid_to") > run)))
    return held.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select(*RATE_COLUMNS)

"""Running sums within groups of any size, spread over many tasks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelens.llm.storage import stored


def spread(*columns: Column | str) -> Column:
    """An evenly spread number from 0 up to 1 that depends only on the columns' values."""
    return F.pmod(F.xxhash64(*columns), F.lit(1 << 52)) / F.lit(float(1 << 52))


def with_sum_before(rows: DataFrame, group: str, position: str, tie: list[str], value: str, name: str) -> DataFrame:
    """Add the sum of `value` over the rows that stand before each row in its group.

    Rows stand in order of `position`, a `spread` number, then of the `tie` columns. `group` holds no
    nulls. Positions are cut into about as many ranges as the square root of the number of rows:
    sums run within a range and over the ranges, so no task gets a whole group. `rows` is read
    twice and should be a stored table.
    """
    ranges = int(rows.count() ** 0.5) + 1
    cut = rows.withColumn("_range", F.floor(F.col(position) * ranges))
    order = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    totals = cut.groupBy(group, "_range").agg(F.sum(value).alias("_total"))
    totals = stored(totals.select(group, "_range", F.coalesce(F.sum("_total").over(order), F.lit(0)).alias("_before")))
    inner = Window.partitionBy(group, "_range").orderBy(position, *tie).rowsBetween(Window.unboundedPreceding, -1)
    return (cut.withColumn("_within", F.coalesce(F.sum(value).over(inner), F.lit(0))).join(totals, [group, "_range"])
            .withColumn(name, F.col("_before") + F.col("_within")).drop("_range", "_before", "_within"))


def with_position(rows: DataFrame, order: list[Column | str], name: str) -> DataFrame:
    """Add each row's position, from 0, in the given order of the whole table; equal rows stand in any order.

    Rows are dealt to tasks by ranges of the order and numbered there. Only the number of rows in each
    task's range is added up in one place. `rows` is read twice and should be a stored table.
    """
    placed = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id()))
    part = F.shiftright("_at", 33)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = placed.groupBy(part.alias("_part")).agg(F.count("*").alias("_n"))
    offsets = stored(sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before")))
    return (placed.withColumn("_part", part).join(F.broadcast(offsets), "_part")
            .withColumn(name, F.col("_before") + F.col("_at").bitwiseAND(F.lit((1 << 33) - 1))).drop("_part", "_before", "_at"))

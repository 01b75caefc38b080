"""Exact per-group quantiles that never gather a group into one task.

Values are range-partitioned on (group keys, value) and sorted inside each partition,
so a hot group is spread over many partitions. Each row's position inside its
partition comes from ``monotonically_increasing_id`` taken right after the sort; a
small table of per-(group, partition) counts turns those into positions within the
group, and only the rows sitting at the wanted positions are joined back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# method names: "linear" interpolates at (n-1)*q between neighbours; "nearest" takes the
# element at floor((n-1)*q + 0.5); "lower_index" takes the element at floor(n*q), so
# q = 0.5 is the upper median.
METHODS = ("linear", "nearest", "lower_index")


def _positions(method: str, q: float, n):
    if method == "linear":
        pos = (n - 1) * F.lit(q)
        return [("lo", F.floor(pos)), ("hi", F.ceil(pos))], pos
    if method == "nearest":
        return [("at", F.floor((n - 1) * F.lit(q) + F.lit(0.5)))], None
    if method == "lower_index":
        return [("at", F.floor(n * F.lit(q)))], None
    raise ValueError(f"unknown quantile method {method!r}")


def group_quantiles(df: DataFrame, keys: list[str], value: str,
                    quantiles: dict[str, tuple[str, float]],
                    num_partitions: int | None = None) -> DataFrame:
    """One row per group that has a non-null value: ``keys``, ``n`` and one column per quantile.

    ``quantiles`` maps an output name to ``(method, q)``; see ``METHODS``.
    """
    if not keys:
        grouped = group_quantiles(df.withColumn("_all", F.lit(0)), ["_all"], value, quantiles,
                                  num_partitions)
        return grouped.drop("_all")
    spark = df.sparkSession
    nparts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    base = df.select(*[F.col(k) for k in keys], F.col(value).cast("double").alias("_v")).where(
        F.col("_v").isNotNull())
    ordered = (
        base.repartitionByRange(nparts, *[F.col(k) for k in keys], F.col("_v"))
        .sortWithinPartitions(*keys, "_v")
        .withColumn("_seq", F.monotonically_increasing_id())
    )
    parts = ordered.groupBy(*keys, F.shiftright("_seq", 33).alias("_pid")).agg(
        F.count(F.lit(1)).alias("_cnt"), F.min("_seq").alias("_first"))
    before = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("_off", F.coalesce(F.sum("_cnt").over(before), F.lit(0))).withColumn(
        "_n", F.sum("_cnt").over(Window.partitionBy(*keys)))

    wanted = []
    for name, (method, q) in quantiles.items():
        pos_list, _ = _positions(method, q, F.col("_n"))
        for tag, p in pos_list:
            wanted.append(F.struct(F.lit(f"{name}:{tag}").alias("tag"), p.cast("long").alias("p")))
    targets = (
        parts.select("_off", "_cnt", "_first", F.explode(F.array(*wanted)).alias("t"))
        .where((F.col("t.p") >= F.col("_off")) & (F.col("t.p") < F.col("_off") + F.col("_cnt")))
        .select(F.col("t.tag").alias("_tag"),
                (F.col("_first") + F.col("t.p") - F.col("_off")).alias("_tseq"))
    )
    picked = targets.join(ordered, targets["_tseq"] == ordered["_seq"]).select(*keys, "_tag", "_v")
    tags = sorted({f"{name}:{tag}" for name, (m, q) in quantiles.items()
                   for tag, _ in _positions(m, q, F.lit(1))[0]})
    wide = picked.groupBy(*keys).agg(*[F.max(F.when(F.col("_tag") == t, F.col("_v"))).alias(t) for t in tags])
    counts = parts.groupBy(*keys).agg(F.sum("_cnt").alias("n"))
    joined = counts.join(wide, on=[counts[k].eqNullSafe(wide[k]) for k in keys], how="left").select(
        *[counts[k] for k in keys], counts["n"], *[wide[f"`{t}`"] for t in tags])

    out = []
    for name, (method, q) in quantiles.items():
        if method == "linear":
            pos = (F.col("n") - 1) * F.lit(q)
            frac = pos - F.floor(pos)
            lo, hi = F.col(f"`{name}:lo`"), F.col(f"`{name}:hi`")
            out.append(F.when(frac == 0, lo).otherwise(lo + (hi - lo) * frac).alias(name))
        else:
            out.append(F.col(f"`{name}:at`").alias(name))
    return joined.select(*keys, "n", *out)

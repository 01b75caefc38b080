"""Mixing sources to target weights through a tree of domains, languages and sources."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelens.llm.membership import split_by_members
from pricelens.llm.running_sums import spread, with_sum_before
from pricelens.llm.storage import stored
from pricelens.sources.tables import read_table

LEVELS = ["domain", "lang", "source"]
#: Leaves weigh their tokens to this power, which favours small sources; and the most often a document repeats.
TEMPERATURE, MAX_EPOCHS = 0.7, 4


def domain_of(text: Column) -> Column:
    """The form of a text: short, article or long, by its size in bytes."""
    size = F.octet_length(text)
    return F.when(size < 1000, "short").when(size < 8000, "article").otherwise("long")


def _leaf_columns() -> list[Column]:
    """Domain, lang and source of a document, none of them null."""
    return [F.coalesce(domain_of(F.col("text")), F.lit("short")).alias("domain"),
            *(F.coalesce(F.col(c).cast("string"), F.lit("unknown")).alias(c) for c in LEVELS[1:])]


def _filled(children: DataFrame, parent: list[str]) -> DataFrame:
    """Split each parent's budget among its children by weight; none gets more than its capacity.

    What a full child leaves goes to its siblings. With children ordered by capacity per weight, the
    common level is the highest that a child would see if all before it were full.
    """
    ordered = Window.partitionBy(*parent).orderBy(F.col("capacity") / F.col("weight"), "node")
    before = F.coalesce(F.sum("capacity").over(ordered.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(ordered.rowsBetween(0, Window.unboundedFollowing))
    level = F.max("seen").over(Window.partitionBy(*parent))
    return (children.withColumn("seen", (F.col("budget") - before) / rest).withColumn("level", level)
            .withColumn("budget", F.greatest(F.lit(0.0), F.least("capacity", F.col("level") * F.col("weight")))).drop("seen", "level"))


def leaf_budgets(leaves: DataFrame, total: float | None = None, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Give each leaf (domain, lang, source, tokens, weight) its budget of tokens.

    Without a total, it is the least for which no leaf has to drop documents at its weight. A leaf
    can give its tokens max_epochs times. Shortages go to siblings first, then up the tree.
    """
    leaves = stored(leaves.withColumn("capacity", F.col("tokens") * float(max_epochs)))
    sums = leaves.agg(F.sum("capacity"), F.max(F.col("tokens") / F.col("weight")), F.sum("weight")).first()
    if sums[0] is None:
        return leaves.withColumn("budget", F.lit(0.0))
    budget = min(sums[0], total if total is not None else sums[1] * sums[2])
    above = leaves.limit(1).select(F.lit(float(budget)).alias("budget"))
    for depth in range(1, len(LEVELS) + 1):
        keys, parent = LEVELS[:depth], LEVELS[: depth - 1]
        nodes = leaves.groupBy(*keys).agg(*(F.sum(c).alias(c) for c in ("capacity", "weight", "tokens")))
        nodes = nodes.join(above, parent) if parent else nodes.withColumn("budget", F.lit(float(budget)))
        above = stored(_filled(nodes.withColumn("node", F.col(keys[-1])), parent).select(*keys, "tokens", "budget"))
        if depth < len(LEVELS):
            above = above.drop("tokens")
    return above


def mix_sources(docs: DataFrame, targets: DataFrame | None = None, total: float | None = None, seed: int = 1) -> DataFrame:
    """How often each document enters the mix: doc_id, domain, lang, source, tokens, epochs (0: not at all).

    `docs` needs doc_id, text, lang and source. A null lang or source counts as `unknown`. Tokens are
    a quarter of the text's bytes, and one more; null counts as empty. `targets` (domain, lang,
    source, weight) sets leaf weights above 0; other leaves weigh tokens ** TEMPERATURE. A leaf's
    documents stand in a seeded order that is new in each epoch. It gives whole epochs and then
    the documents that start within what is left of its budget.
    """
    size = F.coalesce(F.octet_length("text"), F.lit(0))
    rows = stored(docs.select("doc_id", *_leaf_columns(), (F.floor(size / 4) + 1).alias("tokens")))
    leaves = rows.groupBy(*LEVELS).agg(F.sum("tokens").alias("tokens"))
    weight = F.pow("tokens", F.lit(TEMPERATURE))
    if targets is not None:
        leaves = leaves.join(targets.select(*LEVELS, F.col("weight").alias("_target")), LEVELS, "left")
        weight = F.coalesce("_target", weight)
    budgets = leaf_budgets(leaves.select(*LEVELS, "tokens", weight.alias("weight")), total)
    budgets = stored(budgets.select(*LEVELS, F.floor(F.col("budget") / F.col("tokens") + 1e-9).alias("full"),
                                    F.col("budget"), F.col("tokens").alias("leaf_tokens")))
    placed = stored(rows.join(budgets, LEVELS).withColumn("position", spread("doc_id", "full", F.lit(seed)))
                    .withColumn("leaf", F.concat_ws("\x01", *LEVELS)))
    summed = with_sum_before(placed, "leaf", "position", ["doc_id"], "tokens", "before")
    left = F.col("budget") - F.col("full") * F.col("leaf_tokens")
    more = (F.col("before") < left - 0.5).cast("int")
    return summed.select("doc_id", *LEVELS, "tokens", (F.col("full") + more).cast("int").alias("epochs"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The documents of the mix, each as often as it is used.

    Documents of one leaf that have the same doc_id, or none, cannot be told apart: all are used as
    often as the one used most. Names of columns must not start with an underscore.
    """
    used = stored(mix_sources(docs).groupBy(F.col("doc_id").alias("_id"), F.concat_ws("\x01", *LEVELS).alias("_leaf"))
                  .agg(F.max("epochs").alias("_epochs")))
    # Most documents of a leaf have its usual number of epochs, so only the texts of the others are shuffled.
    usual = stored(used.groupBy("_leaf").agg(F.mode("_epochs", True).alias("_usual")))
    special = stored(used.join(usual, "_leaf").where("_epochs <> _usual").select("_id", F.col("_leaf").alias("_special"), "_epochs"))
    placed = docs.withColumn("_leaf", F.concat_ws("\x01", *_leaf_columns())).join(usual, "_leaf")
    near, far = split_by_members(special.select(F.col("_id").alias("doc_id")), placed, "doc_id")
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_leaf") == F.col("_special"))
    epochs = F.coalesce("_epochs", "_usual")
    return (near.join(special, same, "left").unionByName(far, allowMissingColumns=True).where(epochs > 0)
            .withColumn("_epoch", F.explode(F.sequence(F.lit(1), epochs))).select(*docs.columns))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How often each document of the folder's `documents` table enters the training mix."""
    return mix_sources(read_table(spark, folder, "documents"))

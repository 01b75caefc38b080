"""Exact search for the vectors with the highest inner products, block at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelens.llm.running_sums import spread
from pricelens.llm.storage import stored
from pricelens.sources.tables import read_table

#: Vectors in a block, vectors in a task's shard, and queries that meet a shard together.
BLOCK, SHARD, QUERIES = 256, 16_384, 1024
#: Components are scaled by this and rounded down to integers.
SCALE = 256


def integer_vectors(rows: DataFrame) -> DataFrame:
    """vec_id and its vector as integers; null vectors, and those with a null or non-finite component, go."""
    # A component times zero is zero only if it is a finite number.
    finite = F.forall("embedding", lambda x: F.coalesce(x.cast("double") * 0 == 0, F.lit(False)))
    return rows.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()).where(finite).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE)).alias("vector"))


def _packed(rows: DataFrame, size: int, name: str) -> DataFrame:
    """Deal vectors of one length into groups of about `size` rows: length, group, rows."""
    groups = rows.count() // size + 1
    return rows.select(F.size("vector").alias("dims"), F.floor(spread("vec_id") * groups).cast("int").alias(name), "vec_id", "vector")


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype(np.float64) if len(vectors) else np.zeros((0, 0))


def _search(queries: pd.DataFrame, shard: pd.DataFrame, k: int) -> Iterator[tuple[np.ndarray, ...]]:
    """The k best of a shard for each query: query id, vector ids and scores.

    Blocks are ranges of the shard in order of the component in which it varies most. A block's bound
    for a query sums the larger of its products with the block's maxima and minima. Blocks are scored
    from the highest bound down until that is below the k-th score.
    """
    q, x = _matrix(queries.vector), _matrix(shard.vector)
    if not x.shape[1]:
        x, q = np.zeros((len(x), 1)), np.zeros((len(q), 1))
    order = np.argsort(x[:, x.var(axis=0).argmax()], kind="stable")
    x, ids = x[order], shard.vec_id.to_numpy()[order]
    starts = np.arange(0, len(x), BLOCK)
    high, low = np.maximum.reduceat(x, starts), np.minimum.reduceat(x, starts)
    bounds = np.maximum(q, 0) @ high.T + np.minimum(q, 0) @ low.T
    for query, own, bound in zip(queries.vec_id.to_numpy(), q, bounds):
        best, names = np.zeros(0), np.zeros(0, np.int64)
        for block in np.argsort(-bound, kind="stable"):
            if len(best) == k and bound[block] < best[-1]:
                break
            part = slice(starts[block], starts[block] + BLOCK)
            other = ids[part] != query
            best, names = np.append(best, (x[part] @ own)[other]), np.append(names, ids[part][other])
            top = np.lexsort((names, -best))[:k]
            best, names = best[top], names[top]
        yield query, names, best


def nearest_vectors(rows: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """Each query's k highest inner products among `rows`, other than with its own id.

    Both tables need vec_id and embedding; other columns are ignored. Components become integers,
    floor(256 * x). Returns query_id, rank (from 1), vec_id, score; ties go to the smaller vec_id, and
    a query with fewer than k candidates gets all. Unusable vectors take no part, and vectors are
    compared only with those of the same length. Scores are exact while they stay below 2^53.

    Every group of queries meets every shard in one task of bounded size, which scores blocks only as
    long as their bound can reach the k best (see `_search`). The shards' results are merged per query.
    """
    shards = stored(_packed(integer_vectors(rows), SHARD, "shard").distinct())
    asked = stored(_packed(integer_vectors(queries), QUERIES, "batch").distinct())
    n_shards, n_batches = (int((t.agg(F.max(c)).first()[0] or 0) + 1) for t, c in ((shards, "shard"), (asked, "batch")))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    key = ["dims", "shard", "batch"]

    def found(query_rows: pd.DataFrame, shard_rows: pd.DataFrame) -> pd.DataFrame:
        parts = [pd.DataFrame({"query_id": query, "vec_id": names, "score": scores.astype(np.int64)})
                 for query, names, scores in (_search(query_rows, shard_rows, k) if len(query_rows) and len(shard_rows) else ())]
        return pd.concat(parts) if parts else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype=np.int64)

    best = (asked.withColumn("shard", every(n_shards)).groupBy(*key)
            .cogroup(shards.withColumn("batch", every(n_batches)).groupBy(*key))
            .applyInPandas(found, "query_id long, vec_id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches in `embeddings` for each of its rows whose vec_id is divisible by 50."""
    rows = read_table(spark, folder, "embeddings")
    return nearest_vectors(rows, rows.where("vec_id % 50 = 0"))

"""Document quality from the text and from the record of the site it comes from."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.llm.storage import stored
from pricelens.llm.words import chunks, split_words
from pricelens.sources.tables import read_table

#: Labelled documents that the text model is fitted on, at most; those with the smallest hashes.
TRAINING_ROWS = 20_000
#: Documents with a lower probability of good quality are rejected.
THRESHOLD = 0.5

#: Byte classes: space, line end, small letter, capital, digit, full stop or comma, other ASCII, beyond ASCII.
_CLASS = np.full(256, 6, np.int64)
_CLASS[[9, 32]], _CLASS[[10, 13]], _CLASS[97:123], _CLASS[65:91], _CLASS[48:58] = 0, 1, 2, 3, 4
_CLASS[[44, 46]], _CLASS[128:] = 5, 7
FEATURES = 64 + 4


def text_features(texts: pa.Array) -> np.ndarray:
    """Shares of neighbouring byte classes, and word figures, of a run of texts."""
    words = split_words(texts)
    at = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    size, n = np.diff(at), len(texts)
    found = np.zeros((n, FEATURES))
    if len(words.data) > 1:
        kind = _CLASS[words.data]
        owner = np.repeat(np.arange(n), size)
        pair = kind[:-1] * 8 + kind[1:]
        same = owner[:-1] == owner[1:]
        found[:, :64] = np.bincount(owner[:-1][same] * 64 + pair[same], minlength=n * 64).reshape(n, 64)
        found[:, :64] = np.sqrt(found[:, :64] / np.maximum(size, 1)[:, None])
    count = np.maximum(words.count, 1)
    order = np.lexsort((words.hashes, words.text))
    h, t = words.hashes[order], words.text[order]
    first = np.ones(len(h), bool)
    first[1:] = (h[1:] != h[:-1]) | (t[1:] != t[:-1])
    distinct = np.bincount(t[first], minlength=n)
    found[:, 64] = distinct / count
    found[:, 65] = np.log1p(words.count) / 10
    found[:, 66] = np.bincount(words.text, words.end - words.start, n) / count / 10
    found[:, 67] = distinct / np.sqrt(count) / 10
    return found


def _feature_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [f.astype(np.float32).tobytes() for _, run in chunks(batch.column("text")) for f in text_features(run)]
        yield pa.RecordBatch.from_arrays([batch.column("quality"), pa.array(rows, pa.binary())], names=["quality", "features"])


def fit_text_model(docs: DataFrame, labels: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Logistic regression on text features of at most TRAINING_ROWS labelled documents.

    Returns feature means, scales and weights, the last weight being the constant. Without labels of
    both kinds the model is neutral.
    """
    known = labels.where("quality in (0, 1)").select("doc_id", F.col("quality").cast("int").alias("quality"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(TRAINING_ROWS)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("quality", "text")
    sample = rows.mapInArrow(_feature_rows, "quality int, features binary").collect()
    y = np.array([r.quality for r in sample], float)
    if len(set(y.tolist())) < 2:
        return np.zeros(FEATURES), np.ones(FEATURES), np.zeros(FEATURES + 1)
    x = np.frombuffer(b"".join(bytes(r.features) for r in sample), np.float32).reshape(len(y), -1).astype(float)
    mean, scale = x.mean(axis=0), x.std(axis=0) + 1e-3
    x = np.hstack([(x - mean) / scale, np.ones((len(y), 1))])
    weights, ridge = np.zeros(x.shape[1]), np.eye(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (y - p) - weights)
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    return mean, scale, weights


def score_quality(docs: DataFrame, labels: DataFrame, host: str = "source", path: str = "lang") -> DataFrame:
    """Judge every document by its text and by the quality seen at its host and path.

    `docs` needs doc_id, text and the two site columns; null is a site of its own. `labels` has doc_id
    and quality (1 good, 0 bad; other values are ignored). Returns one row per input row: doc_id,
    text_score, site_score, quality (probability of good quality), keep. A text without words has
    nothing to judge: its quality is 0.

    A host's expected share of good documents is its own mean shrunk towards the global mean, and a
    path's is shrunk towards its host's. The shrinkage is estimated from how much hosts differ
    beyond chance (empirical Bayes), so a site with few documents says little. The judged document is
    no part of its site's record; a site without other documents has the global share. The text's log
    odds then move by how far the path's log odds are from the global ones.
    """
    mean, scale, weights = fit_text_model(docs, labels)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            odds, blank = [np.zeros(0)], [np.zeros(0, bool)]
            for _, run in chunks(batch.column("text")):
                found = text_features(run)
                odds.append((found - mean) / scale @ weights[:-1] + weights[-1])
                blank.append(found[:, 64] == 0)
            odds = np.clip(np.concatenate(odds), -12, 12)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("host"), batch.column("path"), pa.array(odds),
                 pa.array(np.concatenate(blank))], names=["doc_id", "host", "path", "odds", "blank"])

    site = lambda c: F.coalesce(F.col(c).cast("string"), F.lit("")).alias
    rows = stored(docs.select("doc_id", "text", site(host)("host"), site(path)("path"))
                  .mapInArrow(scored, "doc_id long, host string, path string, odds double, blank boolean"))
    rows = rows.withColumn("text_score", 1 / (1 + F.exp(-F.col("odds"))))
    sums = [F.count("*").alias("n"), F.sum("text_score").alias("good")]
    paths = stored(rows.where("not blank").groupBy("host", "path").agg(*sums))
    hosts = stored(paths.groupBy("host").agg(F.sum("n").alias("host_n"), F.sum("good").alias("host_good")))
    total = hosts.agg(F.sum("host_n").alias("n"), F.sum("host_good").alias("good"), F.count("*").alias("hosts")).first()
    prior = min(max((total.good or 0.5) / (total.n or 1), 0.001), 0.999)
    apart = hosts.agg(F.sum(F.col("host_n") * F.pow(F.col("host_good") / F.col("host_n") - prior, F.lit(2)))).first()[0] or 0.0
    # Between-host variance by the method of moments, and from it the weight of the prior in documents.
    chance = prior * (1 - prior)
    between = max((apart - max(total.hosts - 1, 0) * chance) / max(total.n or 1, 1), chance / 10_000)
    strength = max(chance / between - 1, 1.0)
    sites = stored(paths.join(hosts, "host"))
    # A document's own score is left out of its site's record, or it would count twice.
    own, one = F.when(F.col("blank"), 0.0).otherwise(F.col("text_score")), F.when(F.col("blank"), 0).otherwise(1)
    host_mean = (F.col("host_good") - own + strength * prior) / (F.col("host_n") - one + strength)
    site_score = (F.col("good") - own + strength * host_mean) / (F.col("n") - one + strength)
    rows = rows.join(sites, ["host", "path"], "left").fillna(0, ["n", "good", "host_n", "host_good"])
    rows = rows.withColumn("site_score", F.least(F.greatest(site_score, F.lit(0.001)), F.lit(0.999)))
    logit = lambda p: F.log(p / (1 - p))
    judged = 1 / (1 + F.exp(-(F.col("odds") + logit(F.col("site_score")) - float(np.log(prior / (1 - prior))))))
    quality = F.when(F.col("blank"), 0.0).otherwise(judged)
    return (rows.withColumn("quality", quality)
            .select("doc_id", "text_score", "site_score", "quality", (F.col("quality") >= THRESHOLD).alias("keep")))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document of the folder, learned from its `labels` table."""
    return score_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))

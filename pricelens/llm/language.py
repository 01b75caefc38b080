"""Language of whole texts: the family first, then the languages within it."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelens.llm.running_sums import spread
from pricelens.llm.storage import stored
from pricelens.llm.words import chunks
from pricelens.sources.tables import read_table

#: Closely related languages; any other language is a family of its own.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("bg", "cs", "hr", "pl", "ru", "sk", "sl", "sr", "uk"),
}
#: Texts of each language that the classifiers learn from, at most; those with the smallest hashes.
TEXTS_PER_LANGUAGE = 500
BUCKETS = 4096

_LETTER = np.zeros(256, np.uint32)
_LETTER[97:123] = np.arange(97, 123)
_LETTER[65:91] = np.arange(97, 123)
_LETTER[128:] = np.arange(128, 256)


def _trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed runs of three bytes, letters folded and all else one blank, and the text each is in."""
    at = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    if raw is None or at[-1] - at[0] < 3:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    letters = _LETTER[np.frombuffer(raw, np.uint8)[at[0] : at[-1]]]
    owner = np.repeat(np.arange(len(texts)), np.diff(at))
    grams = (letters[:-2] * np.uint32(961) + letters[1:-1] * np.uint32(31) + letters[2:]) * np.uint32(2654435761)
    kept = (owner[:-2] == owner[2:]) & (letters[1:-1] > 0)
    return (grams >> np.uint32(20)).astype(np.int64)[kept], owner[:-2][kept]


def _profile_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for _, run in chunks(batch.column("text")):
            grams, owner = _trigrams(run)
            for k in range(len(run)):
                own = grams[np.searchsorted(owner, k) : np.searchsorted(owner, k, "right")]
                rows.append((np.bincount(own, minlength=BUCKETS) / max(len(own), 1)).astype(np.float32).tobytes())
        yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array(rows, pa.binary())], names=["lang", "profile"])


def _svm(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """A linear support vector machine (squared hinge loss, y of -1 and 1) by accelerated gradient steps."""
    w, ahead, t = np.zeros(x.shape[1]), np.zeros(x.shape[1]), 1.0
    share = np.where(y > 0, 0.5 / max((y > 0).sum(), 1), 0.5 / max((y < 0).sum(), 1))
    ridge = 1e-6
    rate = 1 / (2 * np.linalg.norm(x * np.sqrt(share)[:, None], 2) ** 2 + ridge)
    for _ in range(400):
        lack = np.maximum(0, 1 - y * (x @ ahead))
        after = ahead + rate * (2 * x.T @ (share * y * lack) - ridge * ahead)
        following = (1 + np.sqrt(1 + 4 * t * t)) / 2
        ahead, w, t = after + (t - 1) / following * (after - w), after, following
    return w


@dataclass
class LanguageModel:
    """One-versus-one machines between families and between the languages of each family."""

    families: dict[str, list[str]]
    machines: dict[tuple[str, str], np.ndarray]

    def _vote(self, names: list[str], margins: dict[tuple[str, str], np.ndarray], n: int) -> tuple[np.ndarray, np.ndarray]:
        """Index of the winner among names, and how sure it is, from 0 to 1."""
        if len(names) == 1:
            return np.zeros(n, int), np.ones(n)
        sure = np.ones((n, len(names)))
        for a, b in combinations(range(len(names)), 2):
            p = 1 / (1 + np.exp(-4 * np.clip(margins[names[a], names[b]], -9, 9)))
            sure[:, a] *= p
            sure[:, b] *= 1 - p
        best = sure.argmax(axis=1)
        return best, sure[np.arange(n), best] / sure.sum(axis=1)

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """Languages and scores of a run of texts."""
        grams, owner = _trigrams(texts)
        n = len(texts)
        count = np.maximum(np.bincount(owner, minlength=n), 1)
        margins = {pair: np.bincount(owner, w[:-1][grams], n) / count + w[-1] for pair, w in self.machines.items()}
        names = sorted(self.families)
        family, sure = self._vote(names, margins, n)
        languages, scores = np.empty(n, object), sure
        for k, name in enumerate(names):
            rows = family == k
            best, within = self._vote(self.families[name], margins, n)
            languages[rows] = np.array(self.families[name], object)[best[rows]]
            scores[rows] = (sure * within)[rows]
        return languages.tolist(), scores


def fit_language_model(texts: DataFrame) -> LanguageModel | None:
    """Learn from rows of doc_id, text and lang; only doc_id's hash orders them. None without a language."""
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    known = texts.where("lang is not null and text is not null")
    share = 2.0 * TEXTS_PER_LANGUAGE / F.col("n")  # thins large languages before any task orders one
    some = known.select("doc_id", "lang").join(stored(known.groupBy("lang").agg(F.count("*").alias("n"))), "lang")
    chosen = (some.where(spread("doc_id") < share).select("doc_id", "lang", F.row_number().over(order).alias("at"))
              .where(F.col("at") <= TEXTS_PER_LANGUAGE).select("doc_id").distinct())
    rows = known.select("doc_id", "lang", "text").join(F.broadcast(chosen), "doc_id").select("lang", "text")
    sample = rows.mapInArrow(_profile_rows, "lang string, profile binary").orderBy("lang", "profile").collect()
    if not sample:
        return None
    lang = np.array([r.lang for r in sample], object)
    x = np.frombuffer(b"".join(bytes(r.profile) for r in sample), np.float32).reshape(len(lang), -1) * 1.0
    scale = 1 / np.sqrt(x.mean(axis=0) + 1e-5)
    x = np.hstack([x * scale, np.ones((len(x), 1))])
    of = {name: family for family, names in FAMILIES.items() for name in names}
    families: dict[str, list[str]] = {}
    for name in sorted(set(lang)):
        families.setdefault(of.get(name, f"only {name}"), []).append(name)
    family = np.array([of.get(name, f"only {name}") for name in lang], object)
    machines = {}
    for labels, names in ((family, sorted(families)), *((lang, members) for members in families.values())):
        for a, b in combinations(names, 2):
            rows = (labels == a) | (labels == b)
            w = _svm(x[rows], np.where(labels[rows] == a, 1.0, -1.0))
            machines[a, b] = np.append(w[:-1] * scale, w[-1])
    return LanguageModel(families, machines)


def predict_languages(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Predict each text's language: doc_id, lang_pred, score (0 to 1).

    A null text, or one without letters, is `und` with score 0; so is every text if nothing could be
    learned from `training` (doc_id, text, lang). Other columns of `docs` are ignored.
    """
    model = fit_language_model(training)

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = [], [np.zeros(0)]
            for _, run in chunks(batch.column("text")):
                some, sure = model.predict(run) if model else (["und"] * len(run), np.zeros(len(run)))
                names += some
                scores.append(sure)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("letters"), pa.array(names, pa.string()),
                                              pa.array(np.concatenate(scores))], names=["doc_id", "letters", "lang_pred", "score"])

    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    rows = docs.select("doc_id", "text", letters.alias("letters")).mapInArrow(
        predicted, "doc_id long, letters boolean, lang_pred string, score double")
    return rows.select("doc_id", F.when(F.col("letters"), F.col("lang_pred")).otherwise("und").alias("lang_pred"),
                       F.when(F.col("letters"), F.col("score")).otherwise(0.0).alias("score"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Languages of the folder's `documents`, learned from three quarters of them.

    Documents whose crc32(doc_id as text) leaves 2 when divided by 4 are held out of training.
    """
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    predicted = predict_languages(docs, docs.where(~held_out))
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")

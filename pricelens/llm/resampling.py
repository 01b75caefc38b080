"""Importance resampling: draw the documents whose word n-grams look most like those of a target collection."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.llm.checksums import joined_checksum
from pricelens.llm.running_sums import with_position
from pricelens.llm.storage import stored
from pricelens.llm.words import chunks
from pricelens.llm.xxhash_spans import equal_spans, hash_spans
from pricelens.sources.tables import read_table

#: Longest run of words that counts as a feature, and the number of buckets that features fall into.
LONGEST, BUCKETS = 3, 10_000
#: Per hundred documents that are long enough: how many are drawn. Shorter ones never are.
DRAWN, LEAST_WORDS = 5, 20
#: Texts are worked on in runs of about this many bytes, so that the table of a run stays in the processor's cache.
RUN_BYTES = 200_000

_BYTES = np.arange(256)
#: Letters, digits and all bytes of non-ASCII characters make words; A-Z count as a-z.
_FOLDED = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
_IN_WORD = ((_FOLDED >= 48) & (_FOLDED <= 57)) | ((_FOLDED >= 97) & (_FOLDED <= 122)) | (_BYTES >= 128)


@dataclass
class Grams:
    """The n-grams of some texts: per occurrence its text and slot, per slot a bucket and a count."""

    text: np.ndarray
    slot: np.ndarray
    bucket: np.ndarray
    count: np.ndarray
    words: np.ndarray


def _slices(run: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Bytes and text borders of a run of texts, a very long text in several slices.

    A later slice repeats the last words of the one before it; their number comes third.
    """
    at = np.frombuffer(run.buffers()[1], np.int64)[run.offset : run.offset + len(run) + 1]
    data = np.frombuffer(run.buffers()[2] or b"", np.uint8)[at[0] : at[-1]]
    if len(run) > 1 or len(data) <= 2 * RUN_BYTES:
        yield data, at - at[0], 0
        return
    first, last, repeated = 0, 0, 0
    while last < len(data):
        last += RUN_BYTES
        while last < len(data) and _IN_WORD[data[last]]:
            last += 1
        piece = data[first:last]
        yield piece, np.array([0, len(piece)]), repeated
        inside = _IN_WORD[piece]
        starts = np.flatnonzero(inside & ~np.concatenate(([False], inside[:-1])))
        repeated = min(LONGEST - 1, len(starts))
        first = first + int(starts[-repeated]) if repeated else last


def _grams(data: np.ndarray, at: np.ndarray, repeated: int) -> Grams:
    """Intern all n-grams that end after the first `repeated` words in an open-addressed table.

    The table's keys are xxhash64 values of an n-gram's bytes. Two n-grams share a slot only if their
    bytes are equal; others go on to the next free slot.
    """
    inside = _IN_WORD[data]
    border = np.zeros(len(data) + 1, bool)
    border[at] = True
    start = np.flatnonzero(inside & (~np.concatenate(([False], inside[:-1])) | border[:-1]))
    end = np.flatnonzero(inside & (~np.concatenate((inside[1:], [False])) | border[1:])) + 1
    text = np.searchsorted(at, start, "right") - 1
    words = np.bincount(text[repeated:], minlength=len(at) - 1)
    # All words in lower case with one space between them: every n-gram is a span of this.
    first = np.concatenate(([0], np.cumsum(end - start + 1)))
    joined = np.full(first[-1] + 8, 32, np.uint8)
    in_joined = np.ones(first[-1] + 8, bool)
    in_joined[first[1:] - 1] = False
    in_joined[first[-1] :] = False
    joined[in_joined] = _FOLDED[data[inside]]
    begins, lengths, owners, positions = [], [], [], []
    for size in range(1, LONGEST + 1):
        k = np.arange(max(repeated - size + 1, 0), len(start) - size + 1)
        k = k[text[k] == text[k + size - 1]] if len(k) else k
        begins.append(first[k])
        lengths.append(first[k + size] - 1 - first[k])
        owners.append(text[k])
        positions.append(k)
    begin, length = np.concatenate(begins), np.concatenate(lengths)

    keys = hash_spans(joined, begin, length)
    mask = (1 << int(2 * len(begin)).bit_length()) - 1
    holder = np.full(mask + 1, -1, np.int32)
    slot = (keys & np.uint64(mask)).astype(np.int64)
    open_rows = np.arange(len(begin), dtype=np.int32)
    while len(open_rows):
        tried = slot[open_rows]
        free = holder[tried] < 0
        holder[tried[free]] = open_rows[free]
        held = holder[tried]
        same = keys[held] == keys[open_rows]
        same[same] = equal_spans(joined, begin[held[same]], length[held[same]], begin[open_rows[same]], length[open_rows[same]])
        open_rows = open_rows[~same]
        slot[open_rows] = (slot[open_rows] + 1) & mask
    used = np.flatnonzero(holder >= 0)
    of_word = np.concatenate((np.arange(repeated), slot[: len(start) - repeated]))  # where each word's checksum stands
    words_used, view = used[holder[used] < len(start) - repeated], memoryview(joined.tobytes())
    sums = np.zeros(mask + 1, np.uint32)
    a, n = begin[holder[words_used]], length[holder[words_used]]
    sums[words_used] = [crc32(view[i:j]) for i, j in zip(a.tolist(), (a + n).tolist())]
    word = sums[of_word]
    word[:repeated] = [crc32(view[i : j - 1]) for i, j in zip(first[:repeated].tolist(), first[1 : repeated + 1].tolist())]
    spaced = joined_checksum(np.full(len(start), crc32(b" "), np.uint32), word, end - start)
    at_word, size = np.concatenate(positions), np.repeat(np.arange(1, LONGEST + 1), [len(k) for k in positions])
    at_word, size = at_word[holder[used]], size[holder[used]]
    total = word[at_word]
    for more in range(1, LONGEST):
        longer = np.flatnonzero(size > more)
        last = at_word[longer] + more
        total[longer] = joined_checksum(total[longer], spaced[last], end[last] - start[last] + 1)
    bucket = np.zeros(mask + 1, np.int64)
    bucket[used] = total % BUCKETS
    return Grams(np.concatenate(owners), slot, bucket, np.bincount(slot, minlength=mask + 1), words)


def _bucket_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per bucket that a task's texts use, with its number of features."""
    total = np.zeros(BUCKETS)
    for batch in batches:
        for _, run in chunks(batch.column("text"), RUN_BYTES):
            for piece in _slices(run):
                grams = _grams(*piece)
                total += np.bincount(grams.bucket, grams.count, BUCKETS)
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used].astype(np.int64))], names=["bucket", "n"])


def _weights(batches: Iterator[pa.RecordBatch], gains: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, run in chunks(batch.column("text"), RUN_BYTES):
            found = np.zeros((3, len(run)), np.int64)
            for piece in _slices(run):
                grams = _grams(*piece)
                found[0] += grams.words
                found[1] += np.bincount(grams.text, minlength=len(run))
                found[2] += np.bincount(grams.text, gains[grams.bucket][grams.slot], len(run)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(at, len(run)), *map(pa.array, found)],
                                             names=["doc_id", "n_words", "n_features", "weight"])


def _counted(texts: DataFrame) -> np.ndarray:
    rows = texts.select("text").mapInArrow(_bucket_counts, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect()
    counts = np.zeros(BUCKETS)
    for bucket, n in rows:
        counts[bucket] = n
    return counts


def resample(docs: DataFrame, target: DataFrame, seed: int = 42) -> DataFrame:
    """Draw the documents that a target collection would most likely hold.

    `docs` needs doc_id and text, `target` text; other columns are ignored. Features are all runs of one
    to three words, repeats counted. A bucket's gain compares how often the target and the documents use
    its features; a document's weight is the sum over its features. Noise that depends on the seed and
    the doc_id turns the highest scores into a draw without replacement.

    Returns one row per input row: doc_id, n_words, n_features, weight, score, and rank, from 1 for the
    highest score, for the five in a hundred that are drawn among documents of 20 words or more. Texts
    that are null or without words weigh 0. A null doc_id is seeded as an empty one; repeated rows are
    ranked one by one. An empty target or table of documents is no error.
    """
    have, want = _counted(docs), _counted(target)
    # Only these BUCKETS numbers pass through the driver, whatever the size of the tables.
    gains = np.floor(1000 * np.log((want + 1) * (have.sum() + BUCKETS) / ((have + 1) * (want.sum() + BUCKETS))))
    weighed = docs.select("doc_id", "text").withColumn("doc_id", F.col("doc_id").cast("long")).mapInArrow(
        lambda it: _weights(it, gains), "doc_id long, n_words long, n_features long, weight long")
    named = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    h = F.conv(F.substring(F.sha2(named, 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(F.lit(-1000.0) * F.log(-F.log((h + 0.5) / F.lit(4294967296.0))))
    scored = stored(weighed.withColumn("score", F.col("weight") + noise).withColumn("_short", F.col("n_words") < LEAST_WORDS))
    placed = with_position(scored, ["_short", F.desc("score"), "doc_id"], "_place")
    drawn = placed.where("not _short").count() * DRAWN // 100
    return placed.select("doc_id", "n_words", "n_features", "weight", "score",
                         F.when(F.col("_place") < drawn, F.col("_place") + 1).alias("rank"))


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The folder's `documents`, drawn to resemble its `benchmark` texts."""
    found = resample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_features", "weight", "score", "rank", "n_words")

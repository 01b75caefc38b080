"""Removing lines that repeat, or nearly repeat, an earlier line of any document."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelens.llm.membership import probable_members, split_by_members
from pricelens.llm.near_duplicates import SIMILARITY, WIDTH, close_by_sketch, similar_rows
from pricelens.llm.storage import stored
from pricelens.llm.words import chunks, mixed, rolled, short_runs, split_words
from pricelens.sources.tables import read_table

#: Slots of the table of shingle frequencies, which orders shingles from rare to common.
SLOTS = 1 << 16


def _sort_key(line: np.ndarray, h: np.ndarray) -> np.ndarray:
    """A number that orders shingles by line, then by as many leading bits of the hash as fit."""
    bits = int(line.max()).bit_length() + 1 if len(line) else 1
    return line.astype(np.uint64) << np.uint64(64 - bits) | h >> np.uint64(bits)


def _line_shingles(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, ...]]:
    """Per run of texts: row and number of each line with a shingle, its first one, their number, and all of them.

    Shingles are distinct within a line and sorted by hash. A line of one to four words is one shingle.
    """
    for first, run in chunks(batch.column("text")):
        lines = pc.split_pattern(run, "\n")
        per_text = pc.list_value_length(lines).to_numpy(zero_copy_only=False).astype(np.int64)
        words = split_words(lines.flatten().cast(pa.large_string()))
        h = rolled(words, WIDTH)
        line = words.text[: len(h)]
        whole = line == words.text[WIDTH - 1 :]
        short, alone = short_runs(words, WIDTH)
        h, line = np.concatenate((h[whole], alone)), np.concatenate((line[whole], short))
        order = np.argsort(_sort_key(line, h))
        h, line = h[order], line[order]
        fresh = np.ones(len(h), bool)
        fresh[1:] = (h[1:] != h[:-1]) | (line[1:] != line[:-1])
        h, line = h[fresh], line[fresh]
        sizes = np.bincount(line, minlength=int(per_text.sum()))
        taken = sizes > 0
        sizes, number = sizes[taken], np.flatnonzero(taken)
        if not len(number):
            continue
        text = np.repeat(np.arange(len(per_text)), per_text)[number]
        starts = np.cumsum(per_text) - per_text
        yield first + text, number - starts[text], np.cumsum(sizes) - sizes, sizes, h


def _set_ids(first: np.ndarray, sizes: np.ndarray, h: np.ndarray) -> np.ndarray:
    return (mixed(np.add.reduceat(mixed(h), first) ^ sizes.astype(np.uint64)) >> np.uint64(1)).astype(np.int64)


def _frequency_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(SLOTS, np.int64)
    for batch in batches:
        for _, run in chunks(batch.column("text")):
            slots = rolled(split_words(run), WIDTH) & np.uint64(SLOTS - 1)
            counts += np.bincount(slots.astype(np.int64), minlength=SLOTS)
    slots = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(counts[slots])], names=["slot", "n"])


def _line_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, number, first, sizes, h in _line_shingles(batch):
            bit = np.uint64(1) << (h & np.uint64(63))
            low = (h >> np.uint64(6)) & np.uint64(1)
            halves = [np.bitwise_xor.reduceat(bit * (low == k), first).view(np.int64) for k in (0, 1)]
            sketch = pa.FixedSizeListArray.from_arrays(pa.array(np.stack(halves, axis=1).ravel()), 2).cast(pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(row)), pa.array(number), pa.array(_set_ids(first, sizes, h)), pa.array(sizes), sketch],
                names=["doc_id", "line_no", "set_id", "n_shingles", "sketch"])


def _prefix_rows(batches: Iterator[pa.RecordBatch], rarity: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The rarest shingles of each distinct line: as many as it takes to share one with any similar line.

    Lines with so few shingles that one more or less is too great a difference match equal ones only and give none.
    """
    for batch in batches:
        for _, _, first, sizes, h in _line_shingles(batch):
            line = np.repeat(np.arange(len(sizes)), sizes)
            order = np.argsort(_sort_key(line, rarity[(h & np.uint64(SLOTS - 1)).astype(np.int64)] | h >> np.uint64(6)))
            place = np.arange(len(h)) - first[line]
            prefix = sizes - -(-SIMILARITY * sizes // 100) + 1
            prefix[100 * sizes < SIMILARITY * (sizes + 1)] = 0
            kept = place < prefix[line]
            names = _set_ids(first, sizes, h)[line[kept]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(h[order][kept].view(np.int64)), pa.array(names), pa.array(place[kept].astype(np.int32))],
                names=["shingle", "set_id", "place"])


def _item_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, _, first, sizes, h in _line_shingles(batch):
            items = [h[a : a + n].tobytes() for a, n in zip(first.tolist(), sizes.tolist())]
            yield pa.RecordBatch.from_arrays([pa.array(_set_ids(first, sizes, h)), pa.array(items, pa.binary())], names=["set_id", "items"])


def _may_match() -> Column:
    """Length, positional and sketch filters for lines x and y that share a shingle of their prefixes.

    At the first shingle they share, no earlier one is common, so what follows bounds the overlap.
    """
    common = F.least(F.col("x.n_shingles") - F.col("x.place"), F.col("y.n_shingles") - F.col("y.place"))
    return ((common * (100 + SIMILARITY) >= (F.col("x.n_shingles") + F.col("y.n_shingles")) * SIMILARITY) & close_by_sketch(2))


def _matched(pairs: DataFrame, sets: DataFrame, docs: DataFrame) -> DataFrame:
    """Names (set_id) of lines a whose candidate b is similar, by their whole sets of shingles."""
    pairs = stored(pairs.distinct())
    members = stored(pairs.select(F.col("a").alias("set_id")).union(pairs.select("b")).distinct())
    holders = stored(sets.join(members, "set_id").select("first.doc_id").distinct())
    items = probable_members(holders, docs, "doc_id").select("text").mapInArrow(_item_rows, "set_id long, items binary")
    items = stored(probable_members(members, items, "set_id").groupBy("set_id").agg(F.first("items").alias("items")))
    both = (pairs.join(items.select(F.col("set_id").alias("a"), F.col("items").alias("items_a")), "a")
            .join(items.select(F.col("set_id").alias("b"), F.col("items").alias("items_b")), "b"))
    return stored(both.mapInArrow(similar_rows, "a long, b long").select(F.col("a").alias("set_id")).distinct())


def repeated_lines(docs: DataFrame) -> DataFrame:
    """Lines (doc_id, line_no from 0) that have an earlier match: a Jaccard similarity of 0.8 or more.

    Lines are compared as sets of 5-word shingles, without regard to the case of A-Z. Earlier means a smaller
    doc_id, or the same and a smaller line number; an earlier match counts even if it is removed itself.
    A line of one to four words is one shingle, so it matches lines of the same words only; a blank line never matches.

    Method: equal sets become one. Shingles are ordered from rare to common by a table of frequencies
    over all lines, and each line gives the prefix that it must share with a similar one. Every line
    is first compared with the earliest line that has the same prefix shingle, which settles large groups
    at one comparison a row; the lines left are compared with all earlier ones that pass the filters.
    """
    docs = docs.select("doc_id", "text")
    counts = docs.mapInArrow(_frequency_rows, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).collect()
    rarity = np.zeros(SLOTS, np.uint64)  # number of binary digits of the frequency, in the highest six bits
    for slot, n in counts:
        rarity[slot] = int(n).bit_length() << 58
    lines = stored(docs.mapInArrow(_line_rows, "doc_id long, line_no long, set_id long, n_shingles long, sketch array<long>"))
    sets = stored(lines.groupBy("set_id").agg(F.min(F.struct("doc_id", "line_no")).alias("first"), F.first("n_shingles").alias("n_shingles"),
                                              F.first("sketch").alias("sketch")))
    by_shingle = Window.partitionBy("shingle").orderBy("set_id")
    prefixes = docs.mapInArrow(lambda it: _prefix_rows(it, rarity), "shingle long, set_id long, place int")
    shared = (prefixes.select("*", F.lag("set_id").over(by_shingle).alias("before"), F.lead("set_id").over(by_shingle).alias("after"))
              .where("coalesce(before <> set_id, false) or coalesce(after <> set_id, false)").select("shingle", "set_id", "place").distinct())
    rows = stored(stored(shared).join(sets, "set_id"))

    earliest = F.first(F.struct("set_id", "n_shingles", "place", "sketch")).over(Window.partitionBy("shingle").orderBy("first"))
    led = rows.select(F.struct("set_id", "n_shingles", "place", "sketch").alias("x"), earliest.alias("y"))
    pairs = led.where((F.col("x.set_id") != F.col("y.set_id")) & _may_match()).select(F.col("x.set_id").alias("a"), F.col("y.set_id").alias("b"))
    matched = _matched(pairs, sets, docs)
    left = stored(rows.join(matched, "set_id", "left_anti"))
    pairs = left.alias("x").join(rows.alias("y"), (F.col("x.shingle") == F.col("y.shingle")) & (F.col("y.first") < F.col("x.first")) & _may_match())
    matched = stored(matched.union(_matched(pairs.select(F.col("x.set_id").alias("a"), F.col("y.set_id").alias("b")), sets, docs)))

    verdicts = stored(sets.select("set_id", "first").join(matched.withColumn("gone", F.lit(True)), "set_id", "left"))
    return (lines.select("doc_id", "line_no", "set_id").join(verdicts, "set_id")
            .where(F.col("gone").isNotNull() | (F.struct("doc_id", "line_no") != F.col("first"))).select("doc_id", "line_no"))


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """The documents, with their columns, without lines that repeat earlier ones, and `removed_lines`.

    `docs` needs doc_id (unique) and text. removed_lines lists the numbers of the removed lines, from
    0; it is empty where nothing went. A null text stays null.
    """
    removed = removed_lines(docs)
    touched, whole = split_by_members(removed, docs.drop("removed_lines"), "doc_id")
    joined = touched.join(removed, "doc_id", "left").unionByName(whole, allowMissingColumns=True)
    kept = F.expr("array_join(filter(split(text, '\\n', -1), (line, k) -> not array_contains(removed_lines, cast(k as bigint))), '\\n')")
    text = F.when(F.col("removed_lines").isNull(), F.col("text")).otherwise(kept)
    nothing = F.array().cast("array<bigint>")
    return joined.withColumn("text", text).withColumn("removed_lines", F.coalesce("removed_lines", nothing)).select(
        *[c for c in docs.columns if c != "removed_lines"], "removed_lines")


def removed_lines(docs: DataFrame) -> DataFrame:
    """Per document with repeated lines: doc_id and their numbers from 0, removed_lines."""
    return stored(repeated_lines(docs).groupBy("doc_id").agg(F.sort_array(F.collect_set("line_no")).alias("removed_lines")))


def document_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """For each of the folder's `documents`, the numbers of the lines to remove; empty where all stay."""
    docs = read_table(spark, folder, "documents").select("doc_id")
    return docs.join(removed_lines(read_table(spark, folder, "documents")), "doc_id", "left").select(
        "doc_id", F.coalesce("removed_lines", F.array().cast("array<bigint>")).alias("removed_lines"))

"""Near-duplicate documents: an exact Jaccard join over word shingles by partition signatures."""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelens.llm.components import connected_components
from pricelens.llm.membership import probable_members
from pricelens.llm.partenum import (
    PARITY_BITS, overlap, parity_sketch, signatures, skipped_signatures,
)
from pricelens.llm.storage import stored
from pricelens.llm.words import chunks, mixed, shingle_sets, split_words
from pricelens.sources.tables import read_table

#: Words in a shingle and the least similarity, in hundredths.
WIDTH, SIMILARITY = 5, 80
#: A signature held by more sets than this is common; only sets with many of those are paired by them.
COMMON = 24


def _set_id(items: np.ndarray) -> int:
    """A 63-bit name for a set of shingles; equal sets have equal names."""
    total = np.sum(mixed(items), dtype=np.uint64) ^ np.uint64(len(items))
    return int(mixed(np.array([total]))[0] >> np.uint64(1))


def _runs(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """The batch in runs of rows that hold little text, each with the shingle sets of its texts."""
    for first, run in chunks(batch.column("text")):
        yield batch.slice(first, len(run)), shingle_sets(split_words(run), WIDTH)


def _summaries(batches: Iterator[pa.RecordBatch], similarity: Fraction) -> Iterator[pa.RecordBatch]:
    """Per document: its set's name and size, a parity sketch, and how many common signatures it may skip."""
    for batch in batches:
        for rows, sets in _runs(batch):
            ids = [_set_id(items) if len(items) else None for items in sets]
            sketches = [parity_sketch(items) if len(items) else None for items in sets]
            spare = [skipped_signatures(len(items), signatures(items, similarity)[1], similarity) if len(items) else 0 for items in sets]
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(ids, pa.int64()), pa.array([len(items) for items in sets], pa.int64()),
                 pa.array(sketches, pa.list_(pa.int64())), pa.array(spare, pa.int64())],
                names=["doc_id", "set_id", "n_shingles", "sketch", "spare"])


def _signature_rows(batches: Iterator[pa.RecordBatch], similarity: Fraction) -> Iterator[pa.RecordBatch]:
    """Signatures of each distinct set that the task meets, one batch per run of texts."""
    seen: set[int] = set()
    for batch in batches:
        for _, sets in _runs(batch):
            fresh = {name: items for items in sets if len(items) and (name := _set_id(items)) not in seen}
            seen.update(fresh)
            keys = [signatures(items, similarity)[0].view(np.int64) for items in fresh.values()]
            if keys:
                names = np.repeat(np.fromiter(fresh, np.int64, len(fresh)), [len(k) for k in keys])
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys)), pa.array(names)], names=["signature", "set_id"])


def _set_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, sets in _runs(batch):
            sets = [items for items in sets if len(items)]
            yield pa.RecordBatch.from_arrays([pa.array([_set_id(items) for items in sets], pa.int64()),
                                              pa.array([items.tobytes() for items in sets], pa.binary())], names=["set_id", "items"])


def _item_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per run of texts: each shingle once, with the number of texts that have it and the set of one of them."""
    for batch in batches:
        names = batch.column("set_id")
        for first, run in chunks(batch.column("text")):
            sets = shingle_sets(split_words(run), WIDTH)
            rows = np.repeat(np.arange(first, first + len(sets)), [len(items) for items in sets])
            items, at, n = np.unique(np.concatenate(sets), return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(items.view(np.int64)), pa.array(n), names.take(pa.array(rows[at]))],
                                             names=["item", "n", "set_id"])


def close_by_sketch(longs: int = PARITY_BITS // 64) -> Column:
    """Whether sizes and sketches of x and y leave room for the similarity; true for every pair that has it.

    Sets of sizes m and n that differ in d elements have (m + n - d) / 2 in common.
    """
    apart = sum((F.bit_count(F.col("x.sketch")[k].bitwiseXOR(F.col("y.sketch")[k])) for k in range(longs)), F.lit(0))
    size = F.col("x.n_shingles") + F.col("y.n_shingles")
    return size * (100 - SIMILARITY) >= apart * (100 + SIMILARITY)


def similar_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        a, b = batch.column("items_a"), batch.column("items_b")
        keep = []
        for x, y in zip(a, b):
            x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
            both = overlap(x, y)
            keep.append(100 * both >= SIMILARITY * (len(x) + len(y) - both))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _verified(pairs: DataFrame, sets: DataFrame, docs: DataFrame) -> DataFrame:
    """Of the candidate pairs (a, b) of set names, those that reach the similarity exactly."""
    sized = sets.select("set_id", "n_shingles", "sketch")
    close = stored(pairs.join(sized.alias("x"), F.col("a") == F.col("x.set_id"))
                   .join(sized.alias("y"), F.col("b") == F.col("y.set_id"))
                   .where(close_by_sketch()).select("a", "b"))
    members = stored(close.select(F.col("a").alias("set_id")).union(close.select("b")).distinct())
    holders = stored(sets.join(members, "set_id").select("doc_id"))
    items = probable_members(holders, docs, "doc_id").select("text").mapInArrow(_set_rows, "set_id long, items binary")
    items = stored(items.groupBy("set_id").agg(F.first("items").alias("items")))
    both = (close.join(items.select(F.col("set_id").alias("a"), F.col("items").alias("items_a")), "a")
            .join(items.select(F.col("set_id").alias("b"), F.col("items").alias("items_b")), "b"))
    return stored(both.mapInArrow(similar_rows, "a long, b long"))


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Group documents whose sets of 5-word shingles have a Jaccard similarity of 0.8 or more.

    `docs` needs doc_id and text; other columns are ignored. Words are runs of bytes other than the
    space and 0x09 to 0x0D, with A-Z in lower case. A text of one to four words is one shingle; a
    null, empty or blank text has none and is linked with nothing. Returns one row per input row:
    doc_id, n_shingles, component_id (the smallest doc_id reachable over links).

    Method: equal sets become one. Each set gives signatures over size bands and ranges of the
    hashed shingles (see `partenum.signatures`), so that similar sets are sure to share one that is
    not common, or else both have many common ones. Sets that share a signature are candidates.
    First each is compared only with its neighbours in a signature's order, which joins most of
    every large group at the cost of one comparison a row. After that, only pairs from different
    groups remain, and all of them are compared. Sizes and parity sketches rule out most
    candidates; whole shingle sets decide the rest.
    """
    similarity = Fraction(SIMILARITY, 100)
    docs = docs.select("doc_id", "text")
    every = stored(docs.mapInArrow(lambda it: _summaries(it, similarity),
                                   "doc_id long, set_id long, n_shingles long, sketch array<long>, spare long"))
    sets = stored(every.where("set_id is not null").groupBy("set_id")
                  .agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"),
                       F.first("sketch").alias("sketch"), F.first("spare").alias("spare")))
    by_signature = Window.partitionBy("signature").orderBy("set_id")
    shared = stored(
        docs.mapInArrow(lambda it: _signature_rows(it, similarity), "signature long, set_id long")
        .select("signature", "set_id", F.lag("set_id").over(by_signature).alias("before"),
                F.lead("set_id").over(by_signature).alias("after"))
        .where("coalesce(before <> set_id, false) or coalesce(after <> set_id, false)")
        .select("signature", "set_id").distinct())

    # Each set with its neighbour in every signature it shares.
    order = Window.partitionBy("signature").orderBy(F.xxhash64("set_id"), "set_id")
    chained = shared.select(F.col("set_id").alias("a"), F.lag("set_id").over(order).alias("b"))
    parts = stored(connected_components(_verified(_pairs(chained), sets, docs)))
    open_rows = _open_rows(shared, parts)

    # Sets with many common signatures: each with the most central set that has the same one.
    common = open_rows.where(F.col("holders") > COMMON)
    burdened = (stored(shared.groupBy("signature").agg(F.count("*").alias("holders")).where(F.col("holders") > COMMON))
                .join(shared, "signature").groupBy("set_id").agg(F.count("*").alias("common")))
    burdened = stored(stored(burdened).join(sets, "set_id").where("common > spare").select("set_id"))
    common = stored(common.join(burdened, "set_id").select("signature", "set_id"))
    held = _shared_items(common, sets, docs)
    central = Window.partitionBy("signature").orderBy(F.col("shared") / F.col("n_shingles") * -1, "set_id")
    starred = common.join(held, "set_id").select(F.col("set_id").alias("a"), F.first("set_id").over(central).alias("b"))
    parts = stored(connected_components(_verified(_pairs(starred), sets, docs).union(parts)))

    # All pairs that are still in different groups.
    rare = _open_rows(open_rows.where(F.col("holders") <= COMMON).select("signature", "set_id"), parts)
    common = _open_rows(common, parts)
    pairs = _across(rare, sets.withColumn("shared", F.col("n_shingles"))).union(_across(common, held)).distinct()
    parts = stored(connected_components(_verified(pairs, sets, docs).union(parts)))

    smallest = stored(sets.join(parts.withColumnRenamed("node", "set_id"), "set_id", "left")
                      .withColumn("component", F.coalesce("component", "set_id")).select("set_id", "doc_id", "component"))
    heads = stored(smallest.groupBy("component").agg(F.min("doc_id").alias("component_id")))
    named = stored(smallest.join(heads, "component").select("set_id", "component_id"))
    return every.join(named, "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def _pairs(rows: DataFrame) -> DataFrame:
    return rows.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _open_rows(rows: DataFrame, parts: DataFrame) -> DataFrame:
    """The rows (signature, set_id) of signatures that are held in several groups of linked sets.

    `parts` has the group (component) of every linked set (node).
    Adds the set's group, part, and the signature's number of holders.
    """
    parts = parts.select(F.col("node").alias("set_id"), F.col("component").alias("part"))
    labelled = stored(rows.join(parts, "set_id", "left").withColumn("part", F.coalesce("part", "set_id")))
    spread = labelled.groupBy("signature").agg(F.count("*").alias("holders"), F.min("part").alias("lo"), F.max("part").alias("hi"))
    return stored(labelled.join(stored(spread.where("lo <> hi").select("signature", "holders")), "signature"))


def _shared_items(rows: DataFrame, sets: DataFrame, docs: DataFrame) -> DataFrame:
    """For the sets in `rows`, how many of their shingles at least one other of these sets has."""
    holders = stored(rows.select("set_id").distinct().join(sets, "set_id").select("set_id", "doc_id", "n_shingles", "sketch"))
    texts = probable_members(holders, docs, "doc_id").join(holders, "doc_id").select("set_id", "text")
    alone = (texts.mapInArrow(_item_rows, "item long, n long, set_id long").groupBy("item")
             .agg(F.sum("n").alias("n"), F.first("set_id").alias("set_id")).where("n = 1")
             .groupBy("set_id").agg(F.count("*").alias("alone")))
    return stored(holders.join(alone, "set_id", "left")
                  .select("set_id", "n_shingles", "sketch", (F.col("n_shingles") - F.coalesce("alone", F.lit(0))).alias("shared")))


def _across(rows: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs of sets that share a signature, are in different groups and may be similar enough.

    Sizes fall into classes of a quarter's growth, so similar sets are in the same or the next one.
    What two sets have in common is at most what either shares with any set.
    """
    size_class = F.floor(F.log("n_shingles") / F.log(F.lit(100 / SIMILARITY)) + 1e-9)
    sized = stored(rows.join(sets.select("set_id", "n_shingles", "sketch", "shared"), "set_id")
                   .where(F.col("shared") * 100 >= F.col("n_shingles") * SIMILARITY)
                   .select("signature", "set_id", "part", "n_shingles", "sketch", "shared", size_class.alias("size_class")))
    x, y = sized.alias("x"), sized.withColumn("size_class", F.explode(F.array("size_class", F.col("size_class") + 1))).alias("y")
    near = ((F.col("x.n_shingles") > F.col("y.n_shingles"))
            | ((F.col("x.n_shingles") == F.col("y.n_shingles")) & (F.col("x.set_id") > F.col("y.set_id"))))
    reach = (F.least("x.shared", "y.shared", "y.n_shingles") * (100 + SIMILARITY)
             >= (F.col("x.n_shingles") + F.col("y.n_shingles")) * SIMILARITY)
    return (x.join(y, (F.col("x.signature") == F.col("y.signature")) & (F.col("x.size_class") == F.col("y.size_class"))
                   & near & (F.col("x.part") != F.col("y.part")) & reach & close_by_sketch())
            .select(F.least("x.set_id", "y.set_id").alias("a"), F.greatest("x.set_id", "y.set_id").alias("b")))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the folder's `documents` table with its near-duplicate group."""
    return near_duplicate_groups(read_table(spark, folder, "documents"))

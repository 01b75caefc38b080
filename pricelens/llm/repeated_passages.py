"""Remove passages that documents repeat, found with FM-indexes over parts of the collection."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelens.llm.fm_index import FMIndex, matched_ends
from pricelens.llm.storage import stored
from pricelens.llm.words import Words, chunks, mixed, split_words
from pricelens.sources.tables import read_table

#: A passage is this many words; the anchor that decides where it is compared has fewer.
LENGTH, ANCHOR = 20, 8
#: About how many stretches of text one index holds; each has up to 32 words.
INDEXED = 20_000
_STEP = np.uint64(0xD6E8FEB86659FD93)
_STRETCH = "anchor long, content long, doc_id long, start int, n int, copy boolean"


def _runs_of(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the runs of 8 and of 20 words that start at each word, going on into later texts."""
    runs, width, short = words.hashes, 1, {}
    while width < 16:
        runs = mixed(runs[:-width] * _STEP + runs[width:])
        width *= 2
        short[width] = runs
    rest = LENGTH - 16
    return short[ANCHOR], mixed(short[16][: len(short[16]) - rest] * _STEP + short[rest][16:])


def _stretches(words: Words) -> tuple[np.ndarray, ...]:
    """Cut texts into stretches whose passages share an anchor, the run of 8 words with the smallest hash.

    Equal passages have equal anchors, wherever they stand. Gives each stretch's anchor, a hash of all its words,
    its first word and its number of passages.
    """
    none = np.zeros(0, np.int64)
    if len(words.hashes) < LENGTH:
        return none.view(np.uint64), none.view(np.uint64), none, none
    short, whole = _runs_of(words)
    first = np.flatnonzero(words.text[: len(whole)] == words.text[LENGTH - 1 :])
    if not len(first):
        return none.view(np.uint64), none.view(np.uint64), none, none
    places = LENGTH - ANCHOR + 1
    anchor = first + np.argmin(np.lib.stride_tricks.sliding_window_view(short, places)[first], axis=1)
    starts = np.flatnonzero(np.concatenate(([True], (anchor[1:] != anchor[:-1]) | (first[1:] != first[:-1] + 1))))
    n = np.diff(np.append(starts, len(first)))
    a = first[starts]
    content = mixed(mixed(whole[a] + n.astype(np.uint64)) * _STEP + whole[a + n - 1])
    return short[anchor[starts]], content, a, n


def _later_copies(anchor: np.ndarray, content: np.ndarray, doc_id: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Which stretches equal another one here that stands earlier."""
    order = np.lexsort((start, doc_id, content, anchor))
    new = np.ones(len(order), bool)
    new[1:] = (anchor[order[1:]] != anchor[order[:-1]]) | (content[order[1:]] != content[order[:-1]])
    first = order[np.flatnonzero(new)][np.cumsum(new) - 1]
    found = np.zeros(len(order), bool)
    found[order] = (doc_id[order] != doc_id[first]) | (start[order] != start[first])
    return found


def _stretch_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, run in chunks(batch.column("text")):
            words = split_words(run, cased=True)
            anchor, content, first, n = _stretches(words)
            text = words.text[first]
            start = first - (np.cumsum(words.count) - words.count)[text]
            doc_id = batch.column("doc_id").take(pa.array(text + at))
            copy = _later_copies(anchor, content, doc_id.fill_null(-(1 << 63)).to_numpy(), start)
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor.view(np.int64)), pa.array(content.view(np.int64)), doc_id, pa.array(start.astype(np.int32)),
                 pa.array(n.astype(np.int32)), pa.array(copy)], names=["anchor", "content", "doc_id", "start", "n", "copy"])


def _word_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The word hashes of the listed stretches of each text."""
    for batch in batches:
        for at, run in chunks(batch.column("text")):
            words, rows = split_words(run, cased=True), batch.slice(at, len(run))
            lists = rows.column("stretches")
            listed, text = lists.flatten(), np.repeat(np.arange(len(run)), lists.value_lengths().to_numpy())
            start, n = (listed.field(k).to_numpy() for k in ("start", "n"))
            first = (np.cumsum(words.count) - words.count)[text] + start
            held = [words.hashes[a:b].tobytes() for a, b in zip(first.tolist(), (first + n + LENGTH - 1).tolist())]
            yield pa.RecordBatch.from_arrays([listed.field("anchor"), rows.column("doc_id").take(pa.array(text)), listed.field("start"),
                                              listed.field("n"), pa.array(held, pa.binary())], names=["anchor", "doc_id", "start", "n", "words"])


def _searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Index the stretches of one task, in order of document and place, and search them for each of their passages.

    Gives the places of passages that occur earlier, as bits of a number from the stretch's start on.
    """
    parts = [batch for batch in batches if len(batch)]
    if not parts:
        return
    rows = pa.Table.from_batches(parts)
    doc_id, start = (rows.column(c).fill_null(low).to_numpy() for c, low in (("doc_id", -(1 << 63)), ("start", -1)))
    once = np.concatenate(([True], (doc_id[1:] != doc_id[:-1]) | (start[1:] != start[:-1])))
    rows = rows.filter(pa.array(once)).combine_chunks()
    n, held = rows.column("n").to_numpy().astype(np.int64), rows.column("words")
    sizes = n + LENGTH
    ends = np.cumsum(sizes)
    hashes = np.frombuffer(b"".join(w.as_buffer().to_pybytes() + bytes(8) for w in held.chunk(0)), np.uint64)
    between = np.zeros(len(hashes), bool)
    between[ends - 1] = True
    text = np.unique(hashes, return_inverse=True)[1] + 1
    text[between] = 0
    stretch = np.repeat(np.arange(len(n)), n)
    offset = np.arange(len(stretch)) - np.repeat(np.cumsum(n) - n, n)
    start = (ends - sizes)[stretch] + offset
    _, earliest = matched_ends(FMIndex(text, 2 * LENGTH), text, start + LENGTH, LENGTH)
    again = (earliest >= 0) & (earliest < start)
    bits = np.bincount(stretch[again], 2.0 ** offset[again], len(n)).astype(np.int64)
    yield pa.RecordBatch.from_arrays([rows.column("doc_id").chunk(0), rows.column("start").chunk(0), pa.array(bits)], names=["doc_id", "start", "bits"])


def _kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, run in chunks(batch.column("text")):
            out = []
            for text, repeats in zip(run, batch.column("repeats").slice(at, len(run))):
                words = text.as_buffer().to_pybytes().split()
                n = len(words)
                if repeats.is_valid:
                    begins = np.array([r["start"] + k for r in repeats.as_py() for k in range(r["bits"].bit_length()) if r["bits"] >> k & 1], np.int64)
                    begins = begins[begins + LENGTH <= n]
                    cover = np.bincount(begins, minlength=n + 1) - np.bincount(begins + LENGTH, minlength=n + 1)
                    words = list(compress(words, np.cumsum(cover)[:n] == 0))
                out.append((n, n - len(words), b" ".join(words).decode()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(at, len(run)), *map(pa.array, zip(*out))],
                                             names=["doc_id", "n_words", "n_removed", "text"])


def without_repeated_passages(docs: DataFrame) -> DataFrame:
    """Remove every word that belongs to a passage of 20 words which also starts earlier.

    `docs` needs doc_id and text; other columns are ignored. Earlier means in a document with a smaller doc_id
    or further up in the same one. Words are runs of bytes other than the space and 0x09 to 0x0D, compared as they are.
    Returns doc_id, n_words, n_removed and text, the words that stay with one space between them, for
    every row. Null texts have no words. A null doc_id comes before all others; rows with the same doc_id
    count as one document, so that none of them repeats the other.

    Texts are cut into stretches whose passages share an anchor (see `_stretches`); only stretches whose anchor occurs
    more than once go on, equal ones once. They are dealt to tasks by anchor, and each task's
    FM-index gives the first place of each passage.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    every = Window.partitionBy("anchor").orderBy("content", "doc_id", "start")
    same = Window.partitionBy("anchor", "content").orderBy("doc_id", "start")
    place = F.struct("doc_id", "start")
    # Copies within a run of texts are known by now; leaving them out keeps large groups of copies small.
    stretches = stored(docs.mapInArrow(_stretch_rows, _STRETCH))
    found = stored(stretches.where("not copy").drop("copy")
                   .select("*", F.lag("n").over(every).alias("_before"), F.lead("n").over(every).alias("_after"),
                           (~F.first(place).over(same).eqNullSafe(place)).alias("copy"))
                   .where("_before is not null or _after is not null").select("anchor", "doc_id", "start", "n", "copy"))
    first = found.where("not copy")
    lists = first.groupBy(F.col("doc_id").alias("_id")).agg(F.collect_set(F.struct("anchor", "start", "n")).alias("stretches"))
    held = docs.join(lists, F.col("doc_id").eqNullSafe(F.col("_id"))).select("doc_id", "text", "stretches").mapInArrow(
        _word_rows, "anchor long, doc_id long, start int, n int, words binary")
    shards = first.count() // INDEXED + 1
    searched = held.repartition(shards, "anchor").sortWithinPartitions("doc_id", "start").mapInArrow(
        _searched, "doc_id long, start int, bits long").where("bits > 0")
    copies = found.where("copy").select("doc_id", "start", "n").union(stretches.where("copy").select("doc_id", "start", "n"))
    whole = copies.select("doc_id", "start", F.expr("shiftleft(1L, n) - 1").alias("bits"))
    repeats = stored(searched.unionByName(whole).groupBy(F.col("doc_id").alias("_id")).agg(
        F.collect_list(F.struct("start", "bits")).alias("repeats")))
    return docs.join(repeats, F.col("doc_id").eqNullSafe(F.col("_id")), "left").select("doc_id", "text", "repeats").mapInArrow(
        _kept, "doc_id long, n_words long, n_removed long, text string")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """The folder's `documents` without repeated passages, each text as a hash."""
    found = without_repeated_passages(read_table(spark, folder, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))

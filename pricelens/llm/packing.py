"""Packing tokenised documents into as few fixed-length training sequences as possible."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelens.llm.storage import stored
from pricelens.llm.token_ids import encoder
from pricelens.llm.words import chunks
from pricelens.sources.tables import read_table

CAPACITY = 2048


@dataclass
class Sequences:
    """Equal sequences: how many, the room left in each, and the (length, pieces of it) they hold."""

    count: int
    room: int
    held: tuple[tuple[int, int], ...]


def _reduce(counts: np.ndarray, capacity: int) -> list[Sequences]:
    """Fix sets that are at least as good as any other choice for their largest piece, and remove them.

    From the largest length down, a piece is fixed with its exact complement; alone, if nothing fits
    beside it; or with the largest piece that fits, if no two pieces would fit. `counts` loses them.
    """
    fixed = []
    for size in range(capacity, 0, -1):
        while counts[size]:
            rest = capacity - size
            below = np.flatnonzero(counts[: rest + 1])
            if not len(below) or (size <= rest and counts[size] == 1 and len(below) == 1 and below[0] == size):
                fixed.append(Sequences(int(counts[size]), rest, ((size, 1),)))
                counts[size] = 0
                break
            mate = int(below[-1])
            least = int(below[0])
            next_least = least if counts[least] > 1 else int(below[1]) if len(below) > 1 else capacity
            if mate != rest and least + next_least <= rest:
                break
            if mate == size:
                if counts[size] == 1:
                    break
                times = int(counts[size]) // 2
                fixed.append(Sequences(times, rest - mate, ((size, 2),)))
                counts[size] -= 2 * times
            else:
                times = int(min(counts[size], counts[mate]))
                fixed.append(Sequences(times, rest - mate, ((size, 1), (mate, 1))))
                counts[size] -= times
                counts[mate] -= times
    return fixed


def _best_fit(counts: np.ndarray, capacity: int) -> list[Sequences]:
    """Best-fit decreasing over lengths with counts: each piece goes where it leaves the least room."""
    by_room: dict[int, list[Sequences]] = {}
    full = []
    for size in range(capacity, 0, -1):
        left = int(counts[size])
        while left:
            room = min((r for r in by_room if r >= size), default=0)
            if room:
                bins = by_room[room].pop()
                if not by_room[room]:
                    del by_room[room]
            else:
                bins = Sequences(-(-left // (capacity // size)), capacity, ())
            each = min(bins.room // size, left)
            taken = min(bins.count, left // each)
            if taken < bins.count:
                by_room.setdefault(bins.room, []).append(Sequences(bins.count - taken, bins.room, bins.held))
            after = Sequences(taken, bins.room - each * size, (*bins.held, (size, each)))
            left -= taken * each
            if after.room:
                by_room.setdefault(after.room, []).append(after)
            else:
                full.append(after)
    return full + [bins for some in by_room.values() for bins in some if bins.held]


def plan_sequences(counts: np.ndarray, capacity: int) -> list[Sequences]:
    """Pack pieces given only how many have each length; the work depends on the capacity alone."""
    counts = counts.copy()
    return _reduce(counts, capacity) + _best_fit(counts, capacity)


def _places(plan: list[Sequences]) -> np.ndarray:
    """One row per plan entry and length: length, first rank, pieces a sequence, first sequence, offset."""
    rows, sequence, used = [], 0, {}
    for bins in plan:
        offset = 0
        for size, each in bins.held:
            rows.append((size, used.get(size, 0), each, sequence, offset))
            used[size] = used.get(size, 0) + each * bins.count
            offset += size * each
        sequence += bins.count
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def _numbers(length: np.ndarray, seen: np.ndarray) -> np.ndarray:
    """Number the pieces of each length from `seen`, which counts them on."""
    order = np.argsort(length, kind="stable")
    counts = np.bincount(length, minlength=len(seen))
    numbers = np.empty(len(length), np.int64)
    numbers[order] = np.arange(len(length)) - np.repeat(np.cumsum(counts) - counts - seen, counts)
    seen += counts
    return numbers


def _pieces(batches: Iterator[pa.RecordBatch], tokenizer: str, capacity: int) -> Iterator[pa.RecordBatch]:
    """Pieces with the task that made them and their number among its pieces of the same length."""
    encode = encoder(tokenizer).encode
    task, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
    for batch in batches:
        names = batch.column("doc_id")
        rows, row, piece, start, length, crc = 0, [], [], [], [], []
        for first, texts in chunks(batch.column("text")):
            ids, counts = encode(texts)
            ends = np.cumsum(counts)
            ids = np.insert(ids.astype("<u4"), ends, 0)  # id 0 ends each document
            ends += np.arange(1, len(counts) + 1)
            at = 0
            for k, end in enumerate(ends.tolist()):
                for number, begin in enumerate(range(at, end, capacity)):
                    stop = min(begin + capacity, end)
                    row.append(first + k)
                    piece.append(number)
                    start.append(begin - at)
                    length.append(stop - begin)
                    crc.append(zlib.crc32(ids[begin:stop]))
                at = end
        yield pa.RecordBatch.from_arrays(
            [names.take(pa.array(row, pa.int64())), pa.array(piece, pa.int32()),
             *(pa.array(x, pa.int64()) for x in (start, length, crc)),
             pa.array(np.full(len(row), task, np.int64)), pa.array(_numbers(np.array(length, np.int64), seen))],
            names=["doc_id", "piece", "start", "length", "ids_crc32", "task", "number"])


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Put every document's tokens into sequences of at most `capacity` ids, as few as it can.

    `docs` needs doc_id and text; other columns are ignored, and a null text counts as empty.
    `tokenizer` is a file of the tokenizers library. A document is its ids and one id 0. Only longer
    documents are cut, into pieces of `capacity` ids; the last may be shorter. Returns one row per
    piece: doc_id, piece, start, length, ids_crc32 (over little-endian unsigned 32-bit ids),
    sequence_id, offset. Repeated rows are packed as often as they occur.

    Packing needs only the number of pieces of each length, so the plan is made from at most
    `capacity` counts. Sets that dominate every alternative for their largest piece (Martello and
    Toth) are fixed first, and the rest goes best-fit. Pieces of one length then take that length's
    places in order. Each task numbers its own pieces of a length, and a small table says how many
    the tasks before it have, so no length is gathered or sorted.
    """
    pieces = docs.select("doc_id", "text").mapInArrow(
        lambda it: _pieces(it, tokenizer, capacity),
        "doc_id long, piece int, start long, length long, ids_crc32 long, task long, number long")
    pieces = stored(pieces)
    totals = stored(pieces.groupBy("length", "task").agg(F.count("*").alias("n")))
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in totals.groupBy("length").agg(F.sum("n")).collect():
        counts[length] = n
    places = _places(plan_sequences(counts, capacity))
    keys = places[:, 0] << 44 | places[:, 1]

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        length, rank = length.to_numpy(np.int64), rank.to_numpy(np.int64)
        slot = places[np.searchsorted(keys, length << 44 | rank, "right") - 1]
        turn, inside = np.divmod(rank - slot[:, 1], slot[:, 2])
        return pd.DataFrame({"sequence_id": slot[:, 3] + turn, "offset": slot[:, 4] + inside * length})

    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = stored(totals.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")))
    return pieces.join(before, ["length", "task"]).withColumn("at", place("length", F.col("before") + F.col("number"))).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "at.sequence_id", "at.offset")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The folder's `documents` packed with the lower-case word tokenizer in TOKENIZER_DIR."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(read_table(spark, folder, "documents"), tokenizer)

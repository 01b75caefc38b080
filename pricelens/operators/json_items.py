"""Charge items of JSON and JSON-lines price files, read from their lines in parallel.

JSON text cannot hold a raw line break inside a string, so every physical line starts
outside any string. Each line's change in nesting depth (brackets outside strings) is
therefore known on its own, and the depth before each line is a two-level prefix sum
(``running_sum``). With it, every line is cut at the structural places of the document:
the brackets that open and close the values of its top-level keys, and the commas between
the elements of those values. Pieces are numbered through the file and put together
where they run over several lines, so that line breaks may stand anywhere.

Pieces outside all values are the document's outline (a few keys). It tells which value is
``standard_charge_information``, gives the top-level keys and the stated version, and decides, with the
element checks, whether the document parses at all.

A JSON-lines file holds one item per non-blank line; its index is the line number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.functions.cleaning import strip
from pricelens.operators.csv_records import running_sum

_CHARGES_OPEN_RE = r'(?s)"standard_charge_information"\s*:\s*\[\s*\z'
_PIECES = "file_id long, at long, begins int, outer boolean, whole boolean, text string"
#: Places within a line; a line number times this, plus a place, orders the pieces of a file.
_PLACES = 1 << 31
#: Text that is cut at once.
_CUT_BYTES = 1 << 20
_IS_MARK = np.isin(np.arange(256), list(b'"[]{},'))
_STRING_RE = r'"(?:[^"\\]++|\\.)*+"'
_SCALAR_RE = r'^(null|true|false|-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?|"(?:[^"\\]++|\\.)*+")$'


def depth_delta(text: Column) -> Column:
    bare = F.regexp_replace(text, _STRING_RE, '""')
    opens = F.length(bare) - F.length(F.regexp_replace(bare, r"[\[{]", ""))
    closes = F.length(bare) - F.length(F.regexp_replace(bare, r"[\]}]", ""))
    return (opens - closes).cast("long")


def is_json_value(text: Column) -> Column:
    """The text is one JSON object or scalar (an unparseable element makes the document invalid)."""
    return F.json_object_keys(text).isNotNull() | text.rlike(_SCALAR_RE) | text.rlike(r"^\[.*\]$")


def line_depths(lines: DataFrame) -> DataFrame:
    """``lines`` (``file_id, line_no, text``) with the nesting depth before and after each line."""
    d = lines.withColumn("_dd", depth_delta(F.col("text")))
    return running_sum(d, "file_id", "line_no", "_dd", "depth_before").withColumn(
        "depth_after", F.col("depth_before") + F.col("_dd")).drop("_dd")


def _cut_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut lines, about ``_CUT_BYTES`` at a time: what cutting needs is several times its text, and a batch may be large."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch.column("text")).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
        starts = np.flatnonzero(np.diff(ends // _CUT_BYTES, prepend=-1))
        for start, stop in zip(starts, [*starts[1:], len(batch)]):
            yield _cut(batch.slice(start, stop - start))


def _marks(data: np.ndarray, line_at: np.ndarray) -> np.ndarray:
    """Places of brackets, commas and the quotes around strings."""
    marks = np.flatnonzero(_IS_MARK[data])
    slashes = np.flatnonzero(data == ord("\\"))
    if not len(slashes):
        return marks
    # A quote behind an odd number of backslashes belongs to its string.
    new_run = (np.diff(slashes, prepend=-2) > 1) | np.isin(slashes, line_at)
    nth = np.arange(len(slashes))
    odd = slashes[(nth - np.maximum.accumulate(np.where(new_run, nth, 0))) % 2 == 0]
    escaped = np.setdiff1d(odd + 1, line_at)
    return marks[(data[marks] != ord('"')) | ~np.isin(marks, escaped)]


def _cut(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Cut lines where a value of a top-level key opens or closes and at the commas between its elements.

    Opening brackets end an outer piece, closing ones begin the next; commas between elements belong to none.
    ``begins`` is 1 for a piece that does not go on from the line before, and ``whole`` tells
    that a piece holds a complete element.
    """
    text = batch.column("text").cast(pa.large_string()).fill_null("")
    line_at = np.frombuffer(text.buffers()[1], np.int64)[text.offset : text.offset + len(text) + 1]
    data = np.frombuffer(text.buffers()[2] or b"", np.uint8)[line_at[0] : line_at[-1]]
    line_at = line_at - line_at[0]
    first_depth = batch.column("depth_before").to_numpy()
    marks = _marks(data, line_at)
    char, line_of = data[marks], np.searchsorted(line_at, marks, "right") - 1
    first_mark = np.searchsorted(marks, line_at[:-1])

    def before(counts: np.ndarray) -> np.ndarray:
        """For each mark, the sum over those before it in its line."""
        total = np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))
        return total[:-1] - total[first_mark][line_of]

    free = before(char == ord('"')) % 2 == 0
    turn = np.where(free, np.isin(char, list(b"[{")).astype(np.int8) - np.isin(char, list(b"]}")), 0)
    depth = before(turn) + first_depth[line_of]
    opens, closes = (turn > 0) & (depth == 1), (turn < 0) & (depth == 2)
    commas = free & (char == ord(",")) & (depth == 2)
    cuts = np.flatnonzero(opens | closes | commas)
    # Pieces in order: one from each line's start, one from each cut on.
    line = np.concatenate((np.arange(len(text)), line_of[cuts]))
    order = np.lexsort((np.concatenate((np.full(len(text), -1), marks[cuts])), line))
    line, begins = line[order], (order >= len(text)).astype(np.int32)
    dropped = marks[commas]
    start = np.concatenate((line_at[:-1], marks[cuts] + (opens | commas)[cuts]))[order]
    borders = np.append(start, len(data))
    borders = borders - np.searchsorted(dropped, borders)
    outer = np.concatenate((first_depth <= 1, closes[cuts]))[order]
    start_depth = np.concatenate((first_depth, np.full(len(cuts), 2)))[order]
    ends_line = np.append(line[1:] != line[:-1], True) if len(line) else np.zeros(0, bool)
    after = np.where(ends_line, batch.column("depth_after").to_numpy()[line], 2)
    pieces = pa.Array.from_buffers(pa.large_string(), len(line), [None, pa.py_buffer(borders.astype(np.int64)), pa.py_buffer(np.delete(data, dropped))])
    at = batch.column("line_no").to_numpy()[line] * _PLACES + np.arange(len(line)) - np.searchsorted(line, line)
    return pa.RecordBatch.from_arrays(
        [batch.column("file_id").take(pa.array(line)), pa.array(at), pa.array(begins), pa.array(outer),
         pa.array(~outer & (start_depth == 2) & (after == 2)), pieces.cast(pa.string())],
        names=["file_id", "at", "begins", "outer", "whole", "text"])


def document_shapes(depths: DataFrame) -> DataFrame:
    """Per JSON file, whether it is nested like one document; web pages and JSON lines under a ``.json`` name are not."""
    return depths.groupBy("file_id").agg(
        ((F.max_by("depth_after", "line_no") == 0) & (F.min("depth_before") >= 0)
         & (F.count_if((F.col("depth_before") == 0) & F.col("text").rlike(r"\S")) == 1)).alias("nested"))


def document_pieces(depths: DataFrame, shapes: DataFrame) -> DataFrame:
    """The documents cut at structural places: ``file_id, piece, at, outer, whole, text``, blank texts left out.

    ``piece`` numbers the pieces of a file; one that runs over several lines has several rows.
    """
    lines = depths.join(shapes.where("nested").select("file_id"), "file_id", "left_semi")
    cut = lines.select("file_id", "line_no", "text", "depth_before", "depth_after").mapInArrow(_cut_lines, _PIECES)
    cut = running_sum(cut, "file_id", "at", "begins", "_before", block=_PLACES << 16)
    return cut.where(F.col("text").rlike(r"\S")).select(
        "file_id", (F.col("_before") + F.col("begins")).alias("piece"), "at", "outer", "whole", "text")


def _put_together(pieces: DataFrame) -> DataFrame:
    parts = pieces.groupBy("file_id", "piece").agg(F.array_sort(F.collect_list(F.struct("at", "text"))).alias("_parts"))
    return parts.select("file_id", "piece", F.array_join(F.transform("_parts", lambda p: p["text"]), "\n").alias("text"))


def document_outlines(pieces: DataFrame, shapes: DataFrame) -> DataFrame:
    """Per JSON file: the pieces between which its charge items stand, and its text without the insides of its values."""
    outer = _put_together(pieces.where("outer")).groupBy("file_id").agg(
        F.array_sort(F.collect_list(F.struct("piece", "text"))).alias("_outer"))
    opening = F.try_element_at(F.filter("_outer", lambda p: p["text"].rlike(_CHARGES_OPEN_RE)), F.lit(1))["piece"]
    found = outer.withColumn("open_piece", opening)
    closing = F.array_min(F.transform(F.filter("_outer", lambda p: p["piece"] > F.col("open_piece")), lambda p: p["piece"]))
    return shapes.select("file_id").join(found.select(
        "file_id", "open_piece", closing.alias("close_piece"),
        F.array_join(F.transform("_outer", lambda p: p["text"]), "\n").alias("outline")), "file_id", "left")


def document_elements(pieces: DataFrame, outlines: DataFrame) -> DataFrame:
    """Elements of each document's charge array: ``file_id, item_ref, item_text``."""
    bounds = outlines.where("open_piece is not null").select("file_id", "open_piece", "close_piece")
    inner = pieces.where("not outer").join(bounds, "file_id").where("piece > open_piece and piece < close_piece")
    inner = inner.withColumn("piece", F.col("piece") - F.col("open_piece") - 1)
    parts = inner.where("whole").select("file_id", "piece", "text").unionByName(_put_together(inner.where("not whole")))
    return parts.select("file_id", F.col("piece").alias("item_ref"), strip("text").alias("item_text"))


def document_status(outlines: DataFrame, elements: DataFrame) -> DataFrame:
    """Per document: whether it parses, its top-level keys, stated version and first element."""
    sound = elements.groupBy("file_id").agg(
        # Two values without a comma between them share a number; two commas in a row leave one out.
        (F.bool_and(is_json_value(F.col("item_text"))) & (F.count("*") == F.max("item_ref") + 1)
         & (F.sum("item_ref") * 2 == F.count("*") * F.max("item_ref"))).alias("_sound"),
        F.max("item_ref").alias("_last"), F.min_by("item_text", "item_ref").alias("first_item_text"))
    docs = outlines.join(sound, "file_id", "left")
    keys = F.json_object_keys("outline")
    found = F.col("open_piece").isNotNull() | ~F.array_contains(keys, "standard_charge_information")
    # As many commas as elements means that the last one has nothing behind it.
    tight = F.col("open_piece").isNull() | (F.col("close_piece") - F.col("open_piece") - 2 == F.coalesce("_last", F.lit(0)))
    ok = F.coalesce(found & keys.isNotNull() & F.coalesce("_sound", F.lit(True)) & tight, F.lit(False))
    return docs.select("file_id", ok.alias("doc_ok"), F.when(ok, keys).alias("top_keys"),
                       F.when(ok, F.get_json_object("outline", "$.version")).alias("version_raw"),
                       F.when(ok, F.get_json_object("outline", "$.last_updated_on")).alias("last_updated_on"),
                       F.when(ok, F.col("first_item_text")).alias("first_item_text"))


def json_documents(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Elements of the documents that parse, and the per-document status (see the steps above)."""
    depths = line_depths(lines)
    shapes = document_shapes(depths)
    pieces = document_pieces(depths, shapes)
    outlines = document_outlines(pieces, shapes)
    elements = document_elements(pieces, outlines)
    docs = document_status(outlines, elements)
    return elements.join(docs.where("doc_ok").select("file_id"), "file_id", "left_semi"), docs


def jsonl_items(lines: DataFrame) -> DataFrame:
    """Items of JSON-lines files: ``file_id, item_ref`` (the 0-based line number) and ``item_text``."""
    return lines.where(F.col("text").rlike(r"(?U)\S")).select(
        "file_id", F.col("line_no").alias("item_ref"),
        strip("text").alias("item_text"))


def sorted_keys_json(keys: Column) -> Column:
    """Sorted keys written as a JSON array with ``", "`` between items, e.g. ``["a", "b"]``."""
    quoted = F.transform(F.array_sort(keys), lambda k: F.regexp_extract(F.to_json(F.array(k)), r"^\[(.*)\]$", 1))
    return F.concat(F.lit("["), F.array_join(quoted, ", "), F.lit("]"))

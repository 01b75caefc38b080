"""CSV records from decoded lines, without gathering a file into one task.

A quote opens a quoted cell only as the cell's first character; elsewhere it stands for itself, as
the inch mark in ``5" screw``. Whether a line ends inside a quoted cell therefore depends on the line and on
whether it began inside one: every line is a small function from one state to the next. A function
either keeps the state, turns it round, or sets it whatever it was. The state before a line is
what the last line that sets it left, turned round as often as lines since then do. That is a prefix
scan, computed in two levels: lines are windowed inside fixed blocks of ``BLOCK_LINES``
consecutive lines, and a small table of blocks carries the state from block to block. Record
numbers need the count of record starts before each line, which depends on the state before the
block, so both possibilities are counted in the same window pass and the block table picks
the right one. Blank lines outside quotes are not records.

Only records that span several lines are grouped; single-line records pass straight on. A quoted cell
that is still open at the end of the file keeps the text of its first line only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_LINES = 1 << 16

# One field of a record with a comma put in front: a quoted value with doubled quotes inside and whatever follows
# it, or an unquoted run without commas. Possessive, so that very long fields need no backtracking.
_FIELD_RE = r',("(?:[^"]++|"")*+(?:"[^,]*+|\z)|[^,]*+)'
# A line that ends inside a quoted cell, given that it begins with a cell.
_OPEN_RE = r'^(?:"(?:[^"]++|"")*+"[^,]*+,|[^",][^,]*+,|,)*+"(?:[^"]++|"")*+\z'


def running_sum(df: DataFrame, key: str, order: str, value: str, out: str,
                block: int = BLOCK_LINES) -> DataFrame:
    """Exclusive prefix sum of ``value`` per ``key`` in ``order`` order, in two levels of blocks."""
    d = df.withColumn("_blk", F.floor(F.col(order) / block))
    w_in = Window.partitionBy(key, "_blk").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    local = d.withColumn("_loc", F.coalesce(F.sum(value).over(w_in), F.lit(0)))
    blocks = local.groupBy(key, "_blk").agg(F.sum(value).alias("_bs"))
    w_b = Window.partitionBy(key).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(key, "_blk", F.coalesce(F.sum("_bs").over(w_b), F.lit(0)).alias("_boff"))
    return local.join(blocks, [key, "_blk"]).withColumn(out, F.col("_boff") + F.col("_loc")).drop(
        "_blk", "_loc", "_boff")


def _turned(state: Column, by: Column) -> Column:
    return (state + by) % 2


def number_records(lines: DataFrame, block: int = BLOCK_LINES) -> DataFrame:
    """Tag each decoded line with ``record_no`` (0-based, blank records skipped) and its role.

    Input columns: ``file_id``, ``line_no``, ``text``. Adds ``record_no``, ``starts`` (the line
    opens a record) and ``ends`` (the record is complete after this line); blank lines
    outside quotes are removed.
    """
    text = F.col("text")
    quoted = text.contains('"')
    # The state (1: inside a quoted cell) after the line, if it was 0 or 1 before.
    d = lines.withColumn("_a0", F.when(quoted, text.rlike(_OPEN_RE).cast("int")).otherwise(0)).withColumn(
        "_a1", F.when(quoted, F.concat(F.lit('"'), text).rlike(_OPEN_RE).cast("int")).otherwise(1)).withColumn(
        "_blank", ~text.rlike(r"(?U)\S")).withColumn("_blk", F.floor(F.col("line_no") / block))
    sets, turns = F.col("_a0") == F.col("_a1"), (F.col("_a0") > F.col("_a1")).cast("int")
    w_in = Window.partitionBy("file_id", "_blk").orderBy("line_no")
    before = w_in.rowsBetween(Window.unboundedPreceding, -1)
    upto = w_in.rowsBetween(Window.unboundedPreceding, 0)
    d = d.withColumn("_n", (F.coalesce(F.sum(turns).over(before), F.lit(0)) % 2).cast("int"))
    d = d.withColumn("_set", F.when(sets, _turned(F.col("_a0"), F.col("_n"))))
    d = d.withColumn("_was", F.last("_set", ignorenulls=True).over(before))
    for k in (0, 1):
        state = _turned(F.coalesce("_was", F.lit(k)), F.col("_n"))
        d = d.withColumn(f"_b{k}", state).withColumn(f"_s{k}", ((F.col(f"_b{k}") == 0) & ~F.col("_blank")).cast("int"))
    d = d.withColumn("_c0", F.sum("_s0").over(upto)).withColumn("_c1", F.sum("_s1").over(upto))

    def after(k: int) -> Column:
        return F.when(F.col(f"_b{k}") == 0, F.col("_a0")).otherwise(F.col("_a1"))

    blocks = d.groupBy("file_id", "_blk").agg(
        F.max_by(after(0), "line_no").alias("_e0"), F.max_by(after(1), "line_no").alias("_e1"),
        F.sum("_s0").alias("_t0"), F.sum("_s1").alias("_t1"))
    w_file = Window.partitionBy("file_id").orderBy("_blk")
    wb, whole = w_file.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy("file_id")
    block_turns = (F.col("_e0") > F.col("_e1")).cast("int")
    blocks = blocks.withColumn("_bn", F.coalesce(F.sum(block_turns).over(wb), F.lit(0)) % 2)
    blocks = blocks.withColumn("_bset", F.when(F.col("_e0") == F.col("_e1"), _turned(F.col("_e0"), F.col("_bn"))))
    blocks = blocks.withColumn("_pin", _turned(F.coalesce(F.last("_bset", ignorenulls=True).over(wb), F.lit(0)), F.col("_bn")).cast("int"))
    blocks = blocks.withColumn("_st", F.when(F.col("_pin") == 0, F.col("_t0")).otherwise(F.col("_t1")))
    left_open = F.max_by(F.when(F.col("_pin") == 0, F.col("_e0")).otherwise(F.col("_e1")), "_blk").over(whole) == 1
    blocks = blocks.withColumn("_sb", F.coalesce(F.sum("_st").over(wb), F.lit(0))).withColumn(
        "_unclosed", F.when(left_open, F.sum("_st").over(whole) - 1)).select("file_id", "_blk", "_pin", "_sb", "_unclosed")
    j = d.join(blocks, ["file_id", "_blk"])
    inside = F.when(F.col("_pin") == 0, F.col("_b0")).otherwise(F.col("_b1")) == 1
    ends = F.when(F.col("_pin") == 0, after(0)).otherwise(after(1)) == 0
    count_upto = F.when(F.col("_pin") == 0, F.col("_c0")).otherwise(F.col("_c1"))
    j = j.withColumn("record_no", (F.col("_sb") + count_upto - 1).cast("long"))
    unclosed = F.coalesce(F.col("record_no") == F.col("_unclosed"), F.lit(False))
    j = j.withColumn("starts", ~inside & ~F.col("_blank")).withColumn("ends", ends | unclosed)
    j = j.where((inside & ~unclosed) | F.col("starts"))
    return j.select(*lines.columns, "record_no", "starts", "ends")


def assemble_records(numbered: DataFrame, newline: Column | None = None) -> DataFrame:
    """One row per record: ``file_id, record_no, text`` (lines of a record joined by the file's newline).

    Records on one line need no grouping; only multi-line records are grouped by
    (file, record), and such a group holds just that record's lines.
    """
    sep = newline if newline is not None else F.lit("\n")
    single = numbered.where(F.col("starts") & F.col("ends")).select("file_id", "record_no", "text")
    multi = numbered.where(~(F.col("starts") & F.col("ends"))).withColumn("_sep", sep)
    grouped = multi.groupBy("file_id", "record_no").agg(
        F.array_sort(F.collect_list(F.struct("line_no", "text"))).alias("_parts"), F.first("_sep").alias("_sep"))
    joined = grouped.select("file_id", "record_no", F.array_join(
        F.transform("_parts", lambda p: p["text"]), "\n").alias("_t"), "_sep")
    joined = joined.select("file_id", "record_no", F.when(F.col("_sep") == "\n", F.col("_t")).otherwise(
        F.regexp_replace(F.col("_t"), "\n", "\r\n")).alias("text"))
    return single.unionByName(joined)


def split_cells(text: Column) -> Column:
    """CSV fields of one record: quoted fields lose their quotes and doubled quotes become one."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(_FIELD_RE), 1)

    def unquote(c):
        parts = r'(?s)^"((?:[^"]++|"")*+)"?(.*)\z'
        return F.when(c.startswith('"'), F.concat(F.regexp_replace(F.regexp_extract(c, parts, 1), '""', '"'),
                                                  F.regexp_extract(c, parts, 2))).otherwise(c)

    return F.transform(raw, unquote)


def normalize_header_cell(c: Column) -> Column:
    """Lower-case, strip, and drop whitespace around pipes (``CODE | 1`` is ``code|1``)."""
    s = F.lower(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""))
    return F.regexp_replace(s, r"(?U)\s*\|\s*", "|")

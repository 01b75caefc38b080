"""Find faults in the turns of conversations, and repair them at the lowest cost."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.llm.conversation_search import cheapest_edits, edited_turns
from pricelens.llm.storage import stored

_SPACE = r"\x20\x09-\x0D"
_COSTS = {"D": 2, "I": 5, "K": 0, "R": 1}
_SUMMARY = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
            "repaired_sha256 string")


def find_faults(turns: DataFrame) -> DataFrame:
    """Put turns in order and name each one's first fault: blank, duplicate, truncated, or null for none.

    Needs conv_id, turn, role and text; other columns are dropped. Turns stand in order of `turn`, nulls
    first, then of role and text. A text without a visible character is blank (null too), a role and text that an
    earlier turn of the conversation has are a duplicate, and a text is truncated unless its last visible
    character is a full stop, exclamation or question mark. A null role counts as one space. Turns without a
    conv_id form one conversation. `at` numbers all turns in order.
    """
    order = ["conv_id", F.asc_nulls_first("turn"), "role", "text"]
    turns = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.coalesce("role", F.lit(" ")).alias("role"),
                         F.coalesce("text", F.lit(" ")).alias("text"))
    placed = stored(turns.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id()))
    first = placed.groupBy("conv_id", "role", F.sha2("text", 256)).agg(F.min("at").alias("at")).select("at", F.lit(True).alias("_first"))
    fault = (F.when(~F.col("text").rlike(f"[^{_SPACE}]"), "blank").when(F.col("_first").isNull(), "duplicate")
             .when(~F.col("text").rlike(rf"[.!?][{_SPACE}]*\z"), "truncated"))
    return placed.join(first, "at", "left").withColumn("fault", fault).drop("_first")


def _edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for turns in batch.column("turns").to_pylist():
            letters = "".join(t["letter"] for t in turns)
            for step, (k, edit, role) in enumerate(edited_turns(letters, cheapest_edits(letters)[1])):
                rows.append((turns[min(k, len(turns) - 1)]["at"], step, edit, role))
        if rows:
            types = (pa.int64(), pa.int64(), pa.string(), pa.string())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=["at", "step", "edit", "new_role"])


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Edit conversations so that an optional system turn is followed by pairs of user and assistant turns.

    Roles count by their first letter. Keeping a turn is free, a new role costs 1, a deletion 2, an
    inserted turn without text 5, and a truncated text that stays 5. Blank and duplicate turns always
    go. The cheapest edits are taken, and of equally cheap ones the first in the alphabet.

    Returns the columns of `find_faults` with one row per edit: edit (D, I, K or R), new_role for inserted
    turns and those with a new role, and step, the edit's place in its conversation. Deleted turns are
    among the rows. Texts stay spread over tasks; a conversation's roles and faults meet in one row.
    """
    faults = stored(find_faults(turns))
    role = F.substring("role", 1, 1)
    letter = (F.when(F.col("fault").isin("blank", "duplicate"), "x").when(~role.isin("s", "u", "a"), F.lit("o")).otherwise(role))
    letter = F.when(F.col("fault") == "truncated", F.upper(letter)).otherwise(letter)
    lists = faults.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("at", letter.alias("letter")))).alias("turns"))
    edits = lists.select("turns").mapInArrow(_edits, "at long, step long, edit string, new_role string")
    return edits.join(faults, "at").select("conv_id", "at", "step", "turn", "role", F.when(F.col("edit") == "I", "").otherwise(
        F.col("text")).alias("text"), F.when(F.col("edit") != "I", F.col("fault")).alias("fault"), "edit", "new_role")


class _Summary:
    """Figures of one conversation, gathered edit by edit."""

    def __init__(self) -> None:
        self.turns, self.last, self.low, self.high = 0, None, None, None
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.before, self.illegal, self.cost, self.audit = None, 0, 0, []
        self.hash, self.kept = hashlib.sha256(), 0

    def add(self, turn: int | None, role: str, text: str, fault: str | None, edit: str, new_role: str | None) -> None:
        self.audit.append(edit)
        self.cost += _COSTS[edit] + (5 if fault == "truncated" and edit != "D" else 0)
        if edit != "D":
            self.hash.update((("\n" if self.kept else "") + f"{new_role or role}:{text}").encode())
            self.kept += 1
        if edit == "I":
            return
        if fault:
            self.faults[fault] += 1
        self.illegal += self.before is not None and self.before + role[:1] not in ("su", "ua", "au")
        self.before = role[:1]
        if turn is not None and turn != self.last:
            self.turns, self.last, self.high = self.turns + 1, turn, turn
            self.low = turn if self.low is None else self.low

    def row(self) -> tuple:
        gaps = self.high - self.low + 1 - self.turns if self.turns else 0
        return gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.hash.hexdigest()


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Figures per conversation; its edits stand together and in order, and only one text is held at a time."""
    schema = pa.schema([(name, pa.string() if kind == "string" else pa.int64()) for name, kind in (c.split() for c in _SUMMARY.split(", "))])
    current, summary = None, None
    for batch in batches:
        done = []
        for conv_id, *edit in zip(*(c.to_pylist() for c in batch.columns)):
            if summary is None or conv_id != current:
                if summary:
                    done.append((current, *summary.row()))
                current, summary = conv_id, _Summary()
            summary.add(*edit)
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), schema.types)], schema=schema)
    if summary:
        yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip((current, *summary.row()), schema.types)], schema=schema)


def repair_summary(repaired: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per conv_id of `conversations`: its faults, the cost and letters of its edits, and a hash of the result.

    `repaired` comes from `repair_conversations`. gaps counts missing turn numbers, illegal neighbouring turns
    whose roles may not follow each other. The hash is SHA-256 over `role:text` lines of the repaired
    turns; a conversation without turns has zeros, no edits and the hash of an empty text.
    """
    ordered = repaired.repartition("conv_id").sortWithinPartitions("conv_id", "step")
    found = ordered.select("conv_id", "turn", "role", "text", "fault", "edit", "new_role").mapInArrow(_summaries, _SUMMARY)
    ids = conversations.select(F.col("conv_id").cast("long").alias("_id")).distinct()
    joined = ids.join(found, F.col("_id").eqNullSafe(F.col("conv_id")), "left")
    numbers = [F.coalesce(c, F.lit(0)).alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    return joined.select(F.col("_id").alias("conv_id"), *numbers, F.coalesce("audit", F.lit("")).alias("audit"),
                         F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))

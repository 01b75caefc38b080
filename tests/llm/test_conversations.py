"""Conversation repair against a shortest-path search, on turns that the test makes up."""

import hashlib
import heapq
import itertools
import random

from pricelens.llm import conversation_search
from pricelens.llm.conversations import repair_conversations, repair_summary

FOLLOWS = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}


def cheapest(turns):
    """Cost and edits of the cheapest way, ties to the smaller text: a plain shortest path over all edits."""
    queue, seen = [(0, "", 0, "")], set()
    while True:
        cost, edits, at, last = heapq.heappop(queue)
        if at == len(turns) and last in ("", "a"):
            return cost, edits
        if (at, last) in seen:
            continue
        seen.add((at, last))
        wanted = "a" if last == "u" else "u"
        heapq.heappush(queue, (cost + 5, edits + "I", at, wanted))
        if at < len(turns):
            stays = 5 if turns[at].isupper() else 0
            heapq.heappush(queue, (cost + 2, edits + "D", at + 1, last))
            if turns[at] != "x":
                heapq.heappush(queue, (cost + stays + 1, edits + "R", at + 1, wanted))
                if turns[at].lower() in FOLLOWS[last]:
                    heapq.heappush(queue, (cost + stays, edits + "K", at + 1, turns[at].lower()))


def test_search_finds_the_cheapest_edits():
    for n in range(4):
        for turns in itertools.product("suaoSUAOx", repeat=n):
            assert conversation_search.cheapest_edits("".join(turns)) == cheapest("".join(turns)), turns
    dice = random.Random(7)
    for size in (15, 16, 17, 33, 70):
        turns = "".join(dice.choices("suaoUAx", [1, 9, 9, 1, 1, 1, 2], k=size))
        assert conversation_search.cheapest_edits(turns) == cheapest(turns), turns


def summary(spark, rows, ids=None):
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, at string, edit string")
    ids = turns if ids is None else spark.createDataFrame([(i,) for i in ids], "conv_id long")
    return {r.conv_id: r for r in repair_summary(repair_conversations(turns), ids).collect()}


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_faults_and_repairs(spark):
    rows = [(1, 0, "user", "Hi."), (1, 1, "assistant", "Yes?  \n"), (1, 1, "assistant", "Yes?  \n"), (1, 5, "user", "cut off"),
            (2, None, None, None), (2, 3, "user", "One!"), (2, 4, "user", "Two!"), (2, 5, "tool", "Three!"),
            (None, 0, "system", "Be kind."), (None, 1, "user", "é."), (None, 2, "assistant", "x" * 3_000_000 + ".")]
    found = summary(spark, [(*r, "x", None) for r in rows], [1, 2, None, 9])
    a, b, c, d = found[1], found[2], found[None], found[9]
    assert (a.gaps, a.blank, a.duplicate, a.truncated, a.illegal, a.cost, a.audit) == (3, 0, 1, 1, 1, 4, "KKDD")
    assert a.repaired_sha256 == sha("user:Hi.\nassistant:Yes?  \n")
    assert (b.gaps, b.blank, b.duplicate, b.truncated, b.illegal, b.cost, b.audit) == (0, 1, 0, 0, 3, 5, "DDKR")
    assert b.repaired_sha256 == sha("user:Two!\nassistant:Three!")
    assert (c.cost, c.audit) == (0, "KKK") and c.repaired_sha256 == sha("system:Be kind.\nuser:é.\nassistant:" + "x" * 3_000_000 + ".")
    assert (d.gaps, d.cost, d.audit, d.repaired_sha256) == (0, 0, "", sha(""))


def test_one_long_conversation_and_none(spark):
    rows = [(7, k, ("user", "assistant")[k % 2], f"Turn {k}.", None, None) for k in range(2001)]
    found = summary(spark, rows)[7]
    assert (found.cost, found.illegal, found.gaps, found.audit) == (2, 0, 0, "K" * 2000 + "D")
    assert summary(spark, []) == {}

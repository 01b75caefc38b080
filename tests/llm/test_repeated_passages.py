"""Repeated passages against a plain search, on texts that the test makes up."""

import random

import numpy as np

from pricelens.llm.fm_index import FMIndex, matched_ends
from pricelens.llm.repeated_passages import without_repeated_passages


def expected(docs):
    first, kept = {}, {}
    words = {doc_id: (text or "").encode().split() for doc_id, text in docs}
    for doc_id in sorted(words):
        for k in range(len(words[doc_id]) - 19):
            first.setdefault(tuple(words[doc_id][k : k + 20]), (doc_id, k))
    for doc_id, ws in words.items():
        gone = {k + j for k in range(len(ws) - 19) if first[tuple(ws[k : k + 20])] != (doc_id, k) for j in range(20)}
        kept[doc_id] = (len(ws), len(gone), b" ".join(w for k, w in enumerate(ws) if k not in gone).decode())
    return kept


def test_passages_equal_a_plain_search(spark):
    dice = random.Random(5)
    some = lambda n: " ".join(dice.choices(["a", "B", "b", "É", "cat", "dog", "x,", "日本"], k=n))
    passages = [some(n) for n in (19, 20, 21, 35, 60, 300)]
    docs = [(k, "\n".join(dice.choice([some(dice.randint(0, 40)), dice.choice(passages)]) for _ in range(dice.randint(0, 6)))) for k in range(150)]
    docs += [(200, None), (201, ""), (202, " \t\n"), (203, "again " * 500), (204, "again " * 19), (205, "again " * 20), (206, passages[5])]
    frame = spark.createDataFrame([(*d, 1, "x") for d in dice.sample(docs, len(docs))], "doc_id long, text string, start long, anchor string")
    found = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in without_repeated_passages(frame).collect()}
    assert found == expected(docs)
    assert without_repeated_passages(frame.limit(0)).count() == 0


def test_rows_with_one_or_no_doc_id_are_one_document(spark):
    text = " ".join(f"w{k}" for k in range(30))
    frame = spark.createDataFrame([(None, text), (None, text), (1, text), (1, text)], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.n_removed) for r in without_repeated_passages(frame).collect()) == [(0, 0), (0, 0), (1, 30), (1, 30)]


def test_matching_statistics():
    text = np.array([1, 2, 3, 1, 2, 4, 0, 3, 1, 2, 4, 0])
    ends = np.arange(4, 12)
    found, where = matched_ends(FMIndex(text, 8), text, ends, 4)
    for end, n, at in zip(ends.tolist(), found.tolist(), where.tolist()):
        runs = [[k for k in range(len(text)) if text[k : k + m].tolist() == text[end - m : end].tolist()] for m in range(1, 5)]
        assert n == sum(len(r) > 1 for r in runs) and at == (runs[3][0] if n == 4 else -1)

"""Text jobs on small rows that the tests make up, odd ones included."""

import os
import re
from fractions import Fraction

import pyarrow as pa
import pytest

import corpus_pipeline
from pricelens.llm import (
    archives, exact_duplicates, language, line_duplicates, mixing, near_duplicates, packing, partenum, quality, token_counts,
    vector_search,
)

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, html string, removed_lines string"
PROSE = " ".join(f"word{k}" for k in range(60))


def rows(spark, texts):
    """Documents with odd extra columns; null languages and sources occur."""
    return spark.createDataFrame(
        [(k, t, None if k % 3 == 0 else "en", None if k % 4 == 0 else f"s{k % 2}", None, "x", "x") for k, t in enumerate(texts)], COLUMNS)


@pytest.fixture(scope="module")
def docs(spark):
    return rows(spark, [PROSE, PROSE.upper(), PROSE.replace("word7 ", "other "), None, "", "  \n\t", "one two", "One  two",
                        "É é", "é é", "x" * 50_000 + " end", "\n".join([PROSE, "a b c d e f"]), "1 2 3"])


@pytest.fixture(scope="module")
def none(docs):
    return docs.limit(0)


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(0, 1, 0), (4, 0, None), (6, None, 1), (10, 0, 0)], "doc_id long, quality int, toxic int")


def test_near_duplicates(docs, none):
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert found[0] == (56, 0) and found[1] == (56, 0) and found[2] == (56, 0) and found[11][1] == 0
    assert found[3] == (0, 3) and found[4] == (0, 4) and found[6] == (1, 6) and found[7] == (1, 6) and found[9] == (1, 9)
    assert near_duplicates.near_duplicate_groups(none).count() == 0


def test_sets_skip_no_more_signatures_than_similar_smaller_ones_can_spare():
    texts = [" ".join(f"w{k}" for k in range(size + 4)) for size in range(1, 200)]
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(texts))), pa.array(texts)], names=["doc_id", "text"])
    for summary in near_duplicates._summaries(iter([batch]), Fraction(4, 5)):
        for size, spare in zip(summary["n_shingles"].to_pylist(), summary["spare"].to_pylist()):
            smallest = -(-4 * size // 5)
            assert spare <= partenum.spare_signatures(smallest, Fraction(4, 5)), size


def test_exact_duplicates(docs, none):
    found = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_duplicates.exact_duplicate_groups(docs).collect()}
    assert found[0] == (1, 2, False) and found[1] == (1, 2, True) and found[3] == (4, 2, False) and found[8] == (8, 1, True)
    assert exact_duplicates.exact_duplicate_groups(none).count() == 0


def test_repeated_lines(docs, none):
    found = {r.doc_id: (r.text, r.removed_lines) for r in line_duplicates.without_repeated_lines(docs).collect()}
    assert found[0] == (PROSE, []) and found[1] == ("", [0]) and found[3] == (None, []) and found[11] == ("a b c d e f", [0])
    assert found[6] == ("one two", []) and found[7] == ("", [0]) and found[9] == ("é é", [])
    assert line_duplicates.without_repeated_lines(none).count() == 0


def test_short_lines_repeat(spark):
    texts = ["All rights reserved.\n\na b c d\nb a\na b", "a b c\nALL  rights reserved.\n\na b c d e\na b c d\na b\nx", "x\na b c d e\nd c b a"]
    found = {r.doc_id: r.removed_lines for r in line_duplicates.without_repeated_lines(rows(spark, texts)).collect()}
    assert found == {0: [], 1: [1, 4, 5], 2: [0, 1]}


def test_packing(docs, none):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    found = packing.pack_documents(docs, path, capacity=64).collect()
    assert {r.doc_id for r in found} == set(range(13)) and max(r.length for r in found) <= 64
    used = {}
    for r in sorted(found, key=lambda r: (r.sequence_id, r.offset)):
        assert used.get(r.sequence_id, 0) == r.offset
        used[r.sequence_id] = r.offset + r.length
    assert max(used.values()) <= 64 and packing.pack_documents(none, path).count() == 0


def test_languages_and_quality(spark, docs, none, labels):
    texts = [f"the and of {k} with this that" if k % 2 else f"der und die {k} mit nicht ein" for k in range(40)]
    known = spark.createDataFrame([(k, t, "en" if k % 2 else "de") for k, t in enumerate(texts)], "doc_id long, text string, lang string")
    assert all(r.lang_pred == ("en" if r.doc_id % 2 else "de") for r in language.predict_languages(known, known).collect())
    odd = {r.doc_id: (r.lang_pred, r.score) for r in language.predict_languages(docs, known).collect()}
    assert odd[3] == ("und", 0.0) and odd[12] == ("und", 0.0) and len(odd) == 13
    assert language.predict_languages(docs, none).where("lang_pred <> 'und'").count() == 0
    judged = {r.doc_id: r for r in quality.score_quality(docs, labels).collect()}
    assert len(judged) == 13 and judged[0].keep and not judged[3].keep and not judged[10].keep
    assert quality.score_quality(none, labels).count() == 0 and quality.score_quality(docs, labels.limit(0)).count() == 13


def test_mixing_shares_shortages_among_siblings(spark, docs, none):
    leaves = spark.createDataFrame([("d", "en", "a", 10, 1.0), ("d", "en", "b", 100, 1.0), ("d", "fr", "c", 100, 2.0)],
                                   "domain string, lang string, source string, tokens long, weight double")
    budgets = {r.source: round(r.budget, 6) for r in mixing.leaf_budgets(leaves, total=100.0, max_epochs=1).collect()}
    assert budgets == {"a": 10.0, "b": 40.0, "c": 50.0}
    used = mixing.mix_sources(docs).collect()
    assert len(used) == 13 and all(1 <= r.epochs <= mixing.MAX_EPOCHS for r in used)
    assert mixing.mix_sources(none).count() == 0


def test_search_and_token_counts(spark, docs, none):
    vectors = [(0, [1.0, 0.0]), (1, [0.5, 0.5]), (2, [0.5, 0.5]), (3, [float("nan"), 1.0]), (4, None), (5, [None, 1.0]), (6, [-1.0, 0.0])]
    table = spark.createDataFrame(vectors, "vec_id long, embedding array<float>")
    found = vector_search.nearest_vectors(table, table.where("vec_id = 0"), k=2).collect()
    assert sorted(tuple(r) for r in found) == [(0, 1, 1, 32768), (0, 2, 2, 32768)]
    assert vector_search.nearest_vectors(table.limit(0), table).count() == 0
    scores = {"▁": -3.0, "a": -3.0, "b": -3.0, "▁a": -4.0, "ab": -4.0, "▁ab": -9.0}
    assert token_counts.count_tokens(["▁a", "▁ab", "▁abab"], scores) == [1, 2, 3]
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    counts = {r.doc_id: r for r in token_counts.token_counts(docs, vocabulary).collect()}
    assert counts[3].n_tokens == 0 and counts[6].n_words == 2 and counts[0].n_words == counts[1].n_words
    scores = token_counts.zipf_scores(vocabulary)
    for r in docs.where("text is not null").collect():
        words = sorted(token_counts.WORD_START + word for word in re.split(r"[ \t-\r]+", r.text) if word)
        assert counts[r.doc_id].n_tokens == sum(token_counts.count_tokens(words, scores)), r.doc_id
    assert counts[0].n_tokens != counts[1].n_tokens


def test_token_counts_keep_case(spark):
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    texts = ["permission is hereby granted", "PERMISSION IS HEREBY GRANTED"]
    found = {r.doc_id: r.n_tokens for r in token_counts.token_counts(rows(spark, texts), vocabulary).collect()}
    assert found == {0: 5, 1: 10}


def test_archive_audit(spark):
    pages = spark.createDataFrame([(k, f"u{k}", None if k == 3 else "h" * k) for k in range(50)], "page_id long, url string, html string")
    records = archives.archive_records(pages).collect()
    assert re.match(rb"WARC/1\.1\r\n.*\r\n\r\n", bytes(records[0].record), re.S)
    original = spark.createDataFrame(records)
    damaged = spark.createDataFrame([(r.file_no, r.offset, b"?" if k == 5 else bytes(r.record)) for k, r in enumerate(records) if k != 9], original.schema)
    found = {(r.offset, r.problem) for r in archives.audit_copies(original, damaged).collect()}
    assert found == {(records[5].offset, "changed"), (records[9].offset, "missing")}
    assert archives.audit_copies(original, original).count() == 0


def test_stages_take_odd_rows(spark, docs, none, labels, tmp_path):
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    for table in (docs, none):
        for name, stage in corpus_pipeline.STAGES[:-1]:
            assert stage(spark, table, str(tmp_path)).columns == docs.columns, name

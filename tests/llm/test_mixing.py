"""The mix of documents that lack a doc_id. All rows are made up."""

from collections import Counter

import corpus_pipeline
from pricelens.llm import mixing


def test_documents_without_an_id_stay_in_the_mix(spark):
    texts = [(None, "small " * 5, "en", "a"), (None, "large " * 150, "en", "b"), (None, None, None, None)]
    texts += [(k, f"{k} " + "large " * 150, "en", "b") for k in range(20)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, lang string, source string")
    wanted = Counter()
    for r in mixing.mix_sources(docs).collect():
        wanted[r.doc_id, r.source] += r.epochs
    found = Counter((r.doc_id, r.source or "unknown") for r in corpus_pipeline.mix(spark, docs, "").collect())
    assert found == wanted and {source for k, source in found if k is None} == {"a", "b", "unknown"}

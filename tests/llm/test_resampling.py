"""Importance resampling against a plain calculation, on texts that the test makes up."""

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
import xxhash

from pricelens.llm import resampling
from pricelens.llm.xxhash_spans import hash_spans


def features(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lower)
    runs = [" ".join(words[k : k + n]) for n in (1, 2, 3) for k in range(len(words) - n + 1)]
    return len(words), [crc32(run.encode()) % 10_000 for run in runs]


def expected(docs, target):
    found = {doc_id: features(text) for doc_id, text in docs}
    have = Counter(b for _, buckets in found.values() for b in buckets)
    want = Counter(b for text in target for b in features(text)[1])
    s, t = have.total() + 10_000, want.total() + 10_000
    gain = {b: math.floor(1000 * math.log((want[b] + 1) * s / ((n + 1) * t))) for b, n in have.items()}
    rows = {}
    for doc_id, (_, buckets) in found.items():
        h = int(hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in buckets)
        rows[doc_id] = [len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    long = sorted((d for d in rows if found[d][0] >= 20), key=lambda d: (-rows[d][2], d))
    for k, doc_id in enumerate(long[: 5 * len(long) // 100]):
        rows[doc_id][3] = k + 1
    return {doc_id: tuple(row) for doc_id, row in rows.items()}


def test_draw_equals_a_plain_calculation(spark):
    dice = random.Random(3)
    words = ["The", "cat", "É", "dog's", "x1", "日本", "a_b", "run", "y" * 300]
    docs = [(k, " ".join(dice.choices(words, k=dice.randint(0, 60)))) for k in range(300)] + [(900, None), (901, ""), (902, "?! "), (903, "cat " * 40_000)]
    target = ["the CAT x1 run", None, "dog's 日本 run run"]
    frame = spark.createDataFrame([(*d, 1, "x") for d in docs], "doc_id long, text string, rank long, bucket string")
    aims = spark.createDataFrame([(t,) for t in target], "text string")
    found = {r.doc_id: (r.n_features, r.weight, r.score, r["rank"]) for r in resampling.resample(frame, aims).collect()}
    assert found == expected(docs, target)
    assert resampling.resample(frame.limit(0), aims).count() == 0 and resampling.resample(frame, aims.limit(0)).count() == len(docs)


def test_hashes_equal_those_of_the_library():
    data = np.frombuffer(random.Random(1).randbytes(900) + bytes(8), np.uint8)
    begin, length = np.repeat(np.arange(9), 90), np.tile(np.arange(90), 9)
    assert hash_spans(data, begin, length).tolist() == [xxhash.xxh64_intdigest(data[a : a + n].tobytes()) for a, n in zip(begin, length)]

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyho.llm.importance import feature_codes, importance_sample

DOCS = "doc_id long, text string, rank string"  # the last one is an extra column with a clashing name


def _features(text):
    text = re.sub("[A-Z]", lambda c: c[0].lower(), text or "")
    words = re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
    return len(words), words + [f"{a} {b}" for a, b in zip(words, words[1:])]


def _by_hand(docs, target, percent=25, least=20):
    codes = lambda text: [zlib.crc32(f.encode()) % 10000 for f in _features(text)[1]]
    ours, theirs = (Counter(c for text in texts for c in codes(text)) for texts in ([t for _, t in docs], target))
    total, wanted = ours.total() + 10000, theirs.total() + 10000
    gain = {c: math.floor(1000 * math.log((theirs[c] + 1) * total / ((ours[c] + 1) * wanted))) for c in ours}
    rows, able = {}, []
    for doc_id, text in docs:
        found = codes(text)
        weight = sum(gain[c] for c in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows[doc_id] = [len(found), weight, score, None]
        if _features(text)[0] >= least:
            able.append((-score, doc_id))
    for rank, (_, doc_id) in enumerate(sorted(able)[:percent * len(able) // 100], 1):
        rows[doc_id][3] = rank
    return {k: tuple(v) for k, v in rows.items()}


@settings(deadline=None, max_examples=200)
@given(st.lists(st.text(st.sampled_from("aZ09é漢\U0001f600 .\n-"), max_size=40), max_size=6), st.integers(0, 700))
def test_codes_are_checksums_of_words_and_pairs(texts, long):
    texts = texts + ["x" * long + " ab " + "é" * (long // 2)]
    data = [t.encode() for t in texts]
    ends = np.cumsum([len(d) for d in data])
    words, pairs, counts = feature_codes(np.frombuffer(b"".join(data), np.uint8), ends)
    expected = [_features(t) for t in texts]
    assert counts.tolist() == [n for n, _ in expected]
    assert words.tolist() == [zlib.crc32(f.encode()) for n, found in expected for f in found[:n]]
    assert pairs.tolist() == [zlib.crc32(f.encode()) for n, found in expected for f in found[n:]]


def test_odd_rows_match_counting_by_hand(spark):
    rng = random.Random(6)
    words = ["Sun", "moon", "42", "über", "x-ray", "漢字", "a" * 400, "mill", "sea"]
    docs = [(i, " ".join(rng.choices(words, k=rng.randrange(60)))) for i in rng.sample(range(10**6), 200)]
    docs += [(-1, None), (-2, ""), (-3, " .\n"), (-4, "漢" * 50_000 + " sea")]
    target = ["the sun and the moon", "sea mill", None]
    found = importance_sample(spark.createDataFrame([(*d, "x") for d in docs], DOCS).repartition(5),
                              spark.createDataFrame([(t,) for t in target], "text string")).collect()
    assert {r.doc_id: tuple(r[1:]) for r in found} == _by_hand(docs, target) and len(found) == len(docs)


def test_given_documents(spark, data_dir):
    docs, target = (spark.read.parquet(f"{data_dir}/sf0.01/{name}.parquet") for name in ("documents", "benchmark"))
    rows = [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]
    found = {r.doc_id: tuple(r[1:]) for r in importance_sample(docs, target).collect()}
    assert found == _by_hand(rows, [r.text for r in target.collect()])


@pytest.mark.parametrize("rows", [[], [(None, "one two " * 20, "x"), (None, None, "x")]])
def test_nothing_to_draw(spark, rows):
    docs = spark.createDataFrame(rows, DOCS)
    found = importance_sample(docs, docs).collect()
    assert len(found) == len(rows) and all(r["rank"] is None and r.score is None for r in found)


def test_repeated_rows_are_ranked_one_by_one(spark):
    docs = spark.createDataFrame([(1, "one two " * 20, "x")] * 8, DOCS)
    assert sorted(r["rank"] or 0 for r in importance_sample(docs, docs).collect()) == [0] * 6 + [1, 2]

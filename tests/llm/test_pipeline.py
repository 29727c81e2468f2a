import random
import zlib

import numpy as np
import pytest

import corpus_pipeline
from corpus_pipeline import STAGES, benchmark_free, known_language, one_of_each_group, repeats_removed, training_sequences

COLUMNS = ["doc_id", "text", "lang", "row", "content-type", "document"]  # the last three could clash with names used inside
SCHEMA = "doc_id long, text string, lang string, row int, `content-type` string, document string"


def _prose(rng, n):
    return " ".join(rng.choice(["tree", "sun", "moon", "hill", "é"]) + str(rng.randrange(5000)) for _ in range(n))


def _table(spark, texts, lang="en"):
    return spark.createDataFrame([(i, t, lang, i, "a", "b") for i, t in texts], SCHEMA)


def _kept(df):
    assert df.columns == COLUMNS
    return {r.doc_id: r.text for r in df.collect()}


@pytest.mark.parametrize("lang", ["en", None])
def test_texts_without_letters_go_with_and_without_labels(spark, lang):
    docs = _table(spark, [(1, "some words here"), (2, "12 34 !?"), (3, None), (4, ""), (5, "é")], lang)
    assert _kept(known_language(spark, docs, "")).keys() == {1, 5}


def test_one_document_of_each_group_stays(spark):
    text = _prose(random.Random(1), 200)
    docs = _table(spark, [(9, text), (4, text), (7, text + " end"), (7, text + " end"), (5, "alone"), (6, None), (8, "")])
    kept = one_of_each_group(spark, docs, "")
    assert sorted(r.doc_id for r in kept.collect()) == [4, 5, 6, 8] and kept.columns == COLUMNS


def test_repeats_go_and_genuine_replacement_characters_stay(spark):
    rng = random.Random(2)
    passage = "é" * 150
    docs = _table(spark, [(1, f"\ufffd one {passage}"), (2, f"{passage}x two \ufffd"), (3, _prose(rng, 100)), (4, None)])
    kept = _kept(repeats_removed(spark, docs, ""))
    assert kept[1] == "\ufffd one " and kept[2] == "x two \ufffd" and len(kept[3]) > 500 and not kept[4]


def test_no_task_needs_two_python_processes(spark):
    docs = _table(spark, [(1, "some words here")])
    for stage in (known_language, repeats_removed):
        plan = stage(spark, docs, "")._jdf.queryExecution().executedPlan().toString()
        last = plan.split("Exchange")[0]
        assert sum(last.count(step) for step in ("MapInArrow", "EvalPython")) == 1


def test_documents_with_a_benchmark_item_go(spark, scratch):
    rng = random.Random(3)
    item = _prose(rng, 60)
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = _table(spark, [(1, _prose(rng, 90)), (2, f"{_prose(rng, 20)} {item} {_prose(rng, 20)}"), (3, None), (4, "")])
    assert _kept(benchmark_free(spark, docs, scratch)).keys() == {1, 3, 4}


def test_sequences_hold_the_token_ids(spark):
    rng = random.Random(4)
    docs = _table(spark, [(i, _prose(rng, 10 * i)) for i in range(30)] + [(7, "again"), (7, "again"), (None, None)])
    rows = training_sequences(spark, docs, "").collect()
    assert len({(r.sequence_id, r.offset) for r in rows}) == len(rows) and {r.doc_id for r in rows} == {*range(30), None}
    for r in rows:
        assert len(np.frombuffer(r.ids, "<u4")) == r.length and zlib.crc32(r.ids) == r.ids_crc32


def test_all_stages_on_given_and_on_empty_documents(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    result = corpus_pipeline.run(spark, folder)
    assert 0 < result.select("doc_id").distinct().count() < docs.count() and "ids" in result.columns
    for _, stage in STAGES:
        assert stage(spark, docs.limit(0), folder).count() == 0

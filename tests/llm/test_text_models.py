import itertools
import random
import re
from collections import Counter
from math import log10

import numpy as np
from pyspark.sql import functions as F

from tallyho.llm import hidden_markov
from tallyho.llm.decontaminate import benchmark_hits
from tallyho.llm.hidden_markov import Model, expected_counts, log_likelihoods, text_scores
from tallyho.llm.language import predict_languages
from tallyho.llm.quality import RULES, counts, quality_verdicts

LETTERS = {"aa": "abcde", "bb": "fghij", "cc": "klmno"}


def _prose(rng: random.Random, lang: str, n: int) -> str:
    return " ".join("".join(rng.choice(LETTERS[lang]) for _ in range(rng.randrange(2, 8))) for _ in range(n))


def test_languages_of_unseen_and_mixed_texts(spark):
    rng = random.Random(1)
    rows = [(i, _prose(rng, lang, 60), lang, i % 5 > 0) for i, lang in enumerate(list(LETTERS) * 20)]
    rows += [(100, _prose(rng, "aa", 30) + " " + _prose(rng, "bb", 90), None, False), (101, None, "aa", True),
             (102, "12 34 !?", "aa", False), (103, "f", None, False)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score boolean")
    got = {r.document.doc_id: r for r in predict_languages(docs, F.col("score")).collect()}
    assert all(got[i].lang_pred == lang for i, _, lang, known in rows[:60] if not known)
    assert got[100].lang_pred == "bb" and 0.6 < got[100].score < 0.9
    assert (got[101].lang_pred, got[102].lang_pred, got[103].lang_pred) == ("und", "und", "bb")
    assert {r.lang_pred for r in predict_languages(docs, F.lit(False)).collect()} == {"und"}
    assert predict_languages(docs.limit(0), F.lit(True)).count() == 0


def _repeated_by_hand(words: list[str]) -> int:
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    return len({i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)})


def test_counts_equal_a_plain_count():
    rng = random.Random(2)
    for _ in range(200):
        text = "".join(rng.choice(["a ", "b ", "é\n", "#$ ", "\n", "\t", "c d e "]) for _ in range(rng.randrange(40)))
        words = re.findall(r"[^ \t-\r]+", text)
        lines = [line for line in text.split("\n") if line.strip(" \t\r\v\f")]
        assert counts(text, words) == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
                                       sum(line in lines[:i] for i, line in enumerate(lines)), _repeated_by_hand(words))


def test_quality_verdicts_do_not_depend_on_the_order_of_rules(spark):
    rng = random.Random(3)
    clean = " ".join(_prose(rng, "aa", 9).capitalize() + "." for _ in range(12))
    texts = [clean, clean.upper(), " | ".join(clean.split()), "too short", None, "same old words " * 40, clean.replace(" ", "### ")]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, kept int")
    got = {r.doc_id: (r.base_failed, r.kept) for r in quality_verdicts(docs).collect()}
    assert got == {0: (False, True), 1: (False, False), 2: (False, False), 3: (True, False), 4: (True, False),
                   5: (True, False), 6: (False, False)}
    assert len(RULES) > 4 and quality_verdicts(docs.limit(0)).count() == 0


def _small_model() -> Model:
    rng = np.random.default_rng(5)
    norm = lambda a, axis: a / a.sum(axis=axis, keepdims=True)
    return Model(np.arange(3, dtype=np.uint64), np.ones(3, np.int64), norm(rng.random(2), 0), norm(rng.random((2, 2)), 1),
                 norm(rng.random((4, 2)), 0))


def test_recursions_equal_a_sum_over_all_paths():
    model = _small_model()
    texts = [np.array(t) for t in ([0, 3, 1, 1, 2], [2], [1, 0, 3])]
    emitted, likelihoods = np.zeros((4, 2)), []
    for text in texts:
        paths = {}
        for path in itertools.product(range(2), repeat=len(text)):
            p = model.start[path[0]] * model.emits[text[0], path[0]]
            for t in range(1, len(text)):
                p *= model.moves[path[t - 1], path[t]] * model.emits[text[t], path[t]]
            paths[path] = p
        total = sum(paths.values())
        likelihoods.append(log10(total))
        for path, p in paths.items():
            np.add.at(emitted, (text, list(path)), p / total)
    assert np.allclose(log_likelihoods(model, texts), likelihoods)
    start, moved, found = expected_counts(model, texts)
    assert np.allclose(found, emitted, atol=1e-4) and np.isclose(start.sum(), 3, atol=1e-4) and np.isclose(moved.sum(), 6, atol=1e-4)


def test_scores_of_texts(spark):
    rng = random.Random(6)
    vocabulary = {lang: _prose(rng, lang, 40).split() for lang in LETTERS}
    rows = [(i, " ".join(rng.choices(vocabulary[lang], k=50)), i % 5 > 0) for i, lang in enumerate(list(LETTERS) * 30)]
    rows += [(200, None, False), (201, "NEW words here", False), (202, "NEW words here", False), (202, "NEW words here", False)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, known boolean")
    words = lambda text: [*re.findall(r"[^ \t-\r]+", (text or "").lower()), None]
    seen = Counter(w for _, text, known in rows if known for w in words(text))
    total = sum(seen.values())
    for frequent in (2**17, 60):
        got = text_scores(docs, F.col("known"), frequent, states=4).collect()
        assert len(got) == len(rows)
        text_of = {i: text for i, text, _ in rows}
        for r in got:
            tokens = words(text_of[r.doc_id])
            assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(w in seen for w in tokens), total)
            assert abs(r.base_score - sum(log10((seen[w] + 1) / (total + len(seen) + 1)) for w in tokens)) < 1e-6
        held_out = [r for r in got if not r.training and r.doc_id < 200]
        assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)
    assert text_scores(docs.limit(0), F.col("known")).count() == 0


def test_every_training_round_sees_all_texts(spark, monkeypatch):
    seen, learn = [], hidden_markov.baum_welch
    monkeypatch.setattr(hidden_markov, "baum_welch", lambda texts, model: seen.append(texts.count()) or learn(texts, model))
    docs = spark.range(4100).select(F.col("id").alias("doc_id"), F.concat_ws(" ", F.col("id") % 7, F.col("id") % 5).alias("text"))
    text_scores(docs, F.lit(True), states=2)
    assert len(seen) >= 12 and set(seen) == {4100}


def test_benchmark_items_are_found_and_clean_texts_are_not(spark):
    rng = random.Random(7)
    items = [_prose(rng, "aa", n).split() for n in (15, 30, 45, 60)]
    filler = lambda: _prose(rng, "bb", 50).split()
    texts, expected = [], set()
    for i, item in enumerate(items):
        edited = list(item)
        if i:
            edited[-1] = edited[0] = "edited"
        for words in (item, edited, [w.upper() for w in item]):
            expected.add((len(texts), i))
            texts.append("\n".join(filler() + words + filler()))
        texts.append(" ".join(filler() + item[:len(item) // 2] + filler()))
    expected.add((len(texts), 1))
    texts += [" ".join(items[1]), " ".join(filler()), None, ""]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, item_id int")
    benchmark = spark.createDataFrame([(i, " ".join(t), 1) for i, t in enumerate(items)] + [(9, None, 1), (8, "b c", 1)],
                                      "item_id long, text string, doc_id int")
    got = benchmark_hits(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in got} == expected and len(got) == len(expected)
    assert all(r.start_word == (50 if r.doc_id < 16 else 0) for r in got if r.similarity == 1)
    assert benchmark_hits(docs.limit(0), benchmark).count() == benchmark_hits(docs, benchmark.limit(0)).count() == 0

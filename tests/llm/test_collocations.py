import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyho.llm import collocations as module
from tallyho.llm.collocations import add_up, collocations, packed, pairs_of, tiles_of, unpacked, with_neighbours


def _by_hand(rows, longest=4, least=30, covered=80, most=2000):
    counts, totals = Counter(), Counter()
    for text, lang in rows:
        text = re.sub("[A-Z]", lambda c: c[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", text):
            words = re.findall("[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            counts.update((lang or "und", *words[i:i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    found = {}
    candidates = {p: a for p, a in counts.items() if a >= least and len(p) > 2}
    for (lang, *words), a in candidates.items():
        score, cut = min((2000000 * a // (counts[lang, *words[:k]] + counts[lang, *words[k:]]), k) for k in range(1, len(words)))
        inside = lambda long: any(list(long[i:i + len(words)]) == words for i in range(1, len(long) - len(words) + 1))
        if not any(len(long) > len(words) + 1 and long[0] == lang and inside(long) and 100 * n >= covered * a for long, n in candidates.items()):
            found.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), counts[lang, *words[:cut]], counts[lang, *words[cut:]]))
    return [(lang, i, p.decode(), -a, l, r, totals[lang], -score)
            for lang, rows in sorted(found.items()) for i, (score, a, p, l, r) in enumerate(sorted(rows)[:most], 1)]


def _rows():
    rng = random.Random(4)
    words = ["Sea", "of", "green", "é", "stone", "the", "\U0001f600", "old", "mill", "2.5", "it's"]
    texts = []
    for _ in range(300):
        text = " ".join(rng.choices(words, range(11, 0, -1), k=rng.randrange(60)))
        texts.append(text.replace("green é", rng.choice(["green, é", "green\té", "green é", "green\né"])))
    rows = [(t + " sea of green stone" * rng.randrange(3), rng.choice(["en", "en", "fr", None])) for t in texts]
    return rows + rows[:20] + [(None, "en"), ("", None), (" \t\n", "fr"), ("...", "de"), ("the old mill " * 3000, "es")]


@pytest.mark.parametrize("dense,groups", [(2**23, 1), (0, 3)])
def test_matches_counting_by_hand(spark, monkeypatch, dense, groups):
    monkeypatch.setattr(module, "DENSE", dense)
    monkeypatch.setattr(module, "round", lambda _: groups, raising=False)
    rows = _rows()
    df = spark.createDataFrame([(t, lang, 1, "x") for t, lang in rows], "text string, lang string, rank int, phrase string").repartition(5)
    found = sorted(tuple(r) for r in collocations(df, most=40).collect())
    assert found == _by_hand(rows, most=40) and len(found) > 80


def test_tables_without_phrases(spark):
    empty = spark.createDataFrame([], "text string, lang string")
    assert collocations(empty).collect() == []
    assert collocations(spark.createDataFrame([("one two", "en"), (None, None)], "text string, lang string")).collect() == []


def test_given_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    rows = [(r.text, r.lang) for r in docs.select("text", "lang").collect()]
    assert sorted(tuple(r) for r in collocations(docs).collect()) == _by_hand(rows)


def test_tiles_hold_every_pair_once():
    rng = np.random.default_rng(3)
    first, second = (np.int64(2 ** (rng.random(5000) * 30)) for _ in range(2))
    tiles, cells = tiles_of(first, second)
    back = [pairs_of(int(t), np.array([c])) for t, c in zip(tiles, cells)]
    assert [int(b[0][0]) for b in back] == first.tolist() and [int(b[1][0]) for b in back] == second.tolist()
    few = rng.integers(0, 50, 300)
    for size in (50, 2**40):
        assert [a.tolist() for a in add_up(few, None, size)] == [a.tolist() for a in np.unique(few, return_counts=True)]
        assert add_up(few, few, size)[1].sum() == few.sum()


def test_numbers_are_kept_in_few_bytes():
    rng = np.random.default_rng(5)
    for kind in (np.int32, np.int64):
        numbers = np.concatenate([rng.integers(-1, 300, 20000), [2**31 - 1, -2**31]]).astype(kind)
        assert unpacked(packed(numbers), kind).tolist() == numbers.tolist() and len(packed(numbers)) < 1.5 * len(numbers)
        assert unpacked(packed(numbers[:0]), kind).tolist() == []


def test_a_chunk_has_few_tiles():
    first, second = (np.repeat(np.arange(0, 200_000, 500), 400), np.tile(np.arange(0, 200_000, 500), 400))
    assert len(np.unique(tiles_of(first, second)[0])) < 200


@pytest.mark.parametrize("units,left", [
    ([], []), ([3], []), ([-1, -1], []), ([3, 4], [3, 4]), ([3, -1, 4, 5, -1, -1, 6, 7, 8, -1, 9], [4, 5, -1, 6, 7, 8, -1])])
def test_units_without_neighbours_are_dropped(units, left):
    assert with_neighbours(np.array(units, np.int32)).tolist() == left

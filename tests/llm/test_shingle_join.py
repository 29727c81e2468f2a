import random
import re
from pathlib import Path

import numpy as np

from tallyho.llm.components import connected_components
from tallyho.llm.shingle_join import link_texts, may_link, similar_groups, sketch
from tallyho.session import shared_folder


def _by_hand(rows: list[tuple[int, str | None]], percent: int = 80) -> list[tuple[int, int, int]]:
    sets = []
    for _, text in rows:
        words = re.findall(r"[^ \t-\r]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {g: min(rows[i][0] for i in range(len(rows)) if group[i] == g) for g in group}
    return [(rows[i][0], len(sets[i]), least[group[i]]) for i in range(len(rows))]


def _rows() -> list[tuple[int, str | None]]:
    rng = random.Random(3)
    prose = lambda n: [rng.choice(["tree", "Sun", "moon", "rain", "é", "hill"]) + str(rng.randrange(60)) for _ in range(n)]
    passage = prose(40)
    texts = [" ".join(prose(rng.randrange(3, 120)) + passage + prose(20)) for _ in range(40)]
    for _ in range(6):
        base = prose(rng.randrange(30, 300))
        for _ in range(8):
            copy = list(base)
            for _ in range(rng.randrange(0, max(2, len(base) // 25))):
                copy[rng.randrange(len(copy))] = "edit" + str(rng.randrange(10**6))
            texts.append("\n".join(copy))
    texts += [None, "", " \t\n", "one two", "ONE two", "one two three", texts[50].upper(), texts[50]]
    ids = rng.sample(range(1000), len(texts))
    return list(zip(ids, texts))


def test_equals_a_comparison_of_all_pairs(spark):
    rows = _rows()
    docs = spark.createDataFrame([(*r, 7) for r in rows], "doc_id long, text string, band int").repartition(4)
    expected = sorted(_by_hand(rows))
    assert sorted(map(tuple, similar_groups(docs).drop("row").collect())) == expected
    assert sorted(map(tuple, similar_groups(docs, part_size=3).drop("row").collect())) == expected


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, "a b c d e f"), (5, "a b c d e f"), (5, "q r s"), (3, "q r s"), (9, None)],
                                 "doc_id long, text string")
    assert sorted(map(tuple, similar_groups(docs).drop("row").collect()), key=repr) == [
        (3, 1, 3), (5, 1, 3), (5, 2, 3), (9, 0, 9), (None, 2, None)]
    assert similar_groups(docs.limit(0)).count() == 0


def test_short_near_copies_among_many_longer_texts_with_their_passage(spark):
    rng = random.Random(0)
    prose = lambda n: " ".join(f"word{rng.randrange(10**6)}" for _ in range(n))
    passage = prose(100)
    texts = [f"{prose(55)} {passage} {prose(55)}" for _ in range(3000)] + [f"{passage} {prose(12)}" for _ in range(2)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    got = {r.doc_id: r.component_id for r in similar_groups(docs).collect()}
    assert got == {i: min(i, 3000) for i in range(len(texts))}


def test_stores_little_beside_the_texts(spark):
    rng = random.Random(2)
    texts = [" ".join(str(rng.randrange(10**6)) for _ in range(1000)) for _ in range(400)]
    files = lambda: set(Path(shared_folder(spark).removeprefix("file:")).rglob("*.parquet"))
    before = files()
    groups = similar_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4))
    assert groups.where("doc_id = component_id").count() == len(texts)
    assert sum(f.stat().st_size for f in files() - before) < 0.1 * sum(map(len, texts))


def test_texts_that_only_share_a_few_words_are_not_compared(spark):
    rng = random.Random(5)
    prose = lambda n: " ".join(str(rng.randrange(10**6)) for _ in range(n))
    shared = [prose(5) for _ in range(301)]
    texts = [f"{a} {prose(100)} {b}" for a, b in zip(shared, shared[1:])]
    texts.append(texts[7] + " end")
    places = lambda: set(Path(shared_folder(spark).removeprefix("file:")).glob("tallyho-runs/places-*"))
    before = places()
    groups = similar_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4))
    assert {r.doc_id: r.component_id for r in groups.collect()} == {**{i: i for i in range(300)}, 300: 7}
    assert spark.read.parquet(*map(str, places() - before)).select("row").distinct().count() == 2


def test_sketches_rule_out_no_link():
    rng = np.random.default_rng(6)
    some = lambda n: rng.integers(0, 2**64, n, np.uint64)
    for size in (1, 5, 63, 64, 65, 129, 1000):
        for common in range(size // 2, size + 1, max(1, size // 40)):
            core = some(common)
            a, b = (np.unique(np.concatenate([core, some(size - common)])) for _ in range(2))
            possible = may_link((len(a), len(b)), (sketch(a), sketch(b)), 80)
            assert possible or 100 * common < 80 * (len(a) + len(b) - common)
    assert not may_link((500, 500), (sketch(some(500)), sketch(some(500))), 80)


def test_search_links_what_the_threshold_admits():
    rng = np.random.default_rng(1)
    sets = [np.unique(rng.integers(0, 40, 30).astype(np.uint64)) for _ in range(60)]
    first = link_texts(sets, 70)
    for i, a in enumerate(sets):
        for j, b in enumerate(sets):
            shared = len(np.intersect1d(a, b))
            if 100 * shared >= 70 * (len(a) + len(b) - shared):
                assert first[i] == first[j]


def test_components_of_a_chain_a_star_and_a_loop(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 140)] + [(7000, 7000), (None, 3), (60, 61), (61, 60)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a long, b long"), "a", "b").collect()))
    assert got == {**{i: 1 for i in range(1, 41)}, **{i: 100 for i in range(100, 140)}, 60: 60, 61: 60}

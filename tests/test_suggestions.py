"""Suggested links, compared with chains counted in plain Python."""

import random
from collections import Counter, defaultdict
from time import monotonic

from tallyho.operators.graph import link_suggestions


def _by_hand(known, edges, k):
    links = defaultdict(set)
    for src, dst in edges:
        if src != dst:
            links[src].add(dst)
    found = []
    for vertex in known:
        common = Counter(end for via in links[vertex] for end in links[via] if end in known and end != vertex and end not in links[vertex])
        best = sorted(common.items(), key=lambda item: (-item[1], item[0]))[:k]
        found += [(vertex, rank, end, n) for rank, (end, n) in enumerate(best, 1)]
    return sorted(found)


def test_chains_through_hubs_and_others(spark):
    rng = random.Random(4)
    edges = [(rng.randrange(60), rng.randrange(60)) for _ in range(150)]
    for hub in (100, 101, 102, 3):
        edges += [(v, hub) for v in rng.sample(range(60), 35)] + [(hub, v) for v in rng.sample(range(60), 40)]
    known = set(range(50)) | {100, 101}
    got = link_suggestions(spark.createDataFrame([(v,) for v in known], "id long"), spark.createDataFrame(edges * 2, "src long, dst long"), 5)
    assert sorted(map(tuple, got.collect())) == _by_hand(known, edges, 5)


def test_a_hub_costs_no_more_than_its_links(spark):
    n = 30_000
    ids = spark.range(2 * n + 1)
    edges = spark.range(1, n + 1).selectExpr("id as src", "0L as dst").union(spark.range(n + 1, 2 * n + 1).selectExpr("0L", "id"))
    begun = monotonic()
    got = link_suggestions(ids, edges).groupBy("rank", "suggested_id", "common").count().collect()
    assert sorted(map(tuple, got)) == [(i, n + i, 1, n) for i in range(1, 11)]
    assert monotonic() - begun < 60  # 900 million chains pass the hub

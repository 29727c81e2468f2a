import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyho.llm import nearest
from tallyho.llm.nearest import nearest_cells, nearest_vectors

SCHEMA = "vec_id long, embedding array<float>, score string"  # the last one is an extra column with a clashing name


def _brute(ids, vectors, queries, k):
    found = {}
    for q in queries:
        apart = np.sqrt(((vectors - vectors[ids.index(q)]) ** 2).sum(axis=1))
        found[q] = sorted((d, i) for d, i in zip(apart.tolist(), ids) if i != q)[:k]
    return found


def _found(df):
    found = {}
    for r in sorted(df.collect(), key=lambda r: (r.query_id, r["rank"])):
        found.setdefault(r.query_id, []).append((r.score, r.vec_id))
        assert r["rank"] == len(found[r.query_id])
    return found


def test_a_full_search_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(nearest, "BLOCK_BYTES", 8 * 6 * 50)  # many small blocks, and cells that fill several
    rng = np.random.default_rng(1)
    vectors = np.float32(rng.normal(size=(400, 6)))
    vectors[100:230] = vectors[100]  # a third of all rows hold one vector
    ids = rng.permutation(1000)[:400].tolist()
    rows = [(i, v.tolist(), "x") for i, v in zip(ids, vectors)]
    odd = [(5000, None, "x"), (5010, [0.0] * 6, "x"), (5020, [1.0, None, 1.0, 1.0, 1.0, 1.0], "x"), (None, [1.0] * 6, "x"),
           (5030, [float("nan")] * 6, "x"), (5040, [float("inf")] * 6, "x"), (5050, [1.0, 2.0], "x"), (5060, [], "x")]
    df = spark.createDataFrame(rows + rows[:50] + odd, SCHEMA).repartition(7)
    found = _found(nearest_vectors(df, F.col("vec_id") % 10 == 0, k=7, recall=1.0))
    expected = _brute(ids, vectors.astype(np.float64), [i for i in ids if i % 10 == 0], 7)
    assert found.keys() == expected.keys()
    for q in expected:
        assert [i for _, i in found[q]] == [i for _, i in expected[q]]
        assert np.allclose([d for d, _ in found[q]], [d for d, _ in expected[q]], rtol=1e-12)


def test_recall_on_the_given_embeddings(spark, data_dir):
    df = spark.read.parquet(f"{data_dir}/sf0.1/embeddings.parquet")
    found = _found(nearest_vectors(df, F.col("vec_id") % 100 == 0))
    rows = [(r.vec_id, r.embedding) for r in df.collect() if r.embedding]
    ids, vectors = [i for i, _ in rows], np.array([v for _, v in rows])
    expected = _brute(ids, vectors, [i for i in ids if i % 100 == 0], 10)
    hits = sum(len({i for _, i in found[q]} & {i for _, i in expected[q]}) for q in expected)
    assert hits >= 0.9 * sum(map(len, expected.values()))


@pytest.mark.parametrize("count", [0, 1, 2, 5])
def test_few_vectors_give_all_others(spark, count):
    df = spark.createDataFrame([(i, [1.0, float(i)], "x") for i in range(count)], SCHEMA)
    found = _found(nearest_vectors(df, F.lit(True)))
    assert {q: [i for _, i in f] for q, f in found.items()} == {
        q: sorted((i for i in range(count) if i != q), key=lambda i: (abs(i - q), i)) for q in range(count) if count > 1}


def test_cells_come_by_rising_sum():
    rng = np.random.default_rng(2)
    first, second = rng.random(9), rng.random(9)
    weights = rng.integers(0, 3, 81)
    cells, reach = nearest_cells(first, second, weights, 20)
    sums = (first[:, None] + second).ravel()
    order = [c for c in np.argsort(sums) if weights[c]]
    assert cells == order[:len(cells)] and reach == sums[cells[-1]]
    assert weights[cells].sum() >= 20 > weights[cells[:-1]].sum()

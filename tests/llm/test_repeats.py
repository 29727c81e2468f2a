import random

import pytest

from tallyho.llm.repeats import without_repeats


def _by_hand(texts: list[str], length: int) -> list[tuple[bytes, int, int]]:
    data = [t.encode() for t in texts]
    seen: dict[bytes, int] = {}
    for d in data:
        for i in range(len(d) - length + 1):
            seen[d[i:i + length]] = seen.get(d[i:i + length], 0) + 1
    out = []
    for d in data:
        gone = [False] * len(d)
        for i in range(len(d) - length + 1):
            if seen[d[i:i + length]] > 1:
                gone[i:i + length] = [True] * length
        kept = bytes(b for b, g in zip(d, gone) if not g)
        out.append((kept, sum(gone), sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))))
    return out


def _texts() -> list[str]:
    rng = random.Random(5)
    prose = lambda n: "".join(rng.choice("abcdeé \n") for _ in range(n))
    shared, copy = prose(90), prose(300)
    texts = [prose(rng.randrange(0, 400)) for _ in range(40)]
    texts += [prose(rng.randrange(60)) + shared[rng.randrange(30):] + prose(rng.randrange(60)) for _ in range(25)]
    texts += [copy] * 4 + [copy[:140] + "#" + copy[141:], copy[10:180], "ab" * 300, "a" * 500, "a" * 39, "", shared[:40] * 3]
    return texts


@pytest.mark.parametrize("crowd", [50_000, 3])
def test_equals_a_search_of_every_window(spark, crowd):
    texts = _texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, kept string")
    rows = without_repeats(docs.repartition(3), 40, crowd).orderBy("document.doc_id").collect()
    assert [(bytes(r.kept), r.n_removed, r.n_spans) for r in rows] == _by_hand(texts, 40)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (1, "b" * 30), (None, "c" * 45), (2, "xyz" * 20), (2, "xyz" * 20)],
                                 "doc_id long, text string")
    rows = sorted((r.document.doc_id or 0, bytes(r.kept), r.n_spans) for r in without_repeats(docs, 40).collect())
    assert rows == [(0, b"", 1), (1, b"", 0), (1, b"b" * 30, 0), (2, b"", 1), (2, b"", 1)]
    assert without_repeats(docs.limit(0), 40).count() == 0

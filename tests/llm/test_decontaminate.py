import random
import re
from collections import Counter
from math import log

from tallyho.llm.decontaminate import  benchmark_hits


def _shingles(text):
    words = re.split(r"[ \t-\r]+", (text or "").lower().strip(" \t\n\x0b\f\r"))
    return [tuple(words[i:i + 5]) for i in range(len(words) - 4)], len(words)


def _by_hand(docs, items, least=0.8):
    """Every window that starts with a shingle of an item of the window's length, compared with every such item."""
    sets = {i: (Counter(_shingles(t)[0]), _shingles(t)[1]) for i, t in items if _shingles(t)[0]}
    holders = Counter(s for c, _ in sets.values() for s in c)
    known = {(n, s) for c, n in sets.values() for s in c}
    total = lambda c: sum(n / (1 + log(max(1, holders[s]))) for s, n in c.items())
    found = {}
    for doc_id, text in docs:
        ours, _ = _shingles(text)
        for item, (theirs, n_words) in sets.items():
            for start in (i for i, s in enumerate(ours) if (n_words, s) in known):
                window = Counter(ours[start:start + n_words - 4])
                if len(window & theirs) and total(window & theirs) / total(window | theirs) >= least - 1e-9:
                    similarity = total(window & theirs) / total(window | theirs)
                    found[doc_id, item] = max(found.get((doc_id, item), (0, 0)), (round(similarity, 9), -start))
    return {k: (-start, similarity) for k, (similarity, start) in found.items()}


def test_equals_brute_force_with_edits_and_swapped_halves(spark):
    rng = random.Random(9)
    prose = lambda n: [rng.choice(["tree", "Sun", "moon", "é", "hill"]) + str(rng.randrange(80)) for _ in range(n)]
    common = prose(12)  # a phrase that many items begin with
    items = [(i, " ".join((common if i % 2 else []) + prose(rng.choice([8, 40, 120])))) for i in range(24)]
    items += [(100, "too short to tell"), (101, None), (102, items[3][1]), (103, "ten ten ten ten " * 20)]
    docs = [(i, " ".join(prose(150))) for i in range(20)]
    for _, item in items[:24]:
        words = item.split()
        half = len(words) // 2
        edited = [w if rng.random() > 0.02 else "edited" for w in words]
        for passage in (words, words[half:] + words[:half], edited, words[:len(words) * 7 // 10]):
            docs.append((len(docs), " ".join(prose(rng.randrange(30)) + passage + prose(rng.randrange(30))).upper()))
    docs += [(900, None), (901, ""), (902, items[5][1]), (903, "ten " * 3000)]
    table = spark.createDataFrame([(*d, "x") for d in docs + docs[40:44]], "doc_id long, text string, similarity string")
    benchmark = spark.createDataFrame([(*i, 1) for i in items + items[:3]], "item_id long, text string, row int")
    rows = benchmark_hits(table.repartition(5), benchmark).collect()
    found = {(r.doc_id, r.item_id): (r.start_word, round(r.similarity, 9)) for r in rows}
    assert found == _by_hand(docs, items) and len(rows) == len(found) > 50

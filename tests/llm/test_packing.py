import os
import random

from tokenizers import Tokenizer

from tallyho.llm.packing import best_fit, crossover, evolve, packed


def _fits(bins, lengths, capacity):
    assert sorted(i for held in bins for i in held) == list(range(len(lengths)))
    assert all(0 < sum(lengths[i] for i in held) <= capacity for held in bins)


def test_crossover_keeps_every_piece_once():
    rng = random.Random(2)
    lengths = [rng.randrange(1, 60) for _ in range(300)]
    one = best_fit(list(range(300)), lengths, 100, [])
    other = best_fit(list(range(200, 300)), lengths, 100, best_fit(list(range(200)), lengths, 100, []))
    for _ in range(20):
        _fits(crossover(one, other, lengths, 100, rng), lengths, 100)


def test_evolution_beats_best_fit():
    # Best-fit decreasing needs a third bin here; two suffice.
    lengths = [44, 24, 24, 22, 21, 17, 8, 8, 6, 6] + [10, 10]
    found = evolve(lengths, [], 100, seed=1, generations=400)
    _fits(found, lengths, 100)
    assert len(found) == 2


def test_packs_every_piece_without_gaps(spark):
    path = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    rng = random.Random(4)
    texts = [" ".join(rng.choice(["sun", "rain", "unfathomable", "x,"]) for _ in range(rng.randrange(0, 90))) for _ in range(200)]
    texts += [None, "", "word " * 700, texts[0]]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, piece int")
    plain = Tokenizer.from_file(path)
    sizes = {i: len(plain.encode(t or "", add_special_tokens=False).ids) + 1 for i, t in enumerate(texts)}
    for island_size in (20_000, 50):
        rows = packed(docs, path, capacity=256, island_size=island_size).collect()
        pieces, sequences = {}, {}
        for r in rows:
            pieces.setdefault(r.doc_id, []).append((r.piece, r.start, r.length))
            sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        for i, size in sizes.items():
            assert sorted(pieces[i]) == [(k, s, min(256, size - s)) for k, s in enumerate(range(0, size, 256))]
        for places in sequences.values():
            at = 0
            for offset, length in sorted(places):
                assert offset == at
                at += length
            assert at <= 256
        assert len(sequences) <= sum(sizes.values()) / 256 + 2


def test_odd_rows(spark):
    path = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    docs = spark.createDataFrame([(None, "a"), (1, "b"), (1, "b"), (1, None)], "doc_id long, text string")
    rows = packed(docs, path).collect()
    assert sorted((r.doc_id or 0, r.length) for r in rows) == [(0, 2), (1, 1), (1, 2), (1, 2)]
    assert packed(docs.limit(0), path).count() == 0

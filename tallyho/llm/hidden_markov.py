"""Hidden Markov language model over words: trained by Baum-Welch over the cluster, scored by the forward recursion.

Frequent words have emission probabilities of their own in every latent state. All other words share one symbol, and
a word's share of it follows from its exact count in the training corpus, which is joined in per document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyho.llm.fingerprints import text_words
from tallyho.llm.scratch import row_key, stored, text_or_empty

END = np.uint64(0xE0D)  # stands for the end of a text among the words' fingerprints
SEGMENT, AT_ONCE = 128, 2048
FREQUENT, STATES = 2**17, 8
LEAST_ROUNDS, SETTLED = 12, 0.01  # training ends once a round gains less than this log-likelihood a word


@dataclass
class Model:
    """``words``: sorted fingerprints of the frequent words, ``counts``: theirs. The last symbol is any other word."""

    words: np.ndarray
    counts: np.ndarray
    start: np.ndarray
    moves: np.ndarray
    emits: np.ndarray

    def symbols(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Symbol and fingerprint of every word of each text and of its end."""
        for codes, at, sizes in text_words(texts):
            codes = np.append(codes, END)
            known = np.full(len(codes), len(self.words))
            if len(self.words):
                spot = np.minimum(np.searchsorted(self.words, codes), len(self.words) - 1)
                known = np.where(self.words[spot] == codes, spot, known)
            at = np.insert(at, np.cumsum(sizes), len(codes) - 1)
            upto = np.cumsum(sizes + 1)[:-1]
            yield from zip(np.split(known[at], upto), np.split(codes[at], upto))


def forward_backward(model: Model, segments: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
    """Expected starts by state, moves between states, emissions by symbol and state, and the log-likelihood."""
    states = len(model.start)
    length, width = max(map(len, segments)), len(segments)
    symbols = np.full((length, width), len(model.emits), np.int64)  # one past the last symbol: padding
    for i, segment in enumerate(segments):
        symbols[:len(segment), i] = segment
    table = np.vstack([model.emits, np.ones(states)]).astype(np.float32)
    moves, one = model.moves.astype(np.float32), np.ones((states, 1), np.float32)
    ahead = np.empty((length, width, states), np.float32)
    scale = np.empty((length, width, 1), np.float32)
    now = np.tile(model.start.astype(np.float32), (width, 1))
    for t in range(length):
        now = (now if t == 0 else now @ moves) * table.take(symbols[t], 0)
        scale[t] = 1 / (now @ one + 1e-35)
        now *= scale[t]
        ahead[t] = now
    back = np.ones((width, states), np.float32)
    moved = np.zeros((states, states))
    padded = (symbols == len(model.emits)).any(axis=1)
    for t in range(length - 1, 0, -1):
        after = table.take(symbols[t], 0) * back * scale[t]
        moved += (ahead[t - 1].T @ (after * (symbols[t] < len(model.emits))[:, None] if padded[t] else after)) * moves
        back = after @ moves.T
        ahead[t - 1] *= back
    ahead /= ahead @ one + 1e-35
    flat = symbols.ravel()
    emitted = np.stack([np.bincount(flat, ahead[:, :, k].ravel(), len(model.emits) + 1)[:-1] for k in range(states)], 1)
    return ahead[0].sum(axis=0), moved, emitted, -float(np.log(scale).sum(dtype=np.float64))


def expected_counts(model: Model, segments: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Expected starts by state, moves between states, and emissions by symbol and state."""
    return forward_backward(model, segments)[:3]


def _encode(model: Model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                texts = [symbols for symbols, _ in model.symbols(batch.column("text"))]
                ends = np.cumsum([0, *map(len, texts)])
                yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(
                    pa.array(ends, pa.int32()), pa.array(np.concatenate(texts), pa.int32()))], names=["symbols"])
    return run


def _expect(model: Model):
    model = Model(model.words[:0], model.counts[:0], model.start, model.moves, model.emits.astype(np.float32))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        states = len(model.start)
        total = np.zeros((len(model.emits) + states + 2, states))
        waiting: list[np.ndarray] = []

        def add(segments: list[np.ndarray]) -> None:
            for part, found in zip(
                    (total[-2:-1], total[-2 - states:-2], total[:-2 - states], total[-1:, :1]), forward_backward(model, segments)):
                part += found

        for batch in batches:
            texts = batch.column("symbols")
            upto = np.cumsum(pc.list_value_length(texts).to_numpy())[:-1]
            for symbols in np.split(texts.flatten().to_numpy(), upto):
                waiting += [symbols[at:at + SEGMENT] for at in range(0, len(symbols), SEGMENT)]
                while len(waiting) >= AT_ONCE:
                    add(waiting[:AT_ONCE])
                    del waiting[:AT_ONCE]
        if waiting:
            add(waiting)
        used = np.flatnonzero(total.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(used), *(pa.array(total[used, k]) for k in range(states))],
                                         names=["line", *(f"s{k}" for k in range(states))])
    return run


def baum_welch(texts: DataFrame, model: Model) -> tuple[Model, float]:
    """One round over all of ``texts``, and the log-likelihood it began with. Counts are summed over the cluster, so the driver gets one row per symbol at most."""
    states = len(model.start)
    names = [f"s{k}" for k in range(states)]
    rows = texts.select("symbols").mapInArrow(_expect(model), "line long, " + ", ".join(f"{n} double" for n in names)).groupBy(
        "line").agg(*(F.sum(n).alias(n) for n in names)).toArrow()
    total = np.zeros((len(model.emits) + states + 2, states))
    total[rows["line"].to_numpy()] = np.column_stack([rows[n].to_numpy() for n in names])
    emitted, moved, start = total[:-2 - states], total[-2 - states:-2], total[-2]
    overall = emitted.sum(axis=1, keepdims=True) + 0.5
    emitted = emitted + 100 * overall / overall.sum()
    moved, start = moved + 0.1, start + 0.1
    return Model(model.words, model.counts, start / start.sum(), moved / moved.sum(axis=1, keepdims=True),
                 emitted / emitted.sum(axis=0)), float(total[-1, 0])


def log_likelihoods(model: Model, texts: list[np.ndarray]) -> np.ndarray:
    """Exact log10 probability of each symbol sequence, by the scaled forward recursion over all of them at once."""
    sizes = np.array([len(t) for t in texts])
    order = np.argsort(-sizes, kind="stable")
    symbols = np.concatenate([texts[i] for i in order])
    first = np.cumsum(sizes[order]) - sizes[order]
    running = np.searchsorted(-sizes[order], -np.arange(sizes.max()), "left")
    total, one = np.zeros(len(texts)), np.ones(len(model.start))
    now = np.broadcast_to(model.start, (len(texts), len(model.start)))
    for t, count in enumerate(running):
        now = now[:count] if t == 0 else now[:count] @ model.moves
        now = now * model.emits.take(symbols[first[:count] + t], 0)
        scale = now @ one
        total[:count] += np.log10(scale)
        now /= scale[:, None]
    result = np.empty(len(texts))
    result[order] = total
    return result


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for codes, at, sizes in text_words(batch.column("text")):
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.append(codes, END).view(np.int64)), pa.array(np.append(np.bincount(at, minlength=len(codes)), len(sizes)))],
                names=["word", "n"])


def _score(model: Model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gain = np.log10(np.append(model.counts, 0) + 1.0)
        for batch in batches:
            if not batch.num_rows:
                continue
            pairs = list(model.symbols(batch.column("text")))
            sequences = [symbols for symbols, _ in pairs]
            other = [codes[symbols == len(model.words)].view(np.int64) for symbols, codes in pairs]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("row"), batch.column("training"),
                 pa.array([len(s) for s in sequences], pa.int64()), pa.array([gain[s].sum() for s in sequences], pa.float64()),
                 pa.array(log_likelihoods(model, sequences)), pa.array(other, pa.list_(pa.int64()))],
                names=["doc_id", "row", "training", "n_tokens", "gain", "likelihood", "other"])
    return run


def frequent_words(counts: DataFrame, most: int) -> tuple[np.ndarray, np.ndarray]:
    """At most ``most`` words: all those above the lowest count that keeps to this bound. Sorted by fingerprint."""
    levels = sorted(map(tuple, counts.groupBy("n").count().collect()), reverse=True)
    within = [n for (n, _), total in zip(levels, np.cumsum([c for _, c in levels])) if total <= most]
    rows = counts.where(F.col("n") >= (within[-1] if within else 2**62)).toPandas()
    words = rows["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(words)
    return words[order], rows["n"].to_numpy(np.int64)[order]


def text_scores(docs: DataFrame, training: Column, frequent: int = FREQUENT, states: int = STATES) -> DataFrame:
    """Log10 probabilities of every whole text under the model and under single-word counts.

    Words are runs of characters other than ASCII white space, A to Z lower-cased, and each text ends with an end token.
    Both models learn from all rows where ``training`` holds. Every Baum-Welch round goes over all of them, at least
    ``LEAST_ROUNDS`` times and until the likelihood settles. Returns ``doc_id``, ``training``, ``n_tokens``, ``n_known`` (tokens
    seen in training), ``train_tokens``, ``base_score`` (add-one smoothed counts) and ``score``. ``docs`` needs
    ``doc_id`` (integer) and ``text``; other columns are ignored. A null text counts as empty, that is, an end only.
    Rows that repeat are scored alike, and an empty table gives an empty result.
    """
    texts = docs.select(docs["doc_id"].cast("long").alias("doc_id"), row_key(docs).alias("row"),
                        F.coalesce(training, F.lit(False)).alias("training"), text_or_empty(docs).alias("text"))
    known = texts.where("training")
    counts = stored(known.select("text").mapInArrow(_count_words, "word long, n long").groupBy("word").agg(
        F.sum("n").alias("n")), "word-counts")
    n_tokens, n_words = counts.select(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    words, times = frequent_words(counts, frequent)
    rng = np.random.default_rng(7)
    emits = np.append(times, n_tokens - times.sum() + 1.0)[:, None] * rng.uniform(0.5, 1.5, (len(times) + 1, states))
    moves = np.full((states, states), 0.3 / states) + 0.7 * np.eye(states)
    model = Model(words, times, np.full(states, 1 / states), moves, emits / emits.sum(axis=0))
    if n_tokens:
        encoded = stored(known.select("text").mapInArrow(_encode(model), "symbols array<int>"), "symbols")
        rounds, before, now = 0, -np.inf, -np.inf
        while rounds < LEAST_ROUNDS or now - before >= SETTLED * n_tokens:
            before = now
            model, now = baum_welch(encoded, model)
            rounds += 1

    scored = stored(texts.mapInArrow(
        _score(model), "doc_id long, row long, training boolean, n_tokens long, gain double, likelihood double,"
                       "other array<long>"), "scored")
    rest = scored.select("row", F.explode("other").alias("word")).join(counts, "word", "left").groupBy("row").agg(
        F.sum(F.log10(F.coalesce("n", F.lit(0)) + 1)).alias("rest_gain"), F.count_if(F.col("n").isNull()).alias("unknown"))
    copies = scored.groupBy("row").agg(F.count(F.lit(1)).alias("copies")).where("copies > 1")
    rest = rest.join(copies, "row", "left").select(
        "row", (F.col("rest_gain") / F.coalesce("copies", F.lit(1))).alias("rest_gain"),
        F.expr("unknown div coalesce(copies, 1)").alias("unknown"))
    rest_gain = F.coalesce("rest_gain", F.lit(0.0))
    others = float(n_tokens - times.sum() + n_words - len(words) + 1)
    return scored.withColumn("n_other", F.size("other")).drop("other").join(rest, "row", "left").select(
        "doc_id", "training", "n_tokens", (F.col("n_tokens") - F.coalesce("unknown", F.lit(0))).alias("n_known"),
        F.lit(n_tokens).cast("long").alias("train_tokens"),
        (F.col("gain") + rest_gain - F.col("n_tokens") * float(np.log10(n_tokens + n_words + 1.0))).alias("base_score"),
        (F.col("likelihood") + rest_gain - F.col("n_other") * float(np.log10(others))).alias("score"))

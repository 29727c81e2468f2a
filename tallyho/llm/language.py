"""Language identification of texts that may mix languages, by expectation-maximisation over n-gram likelihoods."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyho.llm.scratch import text_or_empty

BUCKETS = 2**15
BLOCK = 48
_STEP = np.uint32(0x9E3779B1)


def gram_buckets(text: str) -> np.ndarray:
    """A bucket for the three letters up to each character; runs of other characters count as a gap."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), "<u4")
    table = np.array([ord(c) if c.isalpha() else 32 for c in map(chr, range(0x250))], np.uint32)
    codes = np.where(codes < 0x250, table[np.minimum(codes, 0x24F)], codes)
    codes = codes[np.concatenate([[True], (codes[1:] != 32) | (codes[:-1] != 32)])] if len(codes) else codes
    codes = np.concatenate([np.array([32, 32], np.uint32), codes])
    mixed = (codes[:-2] * _STEP + codes[1:-1]) * _STEP + codes[2:]
    return ((mixed * _STEP) >> np.uint32(17)).astype(np.int64)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: dict[str, np.ndarray] = {}
    for batch in batches:
        for text, lang in zip(batch.column("text").to_pylist(), batch.column("lang").to_pylist()):
            total.setdefault(lang, np.zeros(BUCKETS, np.int64))
            total[lang] += np.bincount(gram_buckets(text), minlength=BUCKETS)
    for lang, counts in total.items():
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(used), pa.string()), pa.array(used), pa.array(counts[used])],
                                         names=["lang", "bucket", "n"])


def learn_languages(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages and, per n-gram bucket and language, the log-likelihood, from every text with a ``lang``.

    The counts are summed over the cluster; the driver receives at most ``BUCKETS`` numbers for each language.
    """
    rows = labelled.where(F.col("lang").isNotNull()).select("text", "lang").mapInArrow(
        _count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    langs = sorted(rows["lang"].unique())
    counts = np.full((BUCKETS, len(langs)), 0.5)
    np.add.at(counts, (rows["bucket"].to_numpy(np.int64), rows["lang"].map(langs.index).to_numpy(np.int64)), rows["n"].to_numpy())
    return langs, np.log(counts / counts.sum(axis=0)).astype(np.float32)


def mixtures(scores: np.ndarray, text_of: np.ndarray, n_texts: int, rounds: int = 12) -> np.ndarray:
    """Each text's language proportions, from the log-likelihoods of its blocks (in order of ``text_of``).

    Expectation-maximisation runs for the best language of each text, then for its best two, and so on. A text's set grows
    as long as a further language raises the log-likelihood by more than half the log of the number of blocks, plus 3.
    """
    n_langs = scores.shape[1]
    first = np.searchsorted(text_of, np.arange(n_texts))
    blocks = np.diff(np.append(first, len(text_of)))
    top = scores.max(axis=1, keepdims=True)
    likely = np.exp(scores - top)

    def fit(share: np.ndarray, likely: np.ndarray = likely, top: np.ndarray = top, text_of: np.ndarray = text_of,
            first: np.ndarray = first, blocks: np.ndarray = blocks) -> tuple[np.ndarray, np.ndarray]:
        for _ in range(rounds):
            part = likely * share[text_of]
            part /= part.sum(axis=1, keepdims=True) + 1e-300
            share = np.add.reduceat(part, first) / blocks[:, None]
        value = np.log((likely * share[text_of]).sum(axis=1) + 1e-300) + top[:, 0]
        return share, np.add.reduceat(value, first)

    free, _ = fit(np.full((n_texts, n_langs), 1 / n_langs))
    order = np.argsort(-free, axis=1, kind="stable")
    alone = np.argsort(-np.add.reduceat(scores, first), axis=1, kind="stable")[:, 0]
    best, value = np.zeros((n_texts, n_langs)), np.full(n_texts, -np.inf)
    rising, size = np.arange(n_texts), 1
    while len(rising) and size <= n_langs:
        ours = np.isin(text_of, rising)
        counts = blocks[rising]
        share = np.zeros((len(rising), n_langs))
        np.put_along_axis(share, alone[rising, None] if size == 1 else order[rising, :size], 1 / size, axis=1)
        share, found = fit(share, likely[ours], top[ours], np.repeat(np.arange(len(rising)), counts), np.cumsum(counts) - counts, counts)
        found = found - (size - 1) * (np.log(counts) / 2 + 3)
        better = found > value[rising]
        rising = rising[better]
        best[rising], value[rising] = share[better], found[better]
        size += 1
    return best


def _predict(langs: list[str], table: np.ndarray):
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            names, scores = ["und"] * len(batch), [0.0] * len(batch)
            for at in range(0, len(batch) if langs else 0, 500):
                texts = {i: t for i, t in enumerate(batch.slice(at, 500).to_pylist(), at) if any(map(str.isalpha, t))}
                if not texts:
                    continue
                sums = []
                for text in texts.values():
                    grams = table[gram_buckets(text)]
                    sums.append(np.add.reduceat(grams, np.arange(0, len(grams), BLOCK)).astype(np.float64))
                share = mixtures(np.concatenate(sums), np.repeat(np.arange(len(sums)), [len(s) for s in sums]), len(sums))
                for i, k, p in zip(texts, share.argmax(axis=1), share.max(axis=1)):
                    names[i], scores[i] = langs[k], min(1.0, float(p))
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], names=["lang_pred", "score"])
    return F.arrow_udf(run, "lang_pred string, score double")


def predict_languages(docs: DataFrame, training: Column) -> DataFrame:
    """One row per document: ``document`` (the whole row), ``training`` (as given), ``lang_pred`` and ``score``.

    ``lang_pred`` is the language with the largest part of the text, and ``score`` is that part.
    Languages are learned from the rows where ``training`` holds and ``lang`` is not null, and predicted from the text
    alone. ``docs`` needs ``text`` and ``lang``; other columns are ignored. A text that is null or has
    no letter, and every text if nothing could be learned, gets ``und`` with a score of 0. Ties go to the first in order.
    """
    texts = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("document"), text_or_empty(docs).alias("text"),
                        docs["lang"].cast("string").alias("lang"), F.coalesce(training, F.lit(False)).alias("training"))
    langs, table = learn_languages(texts.where("training"))
    # Only the texts go to Python: whole rows would be held there, and on the way there and back.
    return texts.select("document", "training", _predict(langs, table)("text").alias("found")).select("document", "training", "found.*")

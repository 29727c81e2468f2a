"""Draws documents that resemble a target text collection, by importance weights over hashed word features.

A document's features are its words and pairs of neighbouring words, hashed by CRC-32. A checksum is linear: every byte
adds a number that depends only on its value and its distance from the end, and the length adds a constant. So all features
of many texts are hashed at once, by looking up each byte's number and combining those of each word.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyho.llm.scratch import stored, text_or_empty
from tallyho.operators.ranking import running_totals

AT_ONCE = 4_000_000  # bytes of text
DEPTH = 256  # distances from the end that the table covers
_CODES = np.arange(256)
_LOWER = np.where((_CODES >= 65) & (_CODES <= 90), _CODES + 32, _CODES).astype(np.uint8)
_IN_WORD = ((_LOWER >= 48) & (_LOWER <= 57)) | ((_LOWER >= 97) & (_LOWER <= 122)) | (_LOWER >= 128)


def _tables() -> tuple[np.ndarray, np.ndarray]:
    """What a byte adds at each distance from the end, and the checksum of as many zero bytes as a length says."""
    lengths = np.array([zlib.crc32(bytes(n)) for n in range(DEPTH + 1)], np.uint32)
    last = np.array([zlib.crc32(bytes([b])) for b in range(256)], np.uint32) ^ lengths[1]
    shares = [last]
    for _ in range(DEPTH - 1):
        shares.append((shares[-1] >> np.uint32(8)) ^ last[shares[-1] & np.uint32(255)])
    return np.array(shares), lengths


SHARES, LENGTHS = _tables()


def _long_crc(span: np.ndarray) -> int:
    """The checksum of a span beyond the table, folded block by block: what came before counts as four bytes in front."""
    blocks = np.concatenate([np.zeros(-len(span) % DEPTH, np.uint8), span]).reshape(-1, DEPTH)
    folded = np.bitwise_xor.reduce(SHARES[np.arange(DEPTH)[::-1], blocks], axis=1)
    ahead = SHARES[DEPTH - 4:][::-1].tolist()
    now = 0
    for block in folded.tolist():
        now = ahead[0][now & 255] ^ ahead[1][now >> 8 & 255] ^ ahead[2][now >> 16 & 255] ^ ahead[3][now >> 24] ^ block
    return now ^ zlib.crc32(bytes(len(span)))


def feature_codes(data: np.ndarray, text_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The CRC-32 of every word, that of every word with its successor, and each text's number of words.

    ``data`` holds the bytes of texts one after the other, up to ``text_ends``. A to Z are lower-cased; words are runs of digits,
    letters a to z and characters beyond ASCII. The pair of a text's last word is left out.
    """
    data = _LOWER[data]
    inside = _IN_WORD[data]
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    borders = text_ends[(text_ends > 0) & (text_ends < len(data))]
    begins[borders] = inside[borders]
    stops[borders - 1] = inside[borders - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    words = np.diff(np.searchsorted(starts, text_ends), prepend=0)
    if not len(starts):
        return np.zeros(0, np.uint32), np.zeros(0, np.uint32), words
    sizes = ends - starts
    last = np.zeros(len(starts), bool)
    last[np.cumsum(words)[words > 0] - 1] = True
    after = np.where(last, 0, np.append(sizes[1:], 0))  # the length of the next word

    used = data[inside]
    first = np.cumsum(sizes) - sizes
    from_end = np.repeat(first + sizes - 1, sizes) - np.arange(len(used))
    shares = SHARES.ravel()
    combine = lambda distance: np.bitwise_xor.reduceat(shares.take(np.minimum(distance, DEPTH - 1) * 256 + used), first)
    own = combine(from_end)
    codes = own ^ LENGTHS[np.minimum(sizes, DEPTH)]
    ahead = combine(from_end + np.repeat(after + 1, sizes))
    both = sizes + 1 + after
    pairs = ahead ^ np.append(own[1:], 0).astype(np.uint32) ^ SHARES[np.minimum(after, DEPTH - 1), 32] ^ LENGTHS[np.minimum(both, DEPTH)]
    for i in np.flatnonzero(sizes > DEPTH):
        codes[i] = _long_crc(data[starts[i]:ends[i]])
    for i in np.flatnonzero((both > DEPTH) & ~last):
        pairs[i] = _long_crc(np.concatenate([data[starts[i]:ends[i]], [np.uint8(32)], data[starts[i + 1]:ends[i + 1]]]))
    return codes, pairs[~last], words


def _features(texts: pa.Array, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For some texts at a time: the buckets of their words, those of their pairs, and each text's number of words."""
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    at = 0
    while at < len(texts):
        stop = max(at + 1, int(np.searchsorted(offsets, offsets[at] + AT_ONCE, "right")) - 1)
        codes, pairs, words = feature_codes(data[offsets[at]:offsets[stop]], offsets[at + 1:stop + 1] - offsets[at])
        yield codes % np.uint32(buckets), pairs % np.uint32(buckets), words
        at = stop


def _count(buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for codes, pairs, _ in _features(batch.column("text"), buckets):
                total += np.bincount(codes, minlength=buckets) + np.bincount(pairs, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])
    return run


def feature_counts(texts: DataFrame, buckets: int) -> np.ndarray:
    """How many features of all texts fall into each bucket; added up over the cluster to one row per bucket."""
    rows = texts.select(text_or_empty(texts).alias("text")).mapInArrow(_count(buckets), "bucket long, n long").groupBy("bucket").agg(
        F.sum("n").alias("n")).toArrow()
    counts = np.zeros(buckets, np.int64)
    counts[rows["bucket"].to_numpy()] = rows["n"].to_numpy()
    return counts


def _weigh(gains: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, weights = [], []
            for codes, pairs, words in _features(batch.column("text"), len(gains)):
                upto = [np.concatenate([[0], np.cumsum(gains[found])]) for found in (codes, pairs)]
                ends = np.cumsum(words), np.cumsum(np.maximum(words - 1, 0))
                sums = sum(np.diff(total[end], prepend=0) for total, end in zip(upto, ends))
                counts.append(words)
                weights.append(sums // np.maximum(2 * words - 1, 1))
            both = [np.concatenate(part) if part else np.zeros(0, np.int64) for part in (counts, weights)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, both)], names=["doc_id", "words", "weight"])
    return run


def importance_sample(docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, seed: int = 7,
                      buckets: int = 10_000) -> DataFrame:
    """A random draw of ``docs`` in which those that resemble the texts of ``target`` are more likely.

    A bucket's gain is 1000 times the log of how much more often the target's features fall into it, with one feature
    added to every bucket. ``weight`` is the mean gain of a document's features, rounded down, and ``score`` adds noise that
    depends on ``seed`` and ``doc_id`` alone. Of the documents with ``least_words`` or more, the best ``percent`` by score are drawn.

    Returns ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` of every document; the rank is null if it is not
    drawn. Both tables need ``text`` and ``docs`` needs ``doc_id``; other columns are ignored. Ties go to the smaller id. Null
    and empty texts have no features and a weight of 0. Rows without an id get no score and are never drawn; repeated
    rows count each time. An empty table gives an empty result, and an empty target draws by how rare features are.
    """
    ours, theirs = (feature_counts(texts, buckets).astype(np.float64) for texts in (docs, target))
    gains = np.floor(1000 * np.log((theirs + 1) * (ours.sum() + buckets) / ((ours + 1) * (theirs.sum() + buckets)))).astype(np.int64)
    weighed = docs.select(docs["doc_id"].cast("long").alias("doc_id"), text_or_empty(docs).alias("text")).mapInArrow(
        _weigh(gains), "doc_id long, words long, weight long")
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8)
    place = (F.conv(digits, 16, 10).cast("long") + 0.5) / 4294967296
    scored = stored(weighed.select(
        "doc_id", F.greatest(2 * F.col("words") - 1, F.lit(0)).cast("long").alias("n_features"), "weight",
        (F.col("weight") + F.floor(-1000 * F.log(-F.log(place)))).alias("score"),
        ((F.col("words") >= least_words) & F.col("doc_id").isNotNull()).cast("long").alias("takes_part")), "scores")
    drawn = scored.agg(F.sum("takes_part")).first()[0]
    drawn = (drawn or 0) * percent // 100
    order = [F.desc("takes_part"), F.desc("score"), F.col("doc_id")]
    ranked = running_totals(scored, order, "takes_part", "upto")
    return ranked.select("doc_id", "n_features", "weight", "score", F.when(
        (F.col("takes_part") == 1) & (F.col("upto") <= drawn), F.col("upto")).alias("rank"))

"""Removal of long byte strings that occur more than once in a corpus, by bucket-pointer refinement.

Sorting every suffix of a large corpus would move many times its size. Here suffixes fall into buckets by a short
run of bytes, and only the smallest bucket identifier of each window of ``length`` bytes is kept: equal windows keep
equal identifiers, so a window that repeats always meets its twin. Buckets with one member end there. The others are
refined by the identifiers found at later offsets, which are built by doubling from those of the step before,
until whole windows are told apart.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

from tallyho.llm.fingerprints import byte_runs, combine, widen
from tallyho.llm.scratch import row_key, stored, text_or_empty


def _smallest(codes: np.ndarray, width: int) -> np.ndarray:
    have = 1
    while have < width:
        step = min(have, width - have)
        codes = np.minimum(codes[:-step], codes[step:])
        have += step
    return codes


def bucket_runs(data: bytes, length: int) -> tuple[np.ndarray, ...]:
    """Bucket, refined bucket, first window, number of windows and members of each run of windows sharing a bucket.

    A run covers the bytes from its first window's start to its last window's end; the refined bucket
    identifies just these bytes. Runs hold at most ``length`` windows. A run counts as two members
    if its bucket turns up in it more than once, as in periodic text, which may repeat within itself.
    """
    empty = (np.empty(0, np.uint64),) * 2 + (np.empty(0, np.int64),) * 3
    if len(data) < length:
        return empty
    gram = length // 5
    half = length // 2
    grams = byte_runs(data, gram)
    low = _smallest(grams, length - gram + 1)
    start = np.flatnonzero(np.concatenate([[True], low[1:] != low[:-1]]))
    size = np.diff(np.append(start, len(low)))
    early = grams[:len(low)] == low
    early[start + size - 1] = False
    members = 1 + np.maximum.reduceat(early, start)
    if size.max() > length:
        pieces = -(-size // length)
        step = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        start, size = np.repeat(start, pieces) + step * length, np.repeat(size, pieces) - step * length
        size, members = np.minimum(size, length), np.repeat(members, pieces)
    codes, have = grams, gram
    while have < half:
        want = min(2 * have, half)
        codes, have = widen(codes, have, want), want
    last = start + size - 1 + length - half
    refined = combine(codes[start], codes[last])
    for share in (1, 2, 3):
        refined = combine(refined, codes[start + (last - start) * share // 4])
    return low[start], combine(refined, size.astype(np.uint64)), start, size, members


def _runs(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [bucket_runs(t.as_py().encode("utf-8", "surrogatepass"), length) for t in batch.column("text")]
            if not found:
                continue
            rows = np.repeat(batch.column("row").to_numpy(), [len(f[0]) for f in found])
            bucket, refined, start, size, members = (np.concatenate(c) for c in zip(*found))
            yield pa.RecordBatch.from_arrays(
                [pa.array(bucket.view(np.int64)), pa.array(refined.view(np.int64)), pa.array(rows), pa.array(start),
                 pa.array(size.astype(np.int32)), pa.array(members.astype(np.int8))],
                names=["bucket", "refined", "row", "start", "size", "members"])
    return run


def _passages(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, cuts in zip(batch.column("text").to_pylist(), batch.column("cuts").to_pylist()):
                data = text.encode("utf-8", "surrogatepass")
                out += [(c["bucket"], c["refined"], c["times"], data[c["start"]:c["start"] + c["size"] - 1 + length])
                        for c in cuts]
            columns = list(zip(*out)) or [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.binary()))],
                names=["bucket", "refined", "times", "passage"])
    return run


def _windows(passages: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Identifier, passage number and offset of every window of the passages."""
    sizes = np.array([len(p) for p in passages])
    codes = byte_runs(b"".join(passages), length)
    starts = np.cumsum(sizes) - sizes
    counts = sizes - length + 1
    owner = np.repeat(np.arange(len(passages)), counts)
    offset = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    return codes[starts[owner] + offset], owner, offset


def _resolve(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, parts, base = {}, [], 0
        for batch in batches:
            fresh = []
            for bucket, refined, times, passage in zip(*(batch.column(c).to_pylist() for c in (
                    "bucket", "refined", "times", "passage"))):
                if (bucket, refined) not in seen:
                    seen[bucket, refined] = times
                    fresh.append(passage)
            if fresh:
                codes, owner, offset = _windows(fresh, length)
                parts.append((codes, (owner + base).astype(np.int32), offset.astype(np.int32)))
                base += len(fresh)
        out = []
        if parts:
            codes, owner, offset = (np.concatenate(c) for c in zip(*parts))
            keys, times = list(seen), np.array(list(seen.values()))
            order = np.argsort(codes, kind="stable")
            edge = np.flatnonzero(np.concatenate([[True], codes[order][1:] != codes[order][:-1]]))
            total = np.repeat(np.add.reduceat(times[owner[order]], edge), np.diff(np.append(edge, len(order))))
            again = np.zeros(len(codes), bool)
            again[order] = total > 1
            hit = np.flatnonzero(again & (times[owner] == 1))
            cut = np.flatnonzero(np.concatenate([[True], (np.diff(hit) > 1) | (np.diff(owner[hit]) > 0)])) if len(hit) else hit
            out = [(*keys[owner[hit[a]]], int(offset[hit[a]]), int(b - a)) for a, b in zip(cut, np.append(cut[1:], len(hit)))]
        columns = list(zip(*out)) or [[]] * 4
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int32(), pa.int32()))],
            names=["bucket", "refined", "offset", "count"])
    return run


def _spread(length: int):
    """Each window as a row of its own, for buckets too crowded for one task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                some = batch.slice(at, 1000)
                codes, owner, offset = _windows(some.column("passage").to_pylist(), length)
                pick = pa.array(owner)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(codes.view(np.int64)), some.column("bucket").take(pick), some.column("refined").take(pick),
                     some.column("times").take(pick), pa.array(offset.astype(np.int32))],
                    names=["window", "bucket", "refined", "times", "offset"])
    return run


def _cut_out(length: int, as_text: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, removed, spans = [], [], []
            for text, hits in zip(batch.column("text").to_pylist(), batch.column("hits").to_pylist()):
                data = text.encode("utf-8", "surrogatepass")
                left, end, taken, runs = [], 0, 0, 0
                for start, stop in sorted((h["start"], h["start"] + h["count"] - 1 + length) for h in hits or ()):
                    if start > end or not runs:
                        left.append(data[end:start])
                        runs += 1
                        end = start
                    if stop > end:
                        taken += stop - end
                        end = stop
                left.append(data[end:])
                data = b"".join(left)
                kept.append(data.decode("utf-8", "ignore") if as_text else data)
                removed.append(taken)
                spans.append(runs)
            yield pa.RecordBatch.from_arrays(
                [batch.column("document"), pa.array(kept, pa.string() if as_text else pa.binary()), pa.array(removed, pa.int64()),
                 pa.array(spans, pa.int64())], names=["document", "kept", "n_removed", "n_spans"])
    return run


def without_repeats(docs: DataFrame, length: int = 200, crowd: int = 50_000, as_text: bool = False) -> DataFrame:
    """Cuts out every byte covered by a ``length``-byte string that also starts elsewhere in the corpus.

    ``docs`` needs ``doc_id`` and ``text``; other columns are passed through. Texts are compared as UTF-8, a null
    text as an empty one, and no string spans two texts. All occurrences go, and all are judged on the input. Returns
    one row per input row: ``document`` (its columns other than the text), ``kept`` (the remaining bytes, which may end
    inside a character; with ``as_text``, a string without the characters that a cut has split), ``n_removed``
    and ``n_spans`` (maximal removed runs). Repeated rows count as copies of each other. An empty table gives an empty result. A bucket with more than ``crowd`` different passages is resolved
    window by window over all tasks instead of in one.
    """
    texts = docs.select(F.struct(*(docs[c] for c in docs.columns if c != "text")).alias("document"),
                        row_key(docs).alias("row"), text_or_empty(docs).alias("text"))
    runs = stored(texts.select("row", "text").mapInArrow(
        _runs(length), "bucket long, refined long, row long, start long, size int, members tinyint"), "runs")
    shared = runs.groupBy("bucket").agg(F.sum("members").alias("members")).where("members > 1").select("bucket")
    runs = stored(runs.drop("members").join(shared, "bucket"), "shared-runs")
    key = ["bucket", "refined"]
    refined = stored(runs.groupBy(*key).agg(
        F.count(F.lit(1)).alias("times"), F.min(F.struct("row", "start", "size")).alias("seen")), "refined")
    open_buckets = refined.groupBy("bucket").agg(
        F.min("times").alias("least"), F.count(F.lit(1)).alias("passages")).where("least = 1")
    cuts = refined.join(open_buckets.select("bucket"), "bucket").groupBy(F.col("seen.row").alias("row")).agg(
        F.collect_list(F.struct(*key, "times", "seen.start", "seen.size")).alias("cuts"))
    passages = stored(texts.select("row", "text").join(cuts, "row").select("text", "cuts").mapInArrow(
        _passages(length), "bucket long, refined long, times long, passage binary"), "passages")
    crowded = open_buckets.where(F.col("passages") > crowd).select("bucket")
    found = passages.join(crowded, "bucket", "left_anti").repartition("bucket").mapInArrow(
        _resolve(length), "bucket long, refined long, offset int, count int")
    windows = passages.join(crowded, "bucket", "left_semi").mapInArrow(
        _spread(length), "window long, bucket long, refined long, times long, offset int")
    place = F.struct(*key, "offset")
    twice = windows.groupBy("window").agg(F.max("times").alias("most"), F.min(place).alias("a"), F.max(place).alias("b"))
    found = found.union(windows.where("times = 1").join(twice.where("most > 1 or a <> b").select("window"), "window")
                        .select(*key, "offset", F.lit(1).alias("count")))
    found = found.union(refined.where("times > 1").select(*key, F.lit(0).alias("offset"), F.col("seen.size").alias("count")))
    hits = runs.join(found, key).groupBy("row").agg(
        F.collect_list(F.struct((F.col("start") + F.col("offset")).alias("start"), "count")).alias("hits"))
    return texts.join(hits, "row", "left").select("document", "text", "hits").mapInArrow(
        _cut_out(length, as_text), StructType([texts.schema["document"], StructField("kept", StringType() if as_text else BinaryType()),
                                      StructField("n_removed", LongType()), StructField("n_spans", LongType())]))

"""Phrases whose words keep together: word pairs counted in tiles, and again with the frequent pairs as units.

1. The words that are frequent enough get numbers by falling frequency. Texts are kept as chunks of such numbers.
2. Two neighbouring numbers are a place in a large square table, which is cut into tiles. The tiles of frequent words are
   dense and are counted by direct address; in the others, the places are sorted and equal ones added up. The places of
   the busiest tiles are dealt over groups, more of them for larger tables, so that no such tile is one task's work.
3. The frequent pairs are numbered in turn and take the place of the words. Two neighbouring pairs overlap in a word, so
   a frequent pair of them is a phrase of three words, and one of these, of four.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyho.llm.scratch import stored, text_or_empty
from tallyho.operators.ranking import rank_all, top_k_per_group

CHUNK, AT_ONCE = 8_000_000, 2_000_000  # bytes of text in a chunk and in one step, unless one text alone is longer
TASK_BYTES = 1_500_000  # of packed units
# Where tiles begin, in either direction: two tiles of 2048 numbers, then two of twice that side, and so on. Their number
# hardly grows with the vocabulary, so each chunk has few rows.
_SIDES = np.repeat(2048 * 2 ** np.arange(20, dtype=np.int64), 2)
_STARTS = np.cumsum(_SIDES) - _SIDES
DENSE = 2**23


def packed(numbers: np.ndarray) -> bytes:
    """``numbers`` compressed: the lowest bytes of all, then their next bytes, and so on, as small numbers compress well like this."""
    planes = numbers.view(np.uint8).reshape(len(numbers), numbers.itemsize).T.tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def unpacked(value: bytes, kind: type = np.int64) -> np.ndarray:
    """The reverse of ``packed`` for numbers of one ``kind``."""
    planes = pa.decompress(value[8:], int.from_bytes(value[:8], "little"), "zstd")
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def with_neighbours(units: np.ndarray) -> np.ndarray:
    """``units`` without those that stand alone, which are in no longer phrase, and with one -1 after each run of others."""
    known = units >= 0
    beside = known[:-1] & known[1:]
    kept = np.append(beside, False)[:len(units)]
    kept[1:] |= beside
    return np.where(kept, units, np.int32(-1))[kept | np.append(False, kept)[:-1]]


def piece_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The distinct words of ``texts``, A to Z lower-cased, and the index among them of each word in order.

    -1 stands wherever a piece ends: at punctuation, line breaks and the end of a text. No word holds a full stop,
    so this sign can mark the ends.
    """
    marked = pc.replace_substring_regex(pc.ascii_lower(texts), "[.,;:!?\n\x0b\x0c\r]+", " . ")
    ended = pc.binary_join_element_wise(pc.replace_substring(marked, "\t", " "), " .", "")
    words = pc.split_pattern(ended, " ").flatten()
    words = words.filter(pc.greater(pc.binary_length(words), 0)).dictionary_encode()
    ends = pc.equal(words.dictionary, ".").to_numpy(zero_copy_only=False)
    number = np.where(ends, -1, np.cumsum(~ends) - 1)
    return words.dictionary.filter(pa.array(~ends)), number[words.indices.to_numpy()].astype(np.int32)


def _slices(texts: pa.Array, size: int) -> Iterator[pa.Array]:
    ends = np.cumsum(pc.binary_length(texts).to_numpy())
    at = 0
    while at < len(texts):
        stop = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + size, "right")))
        yield texts.slice(at, stop - at)
        at = stop


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per chunk, with its language, its distinct words, how often they occur, and the words in order."""
    chunk = TaskContext.get().partitionId() << 32
    for batch in batches:
        for lang in pc.unique(batch.column("lang")):
            for texts in _slices(batch.column("text").filter(pc.equal(batch.column("lang"), lang)), CHUNK):
                words, units = zip(*map(piece_words, _slices(texts, AT_ONCE)))
                merged = pa.concat_arrays(words).dictionary_encode()
                number, first = merged.indices.to_numpy(), np.cumsum([0, *map(len, words)])
                units = np.concatenate([np.append(number[at:at + len(w)], np.int32(-1))[u] for at, w, u in zip(first, words, units)])
                counts = np.bincount(units[units >= 0], minlength=len(merged.dictionary))
                ends = pa.array([0, len(counts)], pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([chunk]), pa.array([lang.as_py()]), pa.ListArray.from_arrays(ends, merged.dictionary),
                     pa.ListArray.from_arrays(ends, pa.array(counts, pa.int64())), pa.array([packed(units)], pa.binary())],
                    names=["chunk", "lang", "words", "counts", "units"])
                chunk += 1


def add_up(cells: np.ndarray, counts: np.ndarray | None, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ``cells`` of a tile with ``size`` cells, in order, and the sum of each one's ``counts`` (1 if not given)."""
    if size <= DENSE and 16 * len(cells) >= size:
        table = np.bincount(cells, counts, size)
        found = np.flatnonzero(table)
        return found, table[found].astype(np.int64)
    order = np.argsort(cells)
    cells = cells[order]
    first = np.flatnonzero(np.concatenate([[True], cells[1:] != cells[:-1]])) if len(cells) else order
    if counts is None:
        return cells[first], np.diff(first, append=len(cells))
    return cells[first], np.add.reduceat(counts[order], first) if len(first) else counts


def tiles_of(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The tile of each pair of numbers, and its cell in there."""
    row, column = (np.searchsorted(_STARTS, n, "right") - 1 for n in (first, second))
    return row * len(_SIDES) + column, (first - _STARTS[row]) * _SIDES[column] + second - _STARTS[column]


def pairs_of(tile: int, cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The reverse of ``tiles_of`` for the cells of one tile."""
    row, column = divmod(tile, len(_SIDES))
    return _STARTS[row] + cells // _SIDES[column], _STARTS[column] + cells % _SIDES[column]


def _tile_size(tile: int) -> int:
    row, column = divmod(tile, len(_SIDES))
    return int(_SIDES[row] * _SIDES[column])


def _cells(value: bytes) -> np.ndarray:
    """Rising cells, kept as steps from one to the next: these are small and compress well."""
    return np.cumsum(unpacked(value))


def _steps(arrays: list[np.ndarray]) -> pa.Array:
    return _binary([np.diff(a, prepend=0) for a in arrays])


def _binary(arrays: list[np.ndarray]) -> pa.Array:
    return pa.array([packed(a.astype(np.int64)) for a in arrays], pa.binary())


def _groups_in(tiles: np.ndarray | int, groups: int) -> np.ndarray:
    """Over how many groups the cells of each tile are dealt: ``groups`` where both numbers are among the most frequent."""
    return np.where((tiles // len(_SIDES) < 2) & (tiles % len(_SIDES) < 2), groups, 1)


def _count_pairs(groups: int):
    """One row per chunk, tile and group with cells in use: the cells of neighbouring units and how often they occur."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, units in zip(batch.column("chunk").to_pylist(), batch.column("units")):
                units = unpacked(units.as_py(), np.int32)
                both = (units[:-1] >= 0) & (units[1:] >= 0)
                first, second = units[:-1][both], units[1:][both]
                tiles, cells = np.empty(len(first), np.uint16), np.empty(len(first), np.int64)
                for some in range(0, len(first), 2**18):
                    some = slice(some, some + 2**18)
                    tiles[some], cells[some] = tiles_of(first[some].astype(np.int64), second[some].astype(np.int64))
                order = np.argsort(tiles, kind="stable")
                tiles, cells = tiles[order], cells[order]
                used, starts = np.unique(tiles, return_index=True)
                found = []
                for tile, some in zip(used.tolist(), np.split(cells, starts[1:])):
                    some, counts = add_up(some, None, _tile_size(tile))
                    dealt = int(_groups_in(tile, groups))
                    found += [(tile, g, some[ours] // dealt, counts[ours]) for g in range(dealt) if (ours := some % dealt == g).any()]
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array([f[k] for f in found], pa.int32()) for k in (0, 1)), pa.array([chunk] * len(found), pa.int64()),
                     _steps([f[2] for f in found]), _binary([f[3] for f in found])], names=["tile", "group", "chunk", "cells", "counts"])
    return run


def _merge(least: int, groups: int):
    """Adds up the counts of each group of a tile; its rows follow each other. Sums below ``least`` are left out."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, waiting = None, []

        def total() -> tuple[np.ndarray, np.ndarray]:
            return add_up(*(np.concatenate(part) for part in zip(*waiting)), _tile_size(now[0]) // int(_groups_in(now[0], groups)) + 1)

        def result() -> pa.RecordBatch:
            cells, counts = total()
            kept = counts >= least
            first, second = pairs_of(now[0], cells[kept] * _groups_in(now[0], groups) + now[1])
            return pa.RecordBatch.from_arrays([pa.array(first, pa.int32()), pa.array(second, pa.int32()), pa.array(counts[kept])],
                                              names=["first", "second", "n"])

        for batch in batches:
            for *key, cells, counts in zip(*(batch.column(c).to_pylist() for c in ("tile", "group")), batch.column("cells"), batch.column("counts")):
                if key != now and waiting:
                    yield result()
                    waiting = []
                now = key
                waiting.append((_cells(cells.as_py()), unpacked(counts.as_py())))
                if len(waiting) > 1 and sum(len(w[0]) for w in waiting[1:]) > max(2**21, len(waiting[0][0])):
                    waiting = [total()]
        if waiting:
            yield result()
    return run


def _as_cells(groups: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tiles, cells = tiles_of(*(batch.column(c).to_numpy().astype(np.int64) for c in ("first", "second")))
            dealt = _groups_in(tiles, groups)
            yield pa.RecordBatch.from_arrays([pa.array(tiles, pa.int32()), pa.array(cells % dealt, pa.int32()), pa.array(cells // dealt), batch.column("id")],
                                             names=["tile", "group", "cell", "id"])
    return run


def _number_pairs(groups: int):
    """The numbers that the frequent pairs of each chunk got. The frequent cells of a tile's group come before the rows of its chunks."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, cells, ids, known = None, [], [], None
        for batch in batches:
            new = []
            for *key, cell, number, chunk, held in zip(*(batch.column(c).to_pylist() for c in ("tile", "group", "cell", "id", "chunk", "cells"))):
                if key != now:
                    now, cells, ids, known = key, [], [], None
                if held is None:
                    cells.append(cell)
                    ids.append(number)
                    continue
                if known is None:
                    order = np.argsort(np.array(cells, np.int64))
                    known = np.array(cells, np.int64)[order], np.array(ids, np.int64)[order]
                held = _cells(held)
                theirs = np.searchsorted(known[0], held)
                theirs = theirs[np.append(known[0], -1)[theirs] == held]
                if len(theirs):
                    first, second = pairs_of(key[0], known[0][theirs] * _groups_in(key[0], groups) + key[1])
                    new.append((chunk, (first << 32) + second, known[1][theirs]))
            yield pa.RecordBatch.from_arrays([pa.array([n[0] for n in new], pa.int64()), *(_binary([n[k] for n in new]) for k in (1, 2))],
                                             names=["chunk", "keys", "ids"])
    return run


def _renumber(pairs: bool):
    """Replaces the units of each chunk by the new numbers of words or of ``pairs``, which come in rows before it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, keys, ids = None, [], []
        for batch in batches:
            for chunk, key, number, units in zip(*(batch.column(c) for c in ("chunk", "keys", "ids", "units"))):
                if chunk.as_py() != now:
                    now, keys, ids = chunk.as_py(), [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
                if not units.is_valid:
                    keys.append(unpacked(key.as_py()))
                    ids.append(unpacked(number.as_py()))
                    continue
                old = unpacked(units.as_py(), np.int32)
                known, order = np.unique(np.concatenate(keys), return_index=True)
                numbers = np.concatenate(ids)[order].astype(np.int32)
                new = np.full(max(0, len(old) - pairs), -1, np.int32)
                for at in range(0, len(new) if len(known) else 0, 2**18):
                    some = old[at:at + 2**18 + pairs].astype(np.int64)
                    if pairs:
                        some = np.where((some[:-1] >= 0) & (some[1:] >= 0), (some[:-1] << 32) + some[1:], -1)
                    spot = np.minimum(np.searchsorted(known, some), len(known) - 1)
                    new[at:at + 2**18] = np.where(known[spot] == some, numbers[spot], -1)
                yield pa.RecordBatch.from_arrays([pa.array([now]), pa.array([packed(with_neighbours(new))], pa.binary())], names=["chunk", "units"])
    return run


def _with_numbers(units: DataFrame, numbers: DataFrame, pairs: bool) -> DataFrame:
    """The chunks in new numbers, dealt over so many partitions that one holds few megabytes of them."""
    size = units.agg(F.sum(F.octet_length("units"))).first()[0] or 0
    rows = numbers.unionByName(units.select("chunk", "units"), allowMissingColumns=True)
    return stored(rows.repartition(size // TASK_BYTES + 1, "chunk").sortWithinPartitions("chunk", F.col("units").isNotNull()).mapInArrow(
        _renumber(pairs), "chunk long, units binary"), "units")


def _deal_words(buckets: int):
    """The distinct words of each chunk as one compressed list per bucket, with their indexes in the chunk."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, lang, words in zip(*(batch.column(c).to_pylist() for c in ("chunk", "lang")), batch.column("words")):
                words = words.values.cast(pa.binary()).to_pylist()
                bucket = np.array([crc32(w) % buckets for w in words], np.int32)
                order = np.argsort(bucket, kind="stable")
                used, starts = np.unique(bucket[order], return_index=True)
                at = np.split(order, starts[1:])[:len(used)]
                lists = [packed(np.frombuffer(b" ".join([words[i] for i in some.tolist()]), np.uint8)) for some in at]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(used), pa.string()), pa.array(used, pa.int64()), pa.array([chunk] * len(used), pa.int64()),
                     _steps(at), pa.array(lists, pa.binary())], names=["lang", "bucket", "chunk", "at", "words"])
    return run


def _number_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The numbers that the frequent words of each chunk got. A bucket's frequent words come before the lists of its chunks."""
    now, known = None, {}
    for batch in batches:
        new = []
        for *key, phrase, number, chunk, at, words in zip(*(
                batch.column(c).to_pylist() for c in ("lang", "bucket", "phrase", "id", "chunk", "at", "words"))):
            if key != now:
                now, known = key, {}
            if words is None:
                known[phrase.encode()] = number
                continue
            ids = np.array([known.get(w, -1) for w in unpacked(words, np.uint8).tobytes().split(b" ")], np.int64)
            new.append((chunk, _cells(at)[ids >= 0], ids[ids >= 0]))
        yield pa.RecordBatch.from_arrays([pa.array([n[0] for n in new], pa.int64()), *(_binary([n[k] for n in new]) for k in (1, 2))],
                                         names=["chunk", "keys", "ids"])


def _numbered(grams: DataFrame) -> DataFrame:
    """Numbers phrases from 0 by falling frequency."""
    return rank_all(grams, [F.desc("n"), F.col("phrase"), F.col("lang")], "id").withColumn("id", F.col("id") - 1)


def frequent_phrases(docs: DataFrame, longest: int, least: int) -> tuple[DataFrame, DataFrame]:
    """All phrases of one to ``longest`` words that occur ``least`` times in a language, and each language's number of words.

    The first table has ``lang``, ``phrase``, ``size`` (words) and ``n``, the second ``lang`` and ``words``.
    """
    texts = docs.select(F.coalesce(docs["lang"].cast("string"), F.lit("und")).alias("lang"), text_or_empty(docs).alias("text"))
    chunks = stored(texts.mapInArrow(
        _chunks, "chunk long, lang string, words array<string>, counts array<long>, units binary"), "chunks")
    words = chunks.select("lang", F.explode(F.arrays_zip("words", "counts")).alias("w")).select(
        "lang", F.col("w.words").alias("phrase"), F.col("w.counts").alias("n"))
    counts = words.groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    grams = _numbered(counts.where(F.col("n") >= least).withColumn("last", F.col("phrase")))
    totals = chunks.select("lang", F.aggregate("counts", F.lit(0).cast("long"), lambda a, n: a + n).alias("words")).groupBy(
        "lang").agg(F.sum("words").alias("words"))
    # More groups and buckets for more chunks, so that none is too much for one task.
    groups = max(1, round(chunks.count() ** 0.5 / 8))
    buckets = 16 * groups
    lists = chunks.select("chunk", "lang", "words").mapInArrow(
        _deal_words(buckets), "lang string, bucket long, chunk long, at binary, words binary")
    known = grams.select("lang", F.pmod(F.crc32(F.col("phrase").cast("binary")), F.lit(buckets)).alias("bucket"), "phrase", "id")
    numbers = known.unionByName(lists, allowMissingColumns=True).repartition("lang", "bucket").sortWithinPartitions(
        "lang", "bucket", F.col("words").isNotNull()).mapInArrow(_number_words, "chunk long, keys binary, ids binary")
    units = _with_numbers(chunks, numbers, False)
    found = [grams.select("lang", "phrase", F.lit(1).alias("size"), "n")]
    for size in range(2, longest + 1):
        parts = stored(units.mapInArrow(
            _count_pairs(groups), "tile int, group int, chunk long, cells binary, counts binary"), "pairs")
        pairs = parts.drop("chunk").repartition("tile", "group").sortWithinPartitions("tile", "group").mapInArrow(
            _merge(least, groups), "first int, second int, n long")
        start = grams.select(F.col("id").alias("first"), "lang", F.col("phrase").alias("start"))
        end = grams.select(F.col("id").alias("second"), "last")
        grams = _numbered(pairs.join(start, "first").join(end, "second").select(
            "lang", F.concat_ws(" ", "start", "last").alias("phrase"), "last", "n", "first", "second"))
        found.append(grams.select("lang", "phrase", F.lit(size).alias("size"), "n"))
        if size < longest:
            frequent = grams.select("first", "second", "id").mapInArrow(_as_cells(groups), "tile int, group int, cell long, id int")
            asked = frequent.unionByName(parts.drop("counts"), allowMissingColumns=True)
            numbers = asked.repartition("tile", "group").sortWithinPartitions("tile", "group", F.col("cells").isNotNull()).mapInArrow(
                _number_pairs(groups), "chunk long, keys binary, ids binary")
            units = _with_numbers(units, numbers, True)
    everything = found[0]
    for more in found[1:]:
        everything = everything.unionByName(more)
    return everything, totals


def collocations(docs: DataFrame, longest: int = 4, least: int = 30, covered: int = 80, most: int = 2000) -> DataFrame:
    """The phrases of each language whose words keep together most, best first.

    A candidate has 2 to ``longest`` words and occurs ``a >= least`` times within pieces of text, which end at
    punctuation and line breaks. Cut in two after a word, its parts occur ``l`` and ``r`` times, and ``2000000 * a / (l + r)``, rounded
    down, tells how seldom they occur apart. The lowest cut counts, the first one if several are equal. A candidate goes if a
    longer one around it occurs at least ``covered`` percent as often. Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``,
    ``r``, ``n`` (words of the language) and ``score`` for the first ``most`` phrases of each language.

    ``docs`` needs ``text`` and ``lang``; other columns are ignored. Texts without a language count as ``und``; null and
    empty texts hold no phrases; repeated rows count each time. Equal scores go by the higher ``a``, then by phrase. An
    empty table, or one without a frequent phrase, gives an empty result.
    """
    phrases, totals = frequent_phrases(docs, longest, least)
    phrases = stored(phrases, "phrases")
    longer = phrases.where("size > 1").withColumn("words", F.split("phrase", " "))
    part = lambda start, length: F.array_join(F.slice("words", start, length), " ")
    cuts = longer.select("lang", "phrase", "size", "n", "words", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut")).select(
        "lang", "phrase", F.col("n").alias("a"), "cut", part(F.lit(1), F.col("cut")).alias("left"),
        part(F.col("cut") + 1, F.col("size") - F.col("cut")).alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(phrases.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    score = F.expr("(cast(a as decimal(20, 0)) * 2000000) div (cast(l as decimal(20, 0)) + r)")
    lowest = cuts.withColumn("score", score).groupBy("lang", "phrase", "a").agg(
        F.min(F.struct("score", "cut", "l", "r")).alias("low")).select("lang", "phrase", "a", "low.l", "low.r", "low.score")
    inner = longer.where("size > 2").select("lang", "n", "words", "size", F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("length")).select(
        "*", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("length") + 1)).alias("start"))
    around = inner.groupBy("lang", part(F.col("start"), F.col("length")).alias("phrase")).agg(F.max("n").alias("around"))
    kept = lowest.join(around, ["lang", "phrase"], "left").where(
        F.col("around").isNull() | (100 * F.col("around") < covered * F.col("a")))
    best = top_k_per_group(kept, ["lang"], [F.desc("score"), F.desc("a"), F.col("phrase")], most)
    return best.join(totals.withColumnRenamed("words", "n"), "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")

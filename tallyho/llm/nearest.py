"""Nearest neighbours of chosen vectors among all vectors, through an inverted multi-index.

1. Each half of the vectors has its own codebook, so two small codebooks make a fine grid of cells.
2. Neighbouring cells are put together to blocks of rows; a cell that is too large for a block is dealt over several.
3. A query takes the cells in the order of the summed distances of their two centroids, by a heap, until they
   hold the share of all vectors that sample queries needed to find their own neighbours.
4. It is sent to the blocks of these cells, where the exact distances to the cells' vectors decide.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyho.llm.scratch import stored
from tallyho.operators.ranking import top_k_per_group

SAMPLE = 8192  # vectors that codebooks and the share to visit are learned from
TRIALS = 512  # of them, those that serve as queries
MOST_CENTROIDS = 128
BLOCK_BYTES = 2**24
QUERIES_AT_ONCE = 128
_HAIR = 1 + 1e-9  # more than rounding can change


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    found = (left ** 2).sum(axis=1)[:, None] - 2 * left @ right.T + (right ** 2).sum(axis=1)
    return np.maximum(found, 0, out=found)


def _centroids(points: np.ndarray, size: int, rounds: int = 12) -> np.ndarray:
    """Means of ``size`` clusters, by Lloyd's rounds from the first points."""
    means = points[:size].copy()
    for _ in range(rounds):
        nearest = squared_distances(points, means).argmin(axis=1)
        counts = np.bincount(nearest, minlength=size)
        sums = np.zeros_like(means)
        np.add.at(sums, nearest, points)
        means[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return means


@dataclass
class Grid:
    """Two codebooks whose pairs of centroids are the cells; cell ``u * size + v`` has the centroids ``u`` and ``v``."""

    first: np.ndarray
    second: np.ndarray

    def halves(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each point's squared distances to the centroids of either half."""
        cut = self.first.shape[1]
        return squared_distances(points[:, :cut], self.first), squared_distances(points[:, cut:], self.second)

    def cells(self, points: np.ndarray) -> np.ndarray:
        first, second = self.halves(points)
        return first.argmin(axis=1) * len(self.second) + second.argmin(axis=1)


def nearest_cells(first: np.ndarray, second: np.ndarray, weights: np.ndarray, wanted: float) -> tuple[list[int], float]:
    """Filled cells by rising summed distance until their ``weights`` reach ``wanted``, and the last of these sums.

    ``first`` and ``second`` are one query's distances to the centroids. The heap holds at most one pair for each
    centroid of the first half: the next one in its row of the table of sums.
    """
    rows, columns = np.argsort(first, kind="stable").tolist(), np.argsort(second, kind="stable").tolist()
    first, second = first.tolist(), second.tolist()
    heap, cells, held, reach = [(first[rows[0]] + second[columns[0]], 0, 0)], [], 0, 0.0
    while heap and held < wanted:
        reach, i, j = heappop(heap)
        cell = rows[i] * len(columns) + columns[j]
        if weights[cell]:
            cells.append(cell)
            held += weights[cell]
        if j + 1 < len(columns):
            heappush(heap, (first[rows[i]] + second[columns[j + 1]], i, j + 1))
        if j == 0 and i + 1 < len(rows):
            heappush(heap, (first[rows[i + 1]] + second[columns[0]], i + 1, 0))
    return cells, reach


def learn_grid(sample: np.ndarray, total: int, k: int, recall: float) -> tuple[Grid, float]:
    """A grid for ``total`` vectors, and the share of them to visit so that ``recall`` of the ``k`` nearest are found.

    The share is what the first ``TRIALS`` vectors of the sample need to find their neighbours within the sample.
    """
    size = int(np.clip(np.sqrt(total / 12), 1, min(MOST_CENTROIDS, len(sample))))
    cut = sample.shape[1] // 2
    grid = Grid(_centroids(sample[:, :cut], size), _centroids(sample[:, cut:], size))
    cells = grid.cells(sample)
    trials = sample[:TRIALS]
    apart = squared_distances(trials, sample)
    apart[np.arange(len(trials)), np.arange(len(trials))] = np.inf
    near = np.argsort(apart, axis=1)[:, :min(k, len(sample) - 1)]
    needed = []
    for own, first, second in zip(near, *grid.halves(trials)):
        sums = (first[:, None] + second).ravel()[cells]
        needed += np.searchsorted(np.sort(sums), sums[own], "right").tolist()
    return grid, float(np.quantile(needed, recall)) / len(sample) if needed else 1.0


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)


def _with_cells(grid: Grid):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                cells = pa.array(grid.cells(_matrix(batch.column("vector"))), pa.int32())
                yield pa.RecordBatch.from_arrays([*batch.columns, cells], names=[*batch.schema.names, "cell"])
    return run


def _visits(grid: Grid, weights: np.ndarray, wanted: float, blocks: np.ndarray, parts: np.ndarray):
    """Sends each query to the blocks that hold its cells; ``reach`` tells these which cells are its own."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            rows, places, reaches = [], [], []
            for row, (first, second) in enumerate(zip(*grid.halves(_matrix(batch.column("vector"))))):
                cells, reach = nearest_cells(first, second, weights, wanted)
                ours = np.unique(np.concatenate([np.arange(blocks[c], blocks[c] + parts[c]) for c in cells]))
                rows.append(np.full(len(ours), row))
                places.append(ours)
                reaches.append(np.full(len(ours), reach))
            sent = batch.take(pa.array(np.concatenate(rows)))
            yield pa.RecordBatch.from_arrays(
                [*sent.columns, pa.array(np.concatenate(places), pa.int32()), pa.array(np.concatenate(reaches))],
                names=[*sent.schema.names, "block", "reach"])
    return run


class _Block:
    """The vectors of one block, in the order of their cells; exact repeats of a row count once."""

    def __init__(self, ids: np.ndarray, cells: np.ndarray, vectors: np.ndarray):
        order = np.lexsort((*vectors.T[:1], ids, cells))
        ids, cells, vectors = ids[order], cells[order], vectors[order]
        new = np.ones(len(ids), bool)
        new[1:] = (ids[1:] != ids[:-1]) | (vectors[1:] != vectors[:-1]).any(axis=1)
        self.ids, self.vectors, cells = ids[new], vectors[new], cells[new]
        self.cells, starts = np.unique(cells, return_index=True)
        self.spans = list(zip(starts, [*starts[1:], len(cells)]))

    def nearest(self, grid: Grid, ids: np.ndarray, queries: np.ndarray, reach: np.ndarray, k: int) -> Iterator[tuple]:
        """``(query id, vector ids, distances)``: the nearest ``k`` or more of each query among the cells that it reaches."""
        first, second = grid.halves(queries)
        apart = np.full((len(queries), len(self.ids)), np.inf)
        for cell, (start, stop) in zip(self.cells, self.spans):
            u, v = divmod(cell, len(grid.second))
            ours = np.flatnonzero(first[:, u] + second[:, v] <= reach * _HAIR)
            if len(ours):
                apart[ours, start:stop] = squared_distances(queries[ours], self.vectors[start:stop])
        apart[ids[:, None] == self.ids] = np.inf
        at = min(k, len(self.ids)) - 1
        # Rounding may swap vectors at nearly the same distance, so all of those go on to the exact comparison.
        least = np.partition(apart, at, axis=1)[:, at]
        slack = 1e-9 * ((queries ** 2).sum(axis=1) + least)
        for i, query in enumerate(queries):
            some = np.flatnonzero((apart[i] <= least[i] + slack[i]) & (apart[i] < np.inf))
            exact = np.sqrt(((self.vectors[some] - query) ** 2).sum(axis=1))
            best = np.lexsort((self.ids[some], exact))[:k]
            yield ids[i], self.ids[some][best], exact[best]


def _rerank(grid: Grid, k: int):
    """Takes rows by block, the block's vectors before its queries, and holds one block at a time."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, held, block = None, [], None
        for batch in batches:
            if not len(batch):
                continue
            place, ids, cells = (batch.column(c).to_numpy() for c in ("block", "vec_id", "cell"))
            reach, vectors = batch.column("reach").to_numpy(), _matrix(batch.column("vector"))
            asks = reach >= 0
            cuts = np.flatnonzero((place[1:] != place[:-1]) | (asks[1:] != asks[:-1])) + 1
            for start, stop in zip([0, *cuts], [*cuts, len(place)]):
                if place[start] != now:
                    now, held, block = place[start], [], None
                if not asks[start]:
                    held.append((ids[start:stop], cells[start:stop], vectors[start:stop]))
                    continue
                block = block or _Block(*(np.concatenate(part) for part in zip(*held)))
                for some in range(start, stop, QUERIES_AT_ONCE):
                    some = slice(some, min(some + QUERIES_AT_ONCE, stop))
                    found = list(block.nearest(grid, ids[some], vectors[some], reach[some], k))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.repeat([f[0] for f in found], [len(f[1]) for f in found]), pa.int64()),
                         pa.array(np.concatenate([f[1] for f in found]), pa.int64()),
                         pa.array(np.concatenate([f[2] for f in found]), pa.float64())], names=["query_id", "vec_id", "score"])
    return run


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 10, recall: float = 0.97) -> DataFrame:
    """The ``k`` nearest vectors of each query: ``query_id``, ``rank``, ``vec_id`` and ``score``, the Euclidean distance.

    ``vectors`` needs ``vec_id`` (integer) and ``embedding`` (array of numbers); other columns are ignored. ``is_query`` tells
    which rows are queries too. Ties go to the smaller id. Rows without an id, and vectors that are null, zero, or hold
    a null or a number that is not finite take no part, nor do those of another length than most. Exact
    repeats of a row count once; otherwise ids must be unique. With no more than ``k`` other vectors, all are returned. An
    empty table gives an empty result.

    ``recall`` is the share of true neighbours that sample queries find within the sample, which is sparser than the whole
    and so needs a little more. It is not a bound: measure it on your own vectors, and raise it to 1 for a full search.
    """
    empty = vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = vectors.select(vectors["vec_id"].cast("long").alias("vec_id"), vectors["embedding"].cast("array<double>").alias("vector"),
                          F.coalesce(is_query, F.lit(False)).alias("asks"))
    # An infinite or missing number is not below infinity, and neither is one that is not a number.
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    rows = rows.where(F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
    usual = rows.groupBy(F.size("vector").alias("length")).agg(F.count(F.lit(1)).alias("n")).orderBy(
        F.desc("n"), F.desc("length")).first()
    if usual is None:
        return empty
    rows = rows.where(F.size("vector") == usual.length)
    code = F.xxhash64("vector")
    chosen = rows.where(F.pmod(code, F.lit(2**30)) < int(min(1.0, 2 * SAMPLE / usual.n) * 2**30))
    sample = chosen.select("vector").distinct().orderBy(code, "vector").limit(SAMPLE).toArrow()
    if not len(sample):
        sample = rows.select("vector").limit(1).toArrow()
    grid, share = learn_grid(_matrix(sample.column("vector").combine_chunks()), usual.n, k, recall)

    index = stored(rows.mapInArrow(_with_cells(grid), "vec_id long, vector array<double>, asks boolean, cell int"), "cells")
    copies = index.groupBy("cell", F.xxhash64("vector").alias("code")).agg(F.count(F.lit(1)).alias("n"))
    filled = copies.groupBy("cell").agg(F.count(F.lit(1)).alias("distinct"), F.sum("n").alias("n")).toPandas()
    weights, sizes = (np.zeros(len(grid.first) * len(grid.second), np.int64) for _ in range(2))
    weights[filled["cell"]], sizes[filled["cell"]] = filled["distinct"], filled["n"]
    most = max(1, BLOCK_BYTES // (8 * usual.length))
    parts = np.maximum(1, -(-sizes // most))
    # A cell starts a new block unless it fits into the one before it; large cells have blocks of their own.
    blocks, block, room = np.zeros(len(sizes), np.int64), -1, 0
    for cell in np.flatnonzero(sizes):
        if sizes[cell] > room:
            block, room = block + 1, most
        blocks[cell], room = block, room - sizes[cell]
        block += parts[cell] - 1

    places = index.sparkSession.createDataFrame(
        [(int(c), int(blocks[c]), int(parts[c])) for c in np.flatnonzero(sizes)], "cell int, at int, parts int")
    held = index.join(F.broadcast(places), "cell").select(
        (F.col("at") + F.pmod(F.xxhash64("vec_id"), "parts")).cast("int").alias("block"), F.lit(-1.0).alias("reach"),
        "vec_id", "cell", "vector")
    wanted = max(share * weights.sum(), k + 1)
    sent = index.where("asks").select("vec_id", "vector").distinct().mapInArrow(
        _visits(grid, weights, wanted, blocks, parts), "vec_id long, vector array<double>, block int, reach double").select(
        "block", "reach", "vec_id", F.lit(-1).alias("cell"), "vector")
    found = held.unionByName(sent).repartition(int(block) + 1, "block").sortWithinPartitions("block", "reach").mapInArrow(
        _rerank(grid, k), "query_id long, vec_id long, score double")
    return top_k_per_group(found, ["query_id"], [F.col("score"), F.col("vec_id")], k).select("query_id", "rank", "vec_id", "score")

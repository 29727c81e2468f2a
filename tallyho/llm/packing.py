"""Packing of documents into fixed-length training sequences by a grouping genetic algorithm on islands.

Pieces are dealt to islands, each a group of bounded size that one task evolves: crossover injects whole well-filled
sequences of one parent into another, drops the sequences that would repeat a piece, and best-fits the displaced pieces.
Sequences with room left then migrate, whole, to fewer islands and take part in their evolution.
"""

from __future__ import annotations

import random
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyho.llm.encoding import text_encoder
from tallyho.llm.scratch import stored, text_or_empty

Bins = list[list[int]]
PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long, number long"


def best_fit(pieces: list[int], lengths: list[int], capacity: int, bins: Bins) -> Bins:
    """Adds the pieces, longest first, each to the fullest bin with room for it or to a new one."""
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0
    for b, held in enumerate(bins):
        room = capacity - sum(lengths[i] for i in held)
        by_room[room].append(b)
        rooms |= 1 << room
    for i in sorted(pieces, key=lengths.__getitem__, reverse=True):
        fitting = rooms >> lengths[i]
        if fitting:
            room = lengths[i] + (fitting & -fitting).bit_length() - 1
            b = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
            bins[b].append(i)
        else:
            room, b = capacity, len(bins)
            bins.append([i])
        by_room[room - lengths[i]].append(b)
        rooms |= 1 << room - lengths[i]
    return bins


def crossover(donor: Bins, other: Bins, lengths: list[int], capacity: int, rng: random.Random) -> Bins:
    """A child with well-filled bins of ``donor``, the bins of ``other`` they leave intact, and the rest best-fitted."""
    fill = [sum(lengths[i] for i in held) for held in donor]
    bar = sorted(fill)[len(fill) // 2]
    child = [list(held) for held, f in zip(donor, fill) if f >= bar and rng.random() < 0.7]
    taken = {i for held in child for i in held}
    displaced = []
    for held in other:
        if taken.isdisjoint(held):
            child.append(list(held))
        else:
            displaced += [i for i in held if i not in taken]
    return best_fit(displaced, lengths, capacity, child)


def evolve(lengths: list[int], migrants: Bins, capacity: int, seed: int, population: int = 4, generations: int = 12) -> Bins:
    """The best packing found; stops early at the fewest bins that the total length allows."""
    rng = random.Random(seed)
    least = -(-sum(lengths) // capacity)
    settled = {i for held in migrants for i in held}
    free = [i for i in range(len(lengths)) if i not in settled]
    fitness = lambda bins: (len(bins), -sum(sum(lengths[i] for i in held) ** 2 for held in bins))
    everyone = [best_fit(list(range(len(lengths))), lengths, capacity, [])]
    if len(everyone[0]) > least:
        everyone.append(best_fit(free, lengths, capacity, [list(held) for held in migrants]))
        while len(everyone) < population:
            start = rng.sample(range(len(lengths)), len(lengths) // 3)
            everyone.append(best_fit(list(set(range(len(lengths))) - set(start)), lengths, capacity,
                                     best_fit(start, lengths, capacity, [])))
    everyone.sort(key=fitness)
    for _ in range(generations):
        if len(everyone[0]) <= least:
            break
        donor, other = rng.sample(everyone, 2)
        everyone = sorted([*everyone, crossover(donor, other, lengths, capacity, rng)], key=fitness)[:len(everyone)]
    return everyone[0]


def _pieces(tokenizer: str, end_id: int, capacity: int, with_ids: bool):
    """The pieces of every text, each with a ``number`` of its own, and with its ids in little-endian 32-bit words if asked."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, number = text_encoder(tokenizer), TaskContext.get().partitionId() << 40
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoder.encode(batch.column("text"))):
                data = np.append(ids.astype("<u4"), np.uint32(end_id)).astype("<u4")
                for piece, start in enumerate(range(0, len(data), capacity)):
                    part = data[start:start + capacity]
                    row = doc_id, piece, start, len(part), zlib.crc32(part.tobytes()), number
                    rows.append((*row, part.tobytes()) if with_ids else row)
                    number += 1
            kinds = [pa.int64(), pa.int32(), *[pa.int64()] * 4, *[pa.binary()] * with_ids]
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "number", *["ids"] * with_ids]
            columns = list(zip(*rows)) or [[]] * len(kinds)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)
    return run


def _island(capacity: int, epoch: int, last: bool):
    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        lengths = rows["length"].tolist()
        held = rows["sequence_id"].to_numpy()
        migrants = [g.tolist() for g in rows.groupby("sequence_id").indices.values()] if (held >= 0).all() else []
        bins = evolve(lengths, migrants, capacity, seed=int(key[0]))
        order = np.concatenate([np.array(b) for b in bins])
        sizes = np.array([len(b) for b in bins])
        length = rows["length"].to_numpy()[order]
        ends = np.cumsum(length)
        first = np.cumsum(sizes) - sizes
        fill = np.add.reduceat(length, first)
        out = rows.iloc[order].copy()
        out["sequence_id"] = (epoch << 56) + (int(key[0]) << 28) + np.repeat(np.arange(len(bins)), sizes)
        out["offset"] = ends - length - np.repeat((ends - length)[first], sizes)
        out["migrates"] = np.repeat((fill < capacity) & (not last), sizes)
        return out.drop(columns="island")
    return run


def packed(docs: DataFrame, tokenizer: str, end_id: int = 0, capacity: int = 2048, island_size: int = 20_000,
           with_ids: bool = False) -> DataFrame:
    """Encodes every text, appends ``end_id`` and places the documents in as few sequences as it can.

    ``docs`` needs ``doc_id`` (integer) and ``text``; other columns are ignored and a null text counts as empty. Only
    documents longer than ``capacity`` are cut, into pieces of that length and a rest. Returns one row per piece: ``doc_id``,
    ``piece``, ``start`` (of the document's ids before it), ``length``, ``ids_crc32`` (over 4-byte little-endian ids),
    ``sequence_id`` and ``offset`` in the sequence, without gaps; ``with_ids`` adds the ids themselves, as ``ids``. Repeated rows are packed as often as they occur, and an
    empty table gives an empty result.
    """
    rows = docs.select(docs["doc_id"].cast("long").alias("doc_id"), text_or_empty(docs).alias("text"))
    pieces = stored(rows.mapInArrow(
        _pieces(tokenizer, end_id, capacity, with_ids), PIECE + ", ids binary" * with_ids), "pieces")
    open_pieces = pieces.drop("ids").withColumn("sequence_id", F.lit(-1).cast("long"))
    done, left = None, open_pieces.count()
    for epoch in range(3):
        islands = max(1, -(-left // island_size))
        last = epoch == 2 or islands == 1
        home = F.xxhash64("number") if epoch == 0 else F.xxhash64("sequence_id")
        dealt = open_pieces.withColumn("island", F.pmod(home, F.lit(islands))).repartition(islands, "island")
        evolved = stored(dealt.groupBy("island").applyInPandas(
            _island(capacity, epoch, last), f"{PIECE}, sequence_id long, offset long, migrates boolean"), "packed")
        kept = evolved.where("not migrates").drop("migrates")
        done = kept if done is None else done.union(kept)
        if last:
            return (done.join(pieces.select("number", "ids"), "number") if with_ids else done).drop("number")
        open_pieces = evolved.where("migrates").drop("migrates", "offset")
        left = open_pieces.count()

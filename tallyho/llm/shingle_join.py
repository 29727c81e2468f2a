"""Similarity join of texts on word shingles: which documents are linked by a Jaccard similarity threshold.

1. Equal shingle sets are collapsed to one representative, so copies cost nothing further.
2. In any one order of all shingles, two linked texts share one of the first few of each. The order starts with the
   rarest shingles, so a passage that many texts hold proposes only texts that consist of little else.
3. Texts that share such a shingle and are of similar size form a family. Where only a few texts share it, most do so by
   chance: their pairs are tried on short sketches, which rule out unlike sets and never linked ones. A shingle that more
   texts share makes a star of them, never its pairs.
4. Inside each family an inverted index answers a T-occurrence search per text: the rarest lists are merged, the long
   ones are only probed for the candidates found, and the exact similarity decides.
5. Links are contracted to components, and every copy gets its representative's component.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyho.llm.components import connected_components
from tallyho.llm.fingerprints import combine, shingle_sets
from tallyho.llm.scratch import for_join, row_key, stored, text_or_empty

BUCKETS_LOG2, PART = 21, 2**14
FEW = 6  # texts that share a shingle and are still compared in pairs
_BUCKET = np.uint64(64 - BUCKETS_LOG2)


def size_class(size: int, percent: int) -> int:
    """Sets whose sizes allow a link are in the same class or in neighbouring ones."""
    return int(np.log(size) / (np.log(100 / percent) + 1e-9))


def sketch(shingles: np.ndarray) -> bytes:
    """For each of at least as many buckets as the set has shingles, whether an odd number of them falls in there."""
    size = max(64, 1 << (len(shingles) - 1).bit_length())
    odd = np.bincount((shingles & np.uint64(size - 1)).astype(np.int64), minlength=size) & 1
    return np.packbits(odd.astype(np.uint8)).tobytes()


def may_link(sizes: tuple[int, int], sketches: tuple[bytes, bytes], percent: int) -> bool:
    """Whether two sets can be linked. Every bucket that differs holds a shingle of only one set, so no link is ruled out."""
    short, long = sorted((np.frombuffer(s, np.uint8) for s in sketches), key=len)
    apart = int(np.bitwise_count(np.bitwise_xor.reduce(long.reshape(-1, len(short))) ^ short).sum())
    both = sum(sizes)
    return 100 * min(sizes) >= percent * max(sizes) and apart <= both - 2 * -(-percent * both // (100 + percent))


def _set_keys(width: int, percent: int):
    columns = ["n_shingles", "size_class", "set_a", "set_b"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = defaultdict(list)
            for shingles in shingle_sets(batch.column("text"), width):
                rows["n_shingles"].append(len(shingles))
                rows["size_class"].append(size_class(len(shingles), percent) if len(shingles) else None)
                mixed = combine(shingles, shingles[::-1]) if len(shingles) else shingles
                rows["set_a"].append(int(shingles.sum(dtype=np.uint64).view(np.int64)))
                rows["set_b"].append(int(mixed.sum(dtype=np.uint64).view(np.int64)))
                rows["sketch"].append(sketch(shingles) if len(shingles) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("row"), *(pa.array(rows[c], pa.int64()) for c in columns),
                 pa.array(rows["sketch"], pa.binary())], names=["doc_id", "row", *columns, "sketch"])
    return run


def _count_buckets(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2**BUCKETS_LOG2, np.int32)
        for batch in batches:
            for shingles in shingle_sets(batch.column("text"), width):
                counts[shingles >> _BUCKET] += 1
        parts = [(i, zlib.compress(part.tobytes(), 1)) for i, part in enumerate(counts.reshape(-1, PART)) if part.any()]
        yield pa.RecordBatch.from_arrays([pa.array([i for i, _ in parts], pa.int32()), pa.array([c for _, c in parts], pa.binary())],
                                         names=["part", "counts"])
    return run


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = defaultdict(lambda: np.zeros(PART, np.int32))
    for batch in batches:
        for part, counts in zip(batch.column("part").to_pylist(), batch.column("counts").to_pylist()):
            total[part] += np.frombuffer(zlib.decompress(counts), np.int32)
    yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int32()), pa.array([zlib.compress(c.tobytes(), 1) for c in total.values()], pa.binary())],
                                     names=["part", "counts"])


def bucket_counts(texts: DataFrame, width: int) -> np.ndarray:
    """How many texts hold a shingle of each bucket of fingerprints: a table of fixed size, whatever the corpus."""
    schema = "part int, counts binary"
    total = np.zeros((2**BUCKETS_LOG2 // PART, PART), np.int32)
    for part, counts in texts.select("text").mapInArrow(_count_buckets(width), schema).repartition("part").mapInArrow(
            _add_up, schema).collect():
        total[part] = np.frombuffer(zlib.decompress(counts), np.int32)
    return total.ravel()


def first_shingles(shingles: np.ndarray, percent: int, counts: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """Keys of a set, by size class: two linked sets have a key in common in at least one class.

    Linked sets share at least ``percent`` of the larger one, so each has a shared shingle among its first
    ``size - need + 1`` in any order that is the same for all sets; ``counts`` only makes this order start with rare ones.
    Their classes differ by one at most. A set is also entered in the class above its own, where it need only meet sets
    that are larger, and with these it shares more of itself.
    """
    size = len(shingles)
    order = shingles[np.argsort(counts[shingles >> _BUCKET], kind="stable")]
    own = size_class(size, percent)
    needs = -(-percent * size // 100), -(-2 * percent * size // (100 + percent))
    return [(at, combine(order[:size - need + 1], np.uint64(at))) for at, need in zip((own, own + 1), needs)]


def _first_shingles(width: int, percent: int, counts: np.ndarray):
    """Keys of each distinct set of a batch; ``set_a`` tells sets apart, so copies need not be looked up."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = {int(shingles.sum(dtype=np.uint64).view(np.int64)): shingles for shingles in shingle_sets(batch.column("text"), width)
                    if len(shingles)}
            found = [(set_a, *entry) for set_a, shingles in sets.items() for entry in first_shingles(shingles, percent, counts)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([f[0] for f in found], pa.int64()), pa.array([f[1] for f in found], pa.int64()),
                 pa.array([f[2].view(np.int64) for f in found], pa.list_(pa.int64()))], names=["set_a", "size_class", "keys"])
    return run


def _sharing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edges between the entries that have a key in common; rows come sorted by key and entry.

    Up to ``FEW`` entries give all their pairs. More give a star around the first, whose edges are not ``to_try``: two of
    its entries may be linked although neither is linked with the first.
    """
    keys, entries = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def edges(keys: np.ndarray, entries: np.ndarray) -> pa.RecordBatch:
        first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
        sizes = np.diff(first, append=len(keys))
        many, place = np.repeat(sizes > FEW, sizes), np.arange(len(keys)) - np.repeat(first, sizes)
        found = [np.stack([entries[np.flatnonzero(~many & (place >= back)) - back], entries[~many & (place >= back)],
                           np.ones((~many & (place >= back)).sum(), np.int64)], 1) for back in range(1, FEW)]
        star = many & (place > 0)
        found.append(np.stack([np.repeat(entries[first], sizes)[star], entries[star], np.zeros(star.sum(), np.int64)], 1))
        low, high, to_try = np.unique(np.concatenate(found), axis=0).T
        return pa.RecordBatch.from_arrays([pa.array(low), pa.array(high), pa.array(to_try == 1)], names=["low", "high", "to_try"])

    for batch in batches:
        keys, entries = (np.concatenate([kept, batch.column(c).to_numpy()]) for kept, c in ((keys, "key"), (entries, "entry")))
        new = np.concatenate([[True], (keys[1:] != keys[:-1]) | (entries[1:] != entries[:-1])])[:len(keys)]
        keys, entries = keys[new], entries[new]
        last = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
        if len(keys) - last > FEW + 1:  # known to be a star: the next rows only need its first entries, and the last one
            yield edges(keys, entries)
            kept = np.r_[last:last + FEW, len(keys) - 1]
            keys, entries = keys[kept], entries[kept]
        else:
            yield edges(keys[:last], entries[:last])
            keys, entries = keys[last:], entries[last:]
    yield edges(keys, entries)


def _tried(percent: int):
    """Leaves out the edges to try whose sets are too far apart, and those of sets that meet in the class below as well."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(batch.column(c).to_pylist() for c in ("above", "other_above", "n", "other_n", "sketch", "other_sketch")))
            good = [not (above and other) and may_link((n, m), (a, b), percent) for above, other, n, m, a, b in rows]
            yield batch.select(["low", "high"]).filter(pa.array(good, pa.bool_()))
    return run


def link_texts(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For sets of fingerprints, the index of the first set each one is connected to by links.

    Two sets are linked if ``100 * |intersection| >= percent * |union|``. A set must then share at least
    ``need`` of its own shingles with a partner, so a partner is found on at least one of the
    ``size - need + 1`` rarest lists: only those are merged, and the long ones are probed by binary search.
    Sets already reached are taken off, so a family of near copies costs about as much as its text.
    """
    count = len(sets)
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(count), sizes)
    values, lists, lengths = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    postings = np.sort(lists * count + owner)
    ends = np.cumsum(lengths)
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    first = np.full(count, -1)
    left = count
    for seed in range(count):
        if first[seed] >= 0:
            continue
        first[seed], queue, left = seed, [seed], left - 1
        while queue and left:
            at = queue.pop()
            own = lists[offsets[at]:offsets[at + 1]]
            own = own[np.argsort(lengths[own], kind="stable")]
            need = -(-percent * len(own) // 100)
            short, long = own[:len(own) - need + 1], own[len(own) - need + 1:]
            short = short[lengths[short] > 1]
            if not len(short):
                continue
            merged = np.concatenate([postings[ends[i] - lengths[i]:ends[i]] for i in short]) % count
            found, shared = np.unique(merged[first[merged] < 0], return_counts=True)
            near = (100 * sizes[found] >= percent * len(own)) & (100 * len(own) >= percent * sizes[found])
            found, shared = found[near], shared[near]
            for some in range(0, len(found), 1024):
                some = slice(some, some + 1024)
                wanted = long[:, None] * count + found[None, some]
                spot = np.minimum(np.searchsorted(postings, wanted), len(postings) - 1)
                shared[some] += (postings[spot] == wanted).sum(axis=0)
            linked = found[100 * shared >= percent * (len(own) + sizes[found] - shared)]
            first[linked] = seed
            left -= len(linked)
            queue.extend(linked.tolist())
    return first


def _links(width: int, percent: int):
    """Takes texts sorted by family, and holds the shingles of one family at a time."""
    def linked(ids: list[int], sets: list[np.ndarray]) -> pa.RecordBatch:
        pairs = [(ids[i], ids[j]) for i, j in enumerate(link_texts(sets, percent)) if i != j] if len(ids) > 1 else []
        return pa.RecordBatch.from_arrays([pa.array([p[k] for p in pairs], pa.int64()) for k in (0, 1)], names=["doc_id", "linked"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, ids, sets = None, [], []
        for batch in batches:
            places = zip(*(batch.column(c).to_pylist() for c in ("doc_id", "family", "part", "other_part")))
            for (doc_id, *family), shingles in zip(places, shingle_sets(batch.column("text"), width)):
                if family != now:
                    yield linked(ids, sets)
                    now, ids, sets = family, [], []
                ids.append(doc_id)
                sets.append(shingles)
        yield linked(ids, sets)
    return run


def similar_groups(docs: DataFrame, width: int = 5, percent: int = 80, part_size: int = 4000) -> DataFrame:
    """One row per document: ``doc_id``, ``row``, ``n_shingles`` and ``component_id``, the smallest id reachable by links.

    ``docs`` needs ``doc_id`` (integer) and ``text``; other columns are ignored. Words are runs of characters other
    than ASCII white space, A to Z lower-cased. A text with fewer than ``width`` words is one shingle; a null or
    blank text has none and is linked with nothing. Rows that repeat an id count as one document with several
    texts. A row without an id gets a null component. An empty table gives an empty result.
    ``row`` is a key of id and text. A family of more than ``part_size`` texts is searched part against part, so no task holds it whole.
    """
    texts = docs.select(docs["doc_id"].cast("long").alias("doc_id"), row_key(docs).alias("row"),
                        text_or_empty(docs).alias("text"))
    rows = stored(texts.mapInArrow(
        _set_keys(width, percent), "doc_id long, row long, n_shingles long, size_class long, set_a long, set_b long, sketch binary"), "sets")
    linkable = rows.where("n_shingles > 0 and doc_id is not null")
    sets = ["n_shingles", "set_a", "set_b"]
    heads = linkable.groupBy(*sets).agg(F.min(F.struct("doc_id", "row", "size_class", "sketch")).alias("head"))
    heads = stored(heads.select(*sets, "head.*"), "heads")

    entry = F.xxhash64("set_a", "size_class").alias("entry")
    values = texts.where("doc_id is not null").select("text").mapInArrow(
        _first_shingles(width, percent, bucket_counts(texts, width)), "set_a long, size_class long, keys array<long>").select(
        entry, F.explode("keys").alias("key"))
    sharing = stored(values.repartition("key").sortWithinPartitions("key", "entry").mapInArrow(
        _sharing, "low long, high long, to_try boolean").distinct(), "sharing")
    entries = heads.select("row", "set_a", "n_shingles", "sketch", F.posexplode(
        F.array("size_class", F.col("size_class") + 1)).alias("above", "size_class")).withColumn("node", entry)
    side = lambda key, prefix: entries.select(F.col("node").alias(key), F.col("above").alias(f"{prefix}above"), F.col("n_shingles").alias(
        f"{prefix}n"), F.col("sketch").alias(f"{prefix}sketch"))
    alike = sharing.where("to_try").join(side("low", ""), "low").join(side("high", "other_"), "high").mapInArrow(
        _tried(percent), "low long, high long")
    families = stored(connected_components(alike.union(sharing.where("not to_try").select("low", "high")), "low", "high").join(
        entries.select("above", "row", "node"), "node"), "families")

    # Sets of the same class have met in their own, so a family needs a set of its class.
    parts = families.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / part_size).cast("int").alias("parts"), F.min("above").alias("above"))
    placed = families.join(parts.where("above = 0").drop("above"), "component").select(
        "row", F.col("component").alias("family"), "parts",
        F.expr("cast(pmod(xxhash64(node), parts) as int)").alias("own"))
    placed = placed.select("row", "family", "own", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("with"))
    wanted = stored(placed.select("row", "family", F.least("own", "with").alias("part"),
                                  F.greatest("own", "with").alias("other_part")), "places")
    place = ["family", "part", "other_part"]
    links = texts.join(for_join(wanted), "row").select("doc_id", "text", *place).repartition(*place).sortWithinPartitions(*place).mapInArrow(
        _links(width, percent), "doc_id long, linked long")
    copies = linkable.join(heads.select(*sets, F.col("doc_id").alias("linked")), sets).select("doc_id", "linked")
    groups = connected_components(links.union(copies), "doc_id", "linked")
    return rows.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "doc_id", "row", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))

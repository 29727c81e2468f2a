"""Benchmark decontamination: finds documents that hold a benchmark item, with SQL functions only.

1. Every shingle of every document is looked up in the benchmark. A window as long as an item can only resemble it if enough
   of its shingles are found there, and the best such window starts with one. All these windows get a fingerprint.
2. SimHash fingerprints of windows and items meet in a multi-index of four blocks: fingerprints within ``RADIUS`` bits
   differ by at most three bits in one block. Items are indexed under all values within two bits of each block, and windows
   look up all values within one bit, so none is missed.
3. The weighted similarity of the shingles decides.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyho.llm.scratch import row_key, stored
from tallyho.operators.joins import broadcast_if_small

RADIUS = 15
BLOCKS, BITS = 4, 16


def _within(bits: int) -> Column:
    """All masks that change at most ``bits`` bits of a block."""
    masks = [sum(some) for size in range(bits + 1) for some in combinations([1 << b for b in range(BITS)], size)]
    return F.explode(F.from_json(F.lit(str(masks)), "array<int>"))


def words_of(text: Column) -> Column:
    blank = " \t\n\x0b\f\r"
    return F.split(F.btrim(F.lower(F.coalesce(text.cast("string"), F.lit(""))), F.lit(blank)), "[\\x20\\x09-\\x0D]+")


def shingles_of(words: Column, width: int) -> Column:
    """The fingerprint of the ``width`` words from each word on; none if there are fewer words.

    The outer array binds the words to a name, else Spark would split the text again for every shingle.
    """
    return F.transform(F.array(words), lambda held: F.when(F.size(held) >= width, F.transform(
        F.sequence(F.lit(1), F.size(held) - width + 1), lambda i: F.xxhash64(F.slice(held, i, width)))))[0]


def with_blocks(pieces: DataFrame, key: str) -> DataFrame:
    """``key`` and ``blocks``: the SimHash of each row's ``shingles``, cut into blocks.

    Two votes are added up in one number, so that 32 sums count those for 64 bits.
    """
    codes = pieces.select(key, F.explode("shingles").alias("code"))
    votes = codes.groupBy(key).agg(F.count(F.lit(1)).alias("n"), *(
        F.sum(F.shiftright("code", b).bitwiseAND(F.lit(2**32 + 1))).alias(f"v{b}") for b in range(32)))
    vote = lambda b: F.shiftright(f"v{b - 32}", 32) if b >= 32 else F.col(f"v{b}").bitwiseAND(F.lit(2**32 - 1))
    block = lambda k: sum((F.when(2 * vote(BITS * k + b) > F.col("n"), 1 << b).otherwise(0) for b in range(BITS)), F.lit(0))
    return votes.select(key, F.array(*(block(k) for k in range(BLOCKS))).alias("blocks"))


def near_fingerprints(windows: DataFrame, items: DataFrame) -> DataFrame:
    """Pairs of ``window`` and ``item`` of equal ``n_words`` whose ``blocks`` differ by at most ``RADIUS`` bits in all."""
    def entries(df: DataFrame, bits: int) -> DataFrame:
        return df.select("*", F.posexplode("blocks").alias("block", "own")).select("*", _within(bits).alias("mask")).withColumn(
            "value", F.col("own").bitwiseXOR(F.col("mask"))).drop("own", "mask")

    apart = sum((F.bit_count(F.col("blocks")[k].bitwiseXOR(F.col("item_blocks")[k])) for k in range(BLOCKS)), F.lit(0))
    index = entries(items, 2).withColumnRenamed("blocks", "item_blocks")
    return entries(windows, 1).join(index, ["n_words", "block", "value"]).where(apart <= RADIUS).select("window", "item").distinct()


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, width: int = 5, least: float = 0.8) -> DataFrame:
    """One row per document and benchmark item found in it: ``doc_id``, ``row``, ``item_id``, ``start_word``, ``similarity``.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id`` and ``text``; other columns are ignored. Words are
    compared in lower case. The similarity is the weight of the shingles that a window of the item's length and the item share
    over that of all their shingles, where a shingle weighs less the more items hold it; at least ``least`` counts as found.
    Of the windows that start with a shingle of the benchmark, the best one is returned, the first if several are equal. An item of fewer than ``width`` words is too short to tell and is never found;
    null texts hold nothing. ``row`` is a key of the document's id and text, so repeated rows give one hit. Empty tables
    give an empty result. Of pairs that are just similar enough, the fingerprints miss about one in forty.
    """
    items = benchmark.select("item_id", words_of(benchmark["text"]).alias("words")).withColumn("n_words", F.size("words")).where(
        F.col("n_words") >= width).select("item_id", "n_words", shingles_of(F.col("words"), width).alias("shingles"))
    items = stored(items.withColumn("item", F.xxhash64("item_id", "shingles")).dropDuplicates(["item"]), "items")
    parts = items.select("item", "n_words", F.explode("shingles").alias("shingle")).groupBy("item", "n_words", "shingle").agg(
        F.count(F.lit(1)).alias("theirs"))
    weights = parts.groupBy("shingle").agg((1 / (1 + F.log(F.count(F.lit(1))))).alias("weight"))
    parts = stored(parts.join(weights, "shingle"), "parts")
    weighed = parts.groupBy("item", "n_words").agg(F.sum(F.col("weight") * F.col("theirs")).alias("item_weight"))
    # No shingle weighs more than 1, so a window needs at least this many of them.
    needed = weighed.groupBy("n_words").agg(F.greatest(
        F.ceil(least * F.min("item_weight") - 1e-6), F.lit(1)).cast("int").alias("needed"))
    seeds, _ = broadcast_if_small(parts.select("shingle", "n_words").distinct().join(needed, "n_words"))

    texts = docs.select("doc_id", row_key(docs).alias("row"), "text")
    found = texts.select("row", F.posexplode(shingles_of(words_of(F.col("text")), width)).alias("pos", "shingle")).join(
        seeds, "shingle").groupBy("row", "n_words", "needed").agg(F.array_sort(F.collect_set("pos")).alias("at"))
    starts = F.filter("at", lambda pos, i: F.coalesce(
        F.get("at", i + F.col("needed") - 1) <= pos + F.col("n_words") - width, F.lit(False)))
    places = stored(found.select("row", "n_words", starts.alias("starts")).where(F.size("starts") > 0), "places")
    holders, _ = broadcast_if_small(places.select("row").distinct())
    held = texts.join(holders, "row", "left_semi").dropDuplicates(["row"]).select(
        "doc_id", "row", shingles_of(words_of(F.col("text")), width).alias("all"))
    windows = held.join(places, "row").select("doc_id", "row", "n_words", "all", F.explode("starts").alias("start_word")).select(
        "doc_id", "row", "n_words", "start_word", F.slice("all", F.col("start_word") + 1, F.col("n_words") - width + 1).alias("shingles"))
    windows = stored(windows.withColumn("window", F.xxhash64("n_words", "shingles")), "windows")

    # Copies of a passage give equal windows, which are compared once.
    distinct = stored(windows.select("window", "n_words", "shingles").dropDuplicates(["window"]), "distinct-windows")
    lengths = distinct.select("window", "n_words")
    near = stored(near_fingerprints(with_blocks(distinct, "window").join(lengths, "window"),
                                    with_blocks(items, "item").join(items.select("item", "n_words"), "item")), "near")
    ours = distinct.join(near.select("window").distinct(), "window", "left_semi").select(
        "window", F.explode("shingles").alias("shingle")).groupBy("window", "shingle").agg(F.count(F.lit(1)).alias("ours"))
    ours = stored(ours.join(parts.select("shingle", "weight").distinct(), "shingle", "left"), "window-shingles")
    totals = ours.groupBy("window").agg(F.sum(F.coalesce("weight", F.lit(1.0)) * F.col("ours")).alias("window_weight"))
    shared = near.join(ours.where("weight is not null").drop("weight"), "window").join(parts, ["item", "shingle"]).groupBy(
        "window", "item").agg(F.sum(F.col("weight") * F.least("ours", "theirs")).alias("shared"))
    alike = shared.join(totals, "window").join(weighed.drop("n_words"), "item").withColumn(
        "similarity", F.round(F.col("shared") / (F.col("window_weight") + F.col("item_weight") - F.col("shared")), 12)).where(
        F.col("similarity") >= least)
    best = windows.drop("shingles", "n_words").join(alike.select("window", "item", "similarity"), "window").groupBy(
        "doc_id", "row", "item").agg(F.min(F.struct(-F.col("similarity"), "start_word")).alias("best"))
    return best.join(items.select("item", "item_id"), "item").select(
        "doc_id", "row", "item_id", "best.start_word", (-F.col("best")["col1"]).alias("similarity"))

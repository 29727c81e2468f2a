"""Connected components of an edge table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyho.llm.scratch import stored


def _hang_on_smallest(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Moves each node's neighbours onto the smallest of them (and the node itself onto it as well).

    ``edges`` point from the larger to the smaller node. With ``both_ways`` only larger neighbours move
    (the large star); without it only smaller ones do (the small star). The minimum is aggregated on
    the map side and joined back, so a node with very many neighbours is never held by one task.
    """
    around = edges.union(edges.select(F.col("low").alias("high"), F.col("high").alias("low"))) if both_ways else edges
    around = around.select(F.col("high").alias("node"), F.col("low").alias("near"))
    least = around.groupBy("node").agg(F.min("near").alias("least")).select(
        "node", F.least("node", "least").alias("least"))
    moved = around.join(least, "node")
    if both_ways:
        moved = moved.where("near > node").select(F.col("near").alias("high"), F.col("least").alias("low"))
    else:
        moved = moved.select(F.explode(F.array("node", "near")).alias("high"), F.col("least").alias("low"))
    return moved.where("high <> low").distinct()


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """One row per node of ``edges``: ``node`` and ``component``, the smallest node it is connected to.

    Nulls on either side and self-links connect nothing; a node without another link gets no row.
    Each pass is written to the shared folder, which keeps the plan short and survives lost executors.
    Passes go on until the edges no longer change, about log(n) times.
    """
    pairs = edges.where(F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col(left) != F.col(right)))
    now = stored(pairs.select(F.greatest(left, right).alias("high"), F.least(left, right).alias("low")).distinct(),
                 "edges")
    seen = None
    while True:
        digest = now.select(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if digest == seen or digest[0] == 0:
            break
        seen = digest
        now = stored(_hang_on_smallest(_hang_on_smallest(now, True), False), "stars")
    return now.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
        now.select("low", "low").distinct())

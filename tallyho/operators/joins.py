"""Joins with tables that are small as a rule: their size is measured before they are sent to every task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tallyho.session import shared_folder

SMALL_BYTES = 10 * 2**20


def broadcast_if_small(df: DataFrame, most_bytes: int = SMALL_BYTES) -> tuple[DataFrame, bool]:
    """``df``, computed once and kept in the shared checkpoint folder, and whether it is small.

    The bytes of its rows are added up while it is written. Up to ``most_bytes`` it is marked for broadcasting,
    beyond that Spark chooses the join itself.
    """
    shared_folder(df.sparkSession)
    texts = {f.name for f in df.schema if f.dataType.simpleString() in ("string", "binary")}
    width = sum((F.coalesce(F.octet_length(c), F.lit(0)) for c in df.columns if c in texts), F.lit(16 * len(df.columns)))
    size = Observation()
    kept = df.observe(size, F.sum(width).alias("bytes")).checkpoint()
    small = (size.get["bytes"] or 0) <= most_bytes
    return (F.broadcast(kept) if small else kept), small

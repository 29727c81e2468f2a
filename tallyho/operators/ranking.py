"""Top-k lists and full rankings without a single-task window over the whole table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyho.session import shared_folder


def top_k(df: DataFrame, order: Sequence[Column], k: int = 10, rank_col: str | None = "rank") -> DataFrame:
    """The first ``k`` rows in ``order``, numbered ``1..k`` in ``rank_col``.

    ``orderBy().limit()`` plans as a per-partition top-k followed by a merge of at most
    ``k`` rows per partition, so only ``k`` rows ever meet in one task; the numbering window
    then runs over those ``k`` rows alone. ``order`` must break every tie for a stable result.
    """
    head = df.orderBy(*order).limit(k)
    if rank_col is None:
        return head
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of every group, numbered ``1..k`` within the group.

    A ``row_number() <= k`` filter lets Spark cut every group to ``k`` rows on the map side before
    the shuffle, so a huge group costs no more than a small one in the final sort.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    # The filter must sit directly on row_number() for Spark to insert the map-side group limit.
    return (
        df.withColumn("_rn", F.row_number().over(w))
        .filter(F.col("_rn") <= k)
        .withColumn(rank_col, F.col("_rn").cast("int"))
        .drop("_rn")
    )


def top_k_lists(df: DataFrame, lists: dict[str, tuple[Column, Column]], ties: Sequence[Column], k: int,
                list_col: str = "list", key_col: str = "sort_key") -> DataFrame:
    """Several top lists of one table in one pass: ``{list: (condition to take part, key)}``, least keys first.

    Each row appears once for each list that it is on, with the list's name, its ``rank`` there and its key; keys are of
    one type, nulls come last, and ``ties`` must break every tie. Each list is cut to ``k`` rows before the shuffle.
    """
    entries = F.array_compact(F.array(*[
        F.when(part, F.struct(F.lit(name).alias(list_col), key.alias(key_col))) for name, (part, key) in lists.items()]))
    return top_k_per_group(df.select("*", F.inline(entries)), [list_col], [F.col(key_col).asc_nulls_last(), *ties], k)


def rank_all(df: DataFrame, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """Number every row ``1..n`` in ``order`` (which must break all ties), with no limit.

    The rows are range-partitioned and sorted, each row learns its position inside its
    partition, and a table of per-partition row counts (one row per partition, broadcast)
    turns that into a global position. No task ever holds more than one range partition.
    The sorted, positioned rows are checkpointed once into the shared checkpoint folder, so the
    count and the numbering read the same materialised positions (also after a lost executor)
    instead of sorting twice.
    """
    spark = df.sparkSession
    shared_folder(spark)
    n_parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sorted_df = (
        df.repartitionByRange(n_parts, *order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
    )
    # monotonically_increasing_id puts the partition id in the upper 31 bits and the position below.
    sorted_df = sorted_df.withColumn(
        "_pos", F.col("_pos") - F.shiftleft(F.col("_part").cast("bigint"), 33)).checkpoint(eager=True)
    counts = sorted_df.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    ).fillna(0, subset=["_offset"])
    return (
        sorted_df.join(F.broadcast(offsets), "_part")
        .withColumn(rank_col, (F.col("_offset") + F.col("_pos") + 1).cast("int"))
        .drop("_part", "_pos", "_offset")
    )


def running_totals(df: DataFrame, order: Sequence[Column], weight: str, out_col: str) -> DataFrame:
    """Add the sum of ``weight`` over all rows up to each one in ``order``, without a single-task window.

    Rows are sorted by range into partitions, added up inside each, and shifted by the totals of the partitions
    before. ``order`` must break every tie. The sorted rows are checkpointed, so both steps read the same partitions.
    """
    spark = df.sparkSession
    shared_folder(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    placed = df.repartitionByRange(parts, *order).withColumn("_part", F.spark_partition_id()).checkpoint(eager=True)
    before = placed.groupBy("_part").agg(F.sum(weight).alias("_sum")).select("_part", F.coalesce(F.sum("_sum").over(
        Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"))
    inside = F.sum(weight).over(Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0))
    return placed.withColumn("_inside", inside).join(F.broadcast(before), "_part").withColumn(
        out_col, F.col("_before") + F.col("_inside")).drop("_part", "_inside", "_before")

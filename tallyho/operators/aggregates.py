"""Per-key aggregates that combine on the map side, so a hot key never lands whole in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from tallyho.operators.joins import broadcast_if_small


def mean_and_count(df: DataFrame, keys: Sequence[str], measure: str, mean_col: str,
                   count_col: str = "number_of_games") -> DataFrame:
    """Mean of the non-null ``measure`` values per key and how many there were; null keys form one group."""
    return df.groupBy(*keys).agg(
        F.avg(measure).alias(mean_col),
        F.count(measure).alias(count_col),
    )


def at_least(df: DataFrame, count_col: str, minimum: int) -> DataFrame:
    """Keep groups whose count reaches ``minimum`` (a HAVING clause)."""
    return df.filter(F.col(count_col) >= minimum)


def first_rows(df: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str] = (),
               latest: bool = False) -> DataFrame:
    """The first row of every key in ``order`` (ascending, nulls first), or the last one if ``latest``.

    Returns ``keys``, ``order`` and ``values``. Rows equal in ``order`` are told apart by ``values``, the least first.
    Null keys form groups like any other.

    An aggregate over whole rows has to sort them. So a hash aggregation first finds how early each key starts, up to
    the first column of ``order`` that has a fixed width, such as a time, and only the few rows that tie there are
    compared whole. If there are too many keys to send those starts to every task, most keys have few rows,
    and one aggregation over all of them is cheaper than a join.
    """
    best = F.max if latest else F.min
    columns = [*order, *[c for c in values if c not in order]]

    def pick(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*keys).agg(best(F.struct(*columns)).alias("_row")).select(*keys, "_row.*")

    sized = (ArrayType, BinaryType, MapType, StringType, StructType)
    lead = next((i for i, c in enumerate(order) if not isinstance(df.schema[c].dataType, sized)), None)
    if lead is None:
        return pick(df)
    leading = [*keys, *order[:lead + 1]]
    edge = best(order[lead])
    if not latest:  # a null comes before every value, but min skips it
        edge = F.when(F.count(order[lead]) == F.count(F.lit(1)), edge)
    starts = df.groupBy(*leading[:-1]).agg(edge.alias(order[lead]))
    if lead:
        starts = starts.groupBy(*keys).agg(best(F.struct(*order[:lead + 1])).alias("_s")).select(*keys, "_s.*")
    starts, small = broadcast_if_small(starts.toDF(*[f"_start_{i}" for i in range(len(leading))]))
    if not small:
        return pick(df)
    same = [F.col(c).eqNullSafe(F.col(f"_start_{i}")) for i, c in enumerate(leading)]
    return pick(df.join(starts, same, "left_semi"))


def last_value_per_key(df: DataFrame, key: str, value: str, order: Sequence[str], out_col: str) -> DataFrame:
    """The ``value`` of the last row of every key in ``order`` (ascending, nulls first), even when null.

    Rows with equal order columns but differing values resolve to the greatest value.
    """
    return first_rows(df, [key], order, [value], latest=True).select(key, F.col(value).alias(out_col))


def exact_distinct_count(df: DataFrame, col: str, out_col: str) -> DataFrame:
    """The exact number of distinct values of ``col``, counting null as one value. One row."""
    return df.select(col).distinct().agg(F.count(F.lit(1)).alias(out_col))


def approx_distinct_count(df: DataFrame, col: str, out_col: str, rsd: float = 0.01) -> DataFrame:
    """A HyperLogLog++ estimate of the number of distinct values, plus one if any value is null. One row."""
    return df.agg(
        (F.approx_count_distinct(col, rsd) + F.max(F.col(col).isNull().cast("int"))).cast("bigint").alias(out_col)
    )


def first_by(order: Sequence[Column], *values: Column) -> Column:
    """Aggregate that returns ``struct(values...)`` from the row with the least ``order``."""
    return F.min_by(F.struct(*values), F.struct(*order))

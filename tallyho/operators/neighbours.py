"""Exact nearest rows by a few numeric columns, searched box by box instead of pair by pair."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import and_

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyho.session import shared_folder

BOX_POINTS, MOST_BOXES, SAMPLE_PER_BOX, AT_ONCE = 1024, 4096, 64, 256
DECIMALS = 6


def split_boxes(points: np.ndarray, boxes: int) -> np.ndarray:
    """Cuts space at medians of ``points`` into at most ``boxes`` boxes, as an array of (lowest, highest) corners."""
    size = points.shape[1]
    done, open_boxes = [], [(points, np.full(size, -np.inf), np.full(size, np.inf), boxes)]
    while open_boxes:
        inside, low, high, parts = open_boxes.pop()
        axis = int(np.argmax(np.ptp(inside, axis=0))) if len(inside) else 0
        if parts < 2 or len(inside) < 2 or np.ptp(inside[:, axis]) == 0:
            done.append((low, high))
            continue
        values = np.unique(inside[:, axis])
        cut = values[np.clip(np.searchsorted(values, np.median(inside[:, axis])), 1, len(values) - 1)]
        left_high, right_low = high.copy(), low.copy()
        left_high[axis] = right_low[axis] = cut
        below = inside[:, axis] < cut
        open_boxes += [(inside[below], low, left_high, parts // 2), (inside[~below], right_low, high, parts - parts // 2)]
    return np.array(done)


def _box_of(boxes: np.ndarray, at: str) -> Column:
    """The box that holds a position: its lowest corner counts as inside, its highest as outside."""
    size = boxes.shape[2]
    corners = F.expr("array(" + ", ".join(
        "array(" + ", ".join(f"double('{float(x)!r}')" for x in box.ravel()) + ")" for box in boxes) + ")")
    inside = lambda box: reduce(and_, [(F.col(at)[d] >= box[d]) & (F.col(at)[d] < box[size + d]) for d in range(size)])
    return (F.array_position(F.transform(corners, inside), True) - 1).cast("int")


def _searched(queries: np.ndarray, points: np.ndarray, members: list, k: int) -> Iterator[tuple[float, list[tuple]]]:
    """For each query the distance within which ``k + 1`` owners lie, and all members up to it as (distance, id, owner)."""
    for first in range(0, len(queries), AT_ONCE):
        away = np.sqrt(((queries[first:first + AT_ONCE, None] - points) ** 2).sum(axis=2)).round(DECIMALS)
        for distances, order in zip(away, np.argsort(away, axis=1, kind="stable")):
            owners, found, reach = set(), [], np.inf
            for i in order:
                if distances[i] > reach:
                    break
                found += [(float(distances[i]), m["id"], m["owner"]) for m in members[i]]
                owners.update(m["owner"] for m in members[i])
                if len(owners) > k:
                    reach = distances[i]
            yield reach, found


def nearest_others(rows: DataFrame, k: int, box_points: int = BOX_POINTS) -> DataFrame:
    """The ``k`` nearest rows of other owners for every row: ``id``, ``rank`` from 1, ``other_id`` and ``distance``.

    ``rows`` has a unique ``id`` (long), an ``owner`` (long) and the position ``at`` (array of finite doubles, all of one
    length). Distances are Euclidean, rounded to six decimals; ties go to the lower id. Rows at one position are
    searched once and offer only the few members that can be among the nearest, so a position shared by very many rows
    costs no more than another. A first search in a position's own box bounds its distance; the second visits only
    boxes within that bound. The boxes are cut from a sample of bounded size, which affects speed but no result.
    """
    spark = rows.sparkSession
    shared_folder(spark)
    place = Window.partitionBy("at", "owner").orderBy("id")
    few = rows.withColumn("n", F.row_number().over(place)).where(F.col("n") <= k).groupBy("at", "owner").agg(
        F.min("id").alias("first"), F.collect_list("id").alias("ids"))
    few = few.withColumn("n", F.row_number().over(Window.partitionBy("at").orderBy("first"))).where(F.col("n") <= k + 1)
    points = few.select("at", "owner", F.explode("ids").alias("id")).groupBy("at").agg(
        F.collect_list(F.struct("id", "owner")).alias("members")).checkpoint()

    count = points.count()
    wanted = min(MOST_BOXES, -(-count // box_points))
    share = min(1.0, wanted * SAMPLE_PER_BOX / max(1, count))
    sample = [r["at"] for r in points.select("at").sample(share, seed=1).limit(2 * MOST_BOXES * SAMPLE_PER_BOX).collect()]
    boxes = split_boxes(np.array(sample), wanted) if sample else np.array([[[-np.inf], [np.inf]]])

    def visits(group: pd.DataFrame) -> pd.DataFrame:
        at = np.stack(group["at"])
        reach = np.array([r for r, _ in _searched(at, at, list(group["members"]), k)])
        near = []
        for point, bound in zip(at, reach):
            gap = np.maximum(0, np.maximum(boxes[:, 0] - point, point - boxes[:, 1]))
            near.append(np.flatnonzero(np.sqrt((gap ** 2).sum(axis=1)) <= bound + 10.0 ** -DECIMALS))
        return pd.DataFrame({"at": group["at"], "boxes": near})

    def search(queries: pd.DataFrame, inside: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or inside.empty:
            return pd.DataFrame({"at": [], "distance": [], "other_id": [], "other": []})
        found = _searched(np.stack(queries["at"]), np.stack(inside["at"]), list(inside["members"]), k)
        lines = [(at, *entry) for at, (_, entries) in zip(queries["at"], found) for entry in entries]
        return pd.DataFrame(lines, columns=["at", "distance", "other_id", "other"])

    boxed = points.withColumn("box", _box_of(boxes, "at"))
    queries = boxed.groupBy("box").applyInPandas(visits, "at array<double>, boxes array<int>").select(
        "at", F.explode("boxes").alias("box"))
    found = queries.groupBy("box").cogroup(boxed.groupBy("box")).applyInPandas(
        search, "at array<double>, distance double, other_id long, other long")
    best = Window.partitionBy("id").orderBy("distance", "other_id")
    return rows.join(found, "at").where("owner <> other").withColumn("rank", F.row_number().over(best)).where(
        F.col("rank") <= k).select("id", "rank", "other_id", "distance")

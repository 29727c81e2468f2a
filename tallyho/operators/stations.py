"""Station tables drawn from trip ends, and the station-to-station routes between them."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyho.functions.geo import haversine_km
from tallyho.functions.hashing import string_hash_id
from tallyho.functions.timecols import whole_minutes_between
from tallyho.operators.aggregates import first_rows

START_END = {
    "start": ("start_station_name", "start_lat", "start_lng"),
    "end": ("end_station_name", "end_lat", "end_lng"),
}


def trip_ends(trips: DataFrame, order: Sequence[str], names: dict[str, tuple[str, str, str]] = START_END) -> DataFrame:
    """One row per trip end: the order columns, ``side`` (0 start, 1 end), ``name``, ``lat``, ``lng``."""
    def end(side: int, cols: tuple[str, str, str]) -> Column:
        name, lat, lng = cols
        return F.struct(
            F.lit(side).alias("side"), F.col(name).alias("name"),
            F.col(lat).cast("double").alias("lat"), F.col(lng).cast("double").alias("lng"),
        )
    return trips.select(*order, F.inline(F.array(end(0, names["start"]), end(1, names["end"]))))


def first_occurrence_stations(trips: DataFrame, order: Sequence[str],
                              names: dict[str, tuple[str, str, str]] = START_END,
                              station_id: Callable[[Column], Column] = string_hash_id) -> DataFrame:
    """One row per station id: name, lat and lng of the id's first trip end in ``order`` (start before end).

    Ends lacking a name or a coordinate are skipped. Names sharing an id form one station. The first end is
    found per name, so ids are computed for distinct names only and few rows are left to choose between.
    """
    order = [*order, "side"]
    named = first_rows(_located_ends(trips, order[:-1], names), ["name"], order, ["lat", "lng"])
    return (
        named.withColumn("id", station_id(F.col("name")))
        .groupBy("id").agg(F.min(F.struct(*order, "name", "lat", "lng")).alias("_s"))
        .select("id", "_s.name", "_s.lat", "_s.lng")
    )


def _located_ends(trips: DataFrame, order: Sequence[str], names: dict[str, tuple[str, str, str]]) -> DataFrame:
    return trip_ends(trips, order, names).filter(
        F.col("name").isNotNull() & F.col("lat").isNotNull() & F.col("lng").isNotNull())


def names_of_few(ids: DataFrame, trips: DataFrame, order: Sequence[str],
                 names: dict[str, tuple[str, str, str]] = START_END,
                 station_id: Callable[[Column], Column] = string_hash_id) -> DataFrame:
    """``id`` and ``name`` of a short list of stations, as ``first_occurrence_stations`` names them, in one scan.

    ``ids`` must be bounded, such as a top list: it is sent to every task, and only the ends of these stations are compared.
    """
    ends = _located_ends(trips, order, names).withColumn("id", station_id(F.col("name")))
    ours = ends.join(F.broadcast(ids.select("id").distinct()), "id", "left_semi")
    return ours.groupBy("id").agg(F.min(F.struct(*order, "side", "name")).alias("_s")).select("id", "_s.name")


def station_edges(trips: DataFrame, start_name: str = "start_station_name", end_name: str = "end_station_name",
                  carry: Sequence[str] = ("ride_id", "started_at", "ended_at"),
                  station_id: Callable[[Column], Column] = string_hash_id) -> DataFrame:
    """One directed edge per trip with both station names: ``src``/``dst`` ids, the carried columns and minutes."""
    return trips.filter(F.col(start_name).isNotNull() & F.col(end_name).isNotNull()).select(
        station_id(F.col(start_name)).alias("src"),
        station_id(F.col(end_name)).alias("dst"),
        *carry,
        whole_minutes_between("started_at", "ended_at").alias("duration_min"),
    )


def attach_ends(edges: DataFrame, stations: DataFrame) -> DataFrame:
    """Each edge with name, lat and lng of both ends (null when a station is unknown); edges are kept."""
    src = stations.select(F.col("id").alias("src"), F.col("name").alias("src_name"),
                          F.col("lat").alias("src_lat"), F.col("lng").alias("src_lng"))
    dst = stations.select(F.col("id").alias("dst"), F.col("name").alias("dst_name"),
                          F.col("lat").alias("dst_lat"), F.col("lng").alias("dst_lng"))
    return edges.join(src, "src", "left").join(dst, "dst", "left")


def in_degrees(edges: DataFrame) -> DataFrame:
    """Edges arriving at each id; ids with none are absent."""
    return edges.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("in_degree"))


def out_degrees(edges: DataFrame) -> DataFrame:
    """Edges leaving each id; ids with none are absent."""
    return edges.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("out_degree"))


def both_degrees(edges: DataFrame) -> DataFrame:
    """Arrivals and departures per id in one shuffle; ids with neither are absent."""
    ends = edges.select(
        F.inline(F.array(
            F.struct(F.col("dst").alias("id"), F.lit(1).alias("i"), F.lit(0).alias("o")),
            F.struct(F.col("src").alias("id"), F.lit(0).alias("i"), F.lit(1).alias("o")),
        ))
    )
    return ends.groupBy("id").agg(F.sum("i").cast("bigint").alias("in_degree"),
                                  F.sum("o").cast("bigint").alias("out_degree"))


def route_distances(edges: DataFrame, stations: DataFrame) -> DataFrame:
    """Haversine km between the two stations of every distinct connected pair with known positions.

    Pairs are made distinct before the joins, so the trigonometry runs once per route, not per trip.
    """
    pairs = edges.select("src", "dst").distinct()
    s = stations.select(F.col("id").alias("src"), F.col("name").alias("src_name"),
                        F.col("lat").alias("_la1"), F.col("lng").alias("_lo1"))
    d = stations.select(F.col("id").alias("dst"), F.col("name").alias("dst_name"),
                        F.col("lat").alias("_la2"), F.col("lng").alias("_lo2"))
    return pairs.join(s, "src").join(d, "dst").select(
        "src", "dst", "src_name", "dst_name",
        haversine_km("_la1", "_lo1", "_la2", "_lo2").alias("distance_km"),
    )

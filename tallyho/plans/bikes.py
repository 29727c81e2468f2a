"""Bike-share trips as a station graph: ids, stations, edges, degrees, time slices and nearest stations.

A station id is the unsigned 32-bit string hash of its name, so the same name always gets the same
id on every executor without a lookup table. Trips become directed edges from the start station to
the end station; repeated rows and self-loops stay unless a query collapses them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyho.functions.geo import haversine_km
from tallyho.functions.hashing import hash_id_of, string_hash_id
from tallyho.functions.timecols import (
    epoch_millis,
    utc_day,
    whole_minutes_between,
    whole_seconds_between,
)
from tallyho.operators import stations as st
from tallyho.operators.aggregates import first_rows
from tallyho.operators.joins import broadcast_if_small
from tallyho.operators.ranking import top_k, top_k_lists
from tallyho.sources.tables import read_table
from tallyho.sources.trip_lines import parse_trip_lines, reject_trip_lines

UTC = dt.timezone.utc
PERIOD = (dt.datetime(2021, 12, 5, tzinfo=UTC), dt.datetime(2021, 12, 25, tzinfo=UTC))
SOURCE_STATION = "Central Ferry Terminal"
MAX_DISTANCE_KM = 10000.0
MAX_DURATION_MIN = 100000
TOP_K = 10
TRIP_ORDER = ["started_at", "ride_id"]


def load_trips(spark: SparkSession, folder: str) -> DataFrame:
    """The typed trip table."""
    return read_table(spark, folder, "bike_trips")


def load_trip_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The raw trip lines: source_file, line_no and the line text."""
    return read_table(spark, folder, "trip_lines")


# ---------------------------------------------------------------- DataFrame-level building blocks

def stations_of(trips: DataFrame) -> DataFrame:
    """One row per station id with the name and position of its first trip end."""
    return st.first_occurrence_stations(trips, TRIP_ORDER)


def edges_of(trips: DataFrame) -> DataFrame:
    """One directed station edge per trip with both station names."""
    return st.station_edges(trips)


def in_period(edges: DataFrame, period: tuple[dt.datetime, dt.datetime] = PERIOD) -> DataFrame:
    """Trips or edges lying wholly inside ``period``: started at or after its start, ended at or before its end.

    Apply it to the trips before ``edges_of`` so the bounds reach the Parquet scan.
    """
    lower, upper = period
    return edges.filter((F.col("started_at") >= F.lit(lower)) & (F.col("ended_at") <= F.lit(upper)))


def triplets_of(trips: DataFrame) -> DataFrame:
    """Every trip edge with name and position of both stations (null for unknown stations)."""
    cols = ["src", "src_name", "src_lat", "src_lng", "ride_id", "started_at", "ended_at", "duration_min",
            "dst", "dst_name", "dst_lat", "dst_lng"]
    return st.attach_ends(edges_of(trips), stations_of(trips)).select(*cols)


def from_station(triplets: DataFrame, name: str = SOURCE_STATION) -> DataFrame:
    """Triplets leaving the station whose id is that of ``name`` (names sharing the id included)."""
    return triplets.filter(F.col("src") == F.lit(hash_id_of(name)))


def top_in(edges: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` stations with the most arrivals, ties by id."""
    return top_k(st.in_degrees(edges), [F.col("in_degree").desc(), F.col("id").asc()], k).select(
        "rank", "id", "in_degree")


def top_out(edges: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` stations with the most departures, ties by id."""
    return top_k(st.out_degrees(edges), [F.col("out_degree").desc(), F.col("id").asc()], k).select(
        "rank", "id", "out_degree")


def top_both(edges: DataFrame, k: int = TOP_K) -> DataFrame:
    """Both top lists from one count of the edges: ``direction`` (in or out), ``rank``, ``id`` and ``degree``."""
    lists = top_k_lists(st.both_degrees(edges), {
        direction: (F.col(f"{direction}_degree") > 0, -F.col(f"{direction}_degree")) for direction in ("in", "out")
    }, [F.col("id").asc()], k, list_col="direction")
    return lists.select("direction", "rank", "id", (-F.col("sort_key")).alias("degree"))


def with_names(lists: DataFrame, names: DataFrame) -> DataFrame:
    """Top lists with station names; at most two lists of rows take part in the join."""
    return lists.join(names.select("id", "name"), "id", "left").select("direction", "rank", "id", "name", "degree")


def nearest_by_distance(routes: DataFrame, source_id: Column, max_km: float = MAX_DISTANCE_KM) -> DataFrame:
    """The closest other station among the routes leaving ``source_id``; no row without a candidate."""
    cands = routes.filter((F.col("src") == source_id) & (F.col("distance_km") > 0) & (F.col("distance_km") < max_km))
    return top_k(cands, [F.col("distance_km").asc(), F.col("dst_name").asc_nulls_last()], 1, rank_col=None) \
        .select("src_name", "dst_name", "distance_km")


def nearest_by_duration(leaving: DataFrame, max_minutes: int = MAX_DURATION_MIN, exclude_self: bool = False) -> DataFrame:
    """The destination of the shortest trip in ``leaving`` lasting 1 to ``max_minutes - 1`` whole minutes.

    A round trip counts as well, unless ``exclude_self``.
    """
    cands = leaving.filter((F.col("duration_min") > 0) & (F.col("duration_min") < max_minutes))
    if exclude_self:
        cands = cands.filter(F.col("src") != F.col("dst"))
    order = [F.col("duration_min").asc(), F.col("dst_name").asc_nulls_last(), F.col("ride_id").asc()]
    return top_k(cands, order, 1, rank_col=None).select("src_name", "dst_name", "duration_min")


def unique_trips(trips: DataFrame) -> DataFrame:
    """One row per ride_id; copies of a trip are identical, so any one stands for all."""
    return trips.dropDuplicates(["ride_id"])


# ---------------------------------------------------------------- queries over a table folder

def trip_lines_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Typed trips from the raw lines, dropping lines whose timestamps or coordinates do not parse."""
    return parse_trip_lines(load_trip_lines(spark, folder))


def trip_lines_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw line the parser drops, with the reason."""
    return reject_trip_lines(load_trip_lines(spark, folder))


def trip_lines_quoted_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Typed trips from raw lines read as standard CSV, so quoted names may hold commas."""
    return parse_trip_lines(load_trip_lines(spark, folder), quoted=True)


def trip_epoch_millis(spark: SparkSession, folder: str) -> DataFrame:
    """Each trip's start and end in milliseconds since the epoch."""
    return load_trips(spark, folder).select(
        "ride_id", epoch_millis("started_at").alias("start_ms"), epoch_millis("ended_at").alias("end_ms"))


def trip_durations(spark: SparkSession, folder: str) -> DataFrame:
    """Each trip's length in whole minutes, truncated toward zero."""
    return load_trips(spark, folder).select(
        "ride_id", "started_at", "ended_at", whole_minutes_between("started_at", "ended_at").alias("duration_min"))


def station_name_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct station name with its hash id."""
    trips = load_trips(spark, folder)
    names = trips.select(F.explode(F.array("start_station_name", "end_station_name")).alias("name"))
    return names.filter(F.col("name").isNotNull()).distinct().select("name", string_hash_id("name").alias("id"))


def stations_from_trips(spark: SparkSession, folder: str) -> DataFrame:
    """One row per station id with the name and position of its first occurrence."""
    return stations_of(load_trips(spark, folder))


def trip_edges(spark: SparkSession, folder: str) -> DataFrame:
    """One directed station-to-station edge per trip."""
    return edges_of(load_trips(spark, folder))


def trips_in_period(spark: SparkSession, folder: str) -> DataFrame:
    """Trip edges wholly inside 5 to 25 December 2021 (UTC, both bounds inclusive)."""
    return edges_of(in_period(load_trips(spark, folder)))


def station_in_degrees(spark: SparkSession, folder: str) -> DataFrame:
    """Arriving trips per station id; stations with none are absent."""
    return st.in_degrees(edges_of(load_trips(spark, folder)))


def station_out_degrees(spark: SparkSession, folder: str) -> DataFrame:
    """Departing trips per station id; stations with none are absent."""
    return st.out_degrees(edges_of(load_trips(spark, folder)))


def top_arrival_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Ten stations with the most arrivals over all trips."""
    return top_in(edges_of(load_trips(spark, folder)))


def top_departure_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Ten stations with the most departures over all trips."""
    return top_out(edges_of(load_trips(spark, folder)))


def top_stations_named(spark: SparkSession, folder: str) -> DataFrame:
    """Both top-ten lists with station names in place of bare ids."""
    trips = load_trips(spark, folder)
    lists, _ = broadcast_if_small(top_both(edges_of(trips)))
    return with_names(lists, st.names_of_few(lists, trips, TRIP_ORDER))


def trip_triplets(spark: SparkSession, folder: str) -> DataFrame:
    """Every trip edge with both stations' attributes."""
    return triplets_of(load_trips(spark, folder))


def trips_from_station(spark: SparkSession, folder: str, name: str = SOURCE_STATION) -> DataFrame:
    """All trips leaving one station, with both stations' attributes."""
    return from_station(triplets_of(load_trips(spark, folder)), name)


def earliest_trip_per_pair(spark: SparkSession, folder: str) -> DataFrame:
    """Parallel trips between two stations collapsed to the one that started first (ties by ride_id)."""
    trips = load_trips(spark, folder).filter("start_station_name is not null and end_station_name is not null")
    first = first_rows(trips, ["start_station_name", "end_station_name"], TRIP_ORDER, ["ended_at"])
    return edges_of(first).groupBy("src", "dst").agg(F.min(F.struct(*TRIP_ORDER, "ended_at")).alias("_t")).select(
        "src", "dst", "_t.ride_id", "_t.started_at", "_t.ended_at")


def route_distances(spark: SparkSession, folder: str) -> DataFrame:
    """Great-circle km between the stations of every connected pair."""
    trips = load_trips(spark, folder)
    return st.route_distances(edges_of(trips), stations_of(trips))


def nearest_station_by_distance(spark: SparkSession, folder: str, name: str = SOURCE_STATION) -> DataFrame:
    """The closest station reached by a trip from ``name``."""
    trips = load_trips(spark, folder)
    routes = st.route_distances(edges_of(trips), stations_of(trips))
    return nearest_by_distance(routes, F.lit(hash_id_of(name)))


def nearest_station_by_duration(spark: SparkSession, folder: str, name: str = SOURCE_STATION) -> DataFrame:
    """The destination of the shortest single trip from ``name``."""
    return nearest_by_duration(from_station(triplets_of(load_trips(spark, folder)), name))


def nearest_station_all_sources(spark: SparkSession, folder: str) -> DataFrame:
    """For every station, the closest station its trips reach."""
    trips = load_trips(spark, folder)
    routes = st.route_distances(edges_of(trips), stations_of(trips)).filter(
        (F.col("distance_km") > 0) & (F.col("distance_km") < MAX_DISTANCE_KM))
    best = F.min_by(F.struct("src_name", "dst", "dst_name", "distance_km"), F.struct("distance_km", "dst_name"))
    return routes.groupBy("src").agg(best.alias("_b")).select(
        "src", "_b.src_name", "_b.dst", "_b.dst_name", "_b.distance_km")


def station_degrees_in_period(spark: SparkSession, folder: str) -> DataFrame:
    """Arrivals and departures per station over the 5 to 25 December 2021 slice."""
    return st.both_degrees(edges_of(in_period(load_trips(spark, folder))))


def bike_trips_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """One row per ride_id, dropping re-delivered copies."""
    return unique_trips(load_trips(spark, folder))


def daily_flows(trips: DataFrame) -> DataFrame:
    """Departures, arrivals and net inflow per station per UTC day, each ride_id once."""
    trips = unique_trips(trips)
    moves = trips.select(F.inline(F.array(
        F.struct(F.col("start_station_name").alias("station"), utc_day("started_at").alias("day"),
                 F.lit(1).alias("dep"), F.lit(0).alias("arr")),
        F.struct(F.col("end_station_name").alias("station"), utc_day("ended_at").alias("day"),
                 F.lit(0).alias("dep"), F.lit(1).alias("arr")),
    ))).filter(F.col("station").isNotNull())
    flows = moves.groupBy("station", "day").agg(
        F.sum("dep").cast("bigint").alias("departures"), F.sum("arr").cast("bigint").alias("arrivals"))
    return flows.withColumn("net", F.col("arrivals") - F.col("departures"))


def station_daily_flow(spark: SparkSession, folder: str) -> DataFrame:
    """Departures, arrivals and net inflow per station per UTC day, each trip counted once."""
    return daily_flows(load_trips(spark, folder))


def station_rebalancing_need(spark: SparkSession, folder: str) -> DataFrame:
    """Per station and active day, the running bike surplus (positive) or deficit since the first day seen.

    The running sum is taken over each station's daily rows only (one row per active day), after the trips
    have been reduced to daily flows, so no station's trips are ever sorted together.
    """
    flows = daily_flows(load_trips(spark, folder))
    running = Window.partitionBy("station").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return flows.select("station", "day", "net", F.sum("net").over(running).cast("bigint").alias("balance"))


def route_trip_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Trips and mean minutes (fractional) per named start-end route, each trip counted once."""
    trips = unique_trips(load_trips(spark, folder)).filter(
        F.col("start_station_name").isNotNull() & F.col("end_station_name").isNotNull())
    minutes = (F.unix_micros("ended_at") - F.unix_micros("started_at")) / 60_000_000
    return trips.groupBy("start_station_name", "end_station_name").agg(
        F.count(F.lit(1)).alias("trips"), F.avg(minutes).alias("avg_minutes"))


def approx_station_duration_median(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """Exact trip count and sketch-based median duration in seconds per start station."""
    trips = unique_trips(load_trips(spark, folder)).filter(F.col("start_station_name").isNotNull())
    return trips.groupBy("start_station_name").agg(
        F.count(F.lit(1)).alias("trips"),
        F.percentile_approx(whole_seconds_between("started_at", "ended_at"), 0.5, accuracy).alias("median_seconds"),
    )


KM_PER_DEGREE = 111.0  # slightly less than a degree of latitude, so cells are never too small
MATCH_RADIUS_KM = 0.3


def physical_stations(trips: DataFrame) -> DataFrame:
    """One row per physical station: the trimmed, non-empty name, its hash id and its position.

    The position is the coordinate reported most often by docked (non-electric) ends, since electric bikes
    report rounded, jittered GPS points; stations only ever seen by electric bikes use their most common
    point. ``id_collision`` marks stations whose name hashes to the same id as another station's.
    """
    ends = st.trip_ends(trips, ["rideable_type"]).filter(
        F.col("name").isNotNull() & (F.trim("name") != "") & F.col("lat").isNotNull() & F.col("lng").isNotNull()
    ).select(F.trim("name").alias("station"), "lat", "lng",
             (F.col("rideable_type") != "electric_bike").alias("docked"))
    points = ends.groupBy("station", "lat", "lng").agg(
        F.count(F.lit(1)).alias("n"), F.max("docked").alias("docked"))
    best = F.max_by(F.struct("lat", "lng"), F.struct("docked", "n", "lat", "lng"))
    stations = points.groupBy("station").agg(best.alias("_p")).select(
        "station", string_hash_id("station").alias("station_id"),
        F.col("_p.lat").alias("station_lat"), F.col("_p.lng").alias("station_lng"))
    shared = stations.groupBy("station_id").agg((F.count(F.lit(1)) > 1).alias("id_collision"))
    return stations.join(shared, "station_id")


def _cell(col: str, radius_km: float):
    return F.floor(F.col(col) * (KM_PER_DEGREE / radius_km)).cast("bigint")


def reconcile_station_names(trips: DataFrame, radius_km: float = MATCH_RADIUS_KM) -> DataFrame:
    """Map every distinct (name, position) reported by a trip end to a physical station.

    Named ends map by their trimmed name (rule ``exact`` or ``trimmed``). Ends with an empty or missing name
    but a position map to the nearest station within ``radius_km`` (``nearest_by_position``), found by an
    equi-join on grid cells as wide as the radius (each position probes the neighbouring cells too, more of them
    to the east and west the nearer it is to a pole), so no pair of positions and stations is ever enumerated.
    Farther ones, and ends with neither name nor position, stay ``unresolved``.
    """
    stations = physical_stations(trips)
    ends = st.trip_ends(trips, []).groupBy(F.col("name").alias("raw_name"), "lat", "lng").agg(
        F.count(F.lit(1)).alias("ends"))
    named = ends.filter(F.col("raw_name").isNotNull() & (F.trim("raw_name") != "")).withColumn(
        "station", F.trim("raw_name"))
    by_name = named.join(stations, "station", "left").select(
        "raw_name", "lat", "lng", "ends", "station", "station_id", "station_lat", "station_lng",
        haversine_km("lat", "lng", "station_lat", "station_lng").alias("distance_km"),
        F.when(F.col("station_id").isNull(), F.lit("unresolved"))
        .when(F.col("raw_name") == F.col("station"), F.lit("exact")).otherwise(F.lit("trimmed")).alias("rule"),
        "id_collision",
    )
    nameless = ends.filter(F.col("raw_name").isNull() | (F.trim("raw_name") == ""))
    lat_cell, lng_cell = _cell("lat", radius_km), _cell("lng", radius_km)
    sideways = F.ceil(1 / F.greatest(F.cos(F.radians(F.abs("lat") + radius_km / KM_PER_DEGREE)), F.lit(0.01)))
    probes = nameless.filter(F.col("lat").isNotNull() & F.col("lng").isNotNull()).select(
        "*", F.explode(F.sequence(lat_cell - 1, lat_cell + 1)).alias("cell_lat")).select(
        "*", F.explode(F.sequence(lng_cell - sideways, lng_cell + sideways)).alias("cell_lng"))
    cells = stations.select("*", _cell("station_lat", radius_km).alias("cell_lat"),
                            _cell("station_lng", radius_km).alias("cell_lng"))
    near = probes.join(cells, ["cell_lat", "cell_lng"]).withColumn(
        "distance_km", haversine_km("lat", "lng", "station_lat", "station_lng")).filter(
        F.col("distance_km") <= radius_km)
    closest = F.min_by(
        F.struct("station", "station_id", "station_lat", "station_lng", "distance_km", "id_collision"),
        F.struct("distance_km", "station"))
    matched = near.groupBy("raw_name", "lat", "lng", "ends").agg(closest.alias("_s")).select(
        "raw_name", "lat", "lng", "ends", "_s.station", "_s.station_id", "_s.station_lat", "_s.station_lng",
        "_s.distance_km", F.lit("nearest_by_position").alias("rule"), "_s.id_collision")
    keys = ["raw_name", "lat", "lng"]
    unmatched = nameless.join(matched.select(*keys), [nameless[k].eqNullSafe(matched[k]) for k in keys], "left_anti")
    unresolved = unmatched.select(
        "raw_name", "lat", "lng", "ends", *[F.lit(None).cast(t).alias(c) for c, t in [
            ("station", "string"), ("station_id", "bigint"), ("station_lat", "double"), ("station_lng", "double"),
            ("distance_km", "double")]],
        F.lit("unresolved").alias("rule"), F.lit(None).cast("boolean").alias("id_collision"))
    return by_name.unionByName(matched).unionByName(unresolved)


def station_name_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Station name variants and nameless trip ends mapped to physical stations, with the rule used."""
    return reconcile_station_names(load_trips(spark, folder))


def station_hour_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Departures per start station and UTC hour of day (0-23), each trip once, with the hour's share of the
    station's departures: when each station is busy, for rebalancing and dock planning.

    Trips are reduced to (station, hour) counts first; the share then divides by the station total over at
    most 24 rows per station.
    """
    trips = unique_trips(load_trips(spark, folder)).filter(F.col("start_station_name").isNotNull())
    hour = F.floor(F.pmod(F.unix_seconds("started_at"), F.lit(86400)) / 3600).cast("int")
    counts = trips.groupBy("start_station_name", hour.alias("hour")).agg(F.count(F.lit(1)).alias("departures"))
    total = F.sum("departures").over(Window.partitionBy("start_station_name"))
    return counts.withColumn("share", F.col("departures") / total)

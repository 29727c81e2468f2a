"""End-to-end jobs that read delivered files once and publish every result as a Parquet table.

Each job writes its side outputs under ``output_dir`` (which must not hold them yet: nothing is ever
overwritten) and returns its main result read back from what it wrote, so the caller sees exactly what
was published and no lineage reaches the input.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyho.functions.hashing import string_hash_id
from tallyho.operators import stations as st
from tallyho.operators.aggregates import exact_distinct_count
from tallyho.operators.forecast import weekly_counts, weekly_forecast
from tallyho.operators.graph import quickest_paths
from tallyho.operators.ranking import top_k
from tallyho.operators.stats import box_stats, flag_outliers, histogram_quantiles, linear_fit, with_fitted
from tallyho.plans import bikes, followers, football, matches
from tallyho.session import run_folder
from tallyho.sources.delimited import MATCH_SCHEMA, read_csv_declared, read_season_file
from tallyho.sources.graph_lines import DEFAULT_NICKNAME, parse_follow_lines, parse_user_lines
from tallyho.sources.tables import read_table
from tallyho.sources.trip_lines import TIMESTAMPS, TRIP_COLUMNS, parse_trip_lines, with_fields

LINE_ORDER = ["source_file", "line_no"]
REPORT_COLUMNS = ["player_name", "team_placement", "player_kills", "player_assists", "player_dmg"]
PUBLISH_THREADS = 4
FORECAST_FROM = dt.datetime(2022, 1, 1, tzinfo=dt.timezone.utc)
ARCHIVE_TIMESTAMPS = ("yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd'T'HH:mm:ss", "yyyy-MM-dd HH:mm:ss.SSS", "yyyy-MM-dd'T'HH:mm:ss.SSS")
LINE_ENDS = {
    "start": ("start_station", "start_lat", "start_lng"),
    "end": ("end_station", "end_lat", "end_lng"),
}


def _publish(df: DataFrame, output_dir: str, name: str) -> DataFrame:
    """Write one output as ``output_dir/name``; an existing output is never replaced, the job fails instead."""
    path = f"{output_dir}/{name}"
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def _publish_all(outputs: dict[str, DataFrame], output_dir: str) -> dict[str, DataFrame]:
    """Write independent outputs as concurrent Spark jobs; small reports then share the executors
    instead of waiting for each other. Any failed write fails the whole job."""
    with ThreadPoolExecutor(max_workers=max(1, min(PUBLISH_THREADS, len(outputs)))) as pool:
        futures = {name: pool.submit(_publish, df, output_dir, name) for name, df in outputs.items()}
        return {name: future.result() for name, future in futures.items()}


def match_player_report(spark: SparkSession, match_files: str, output_dir: str,
                        storage_level: StorageLevel = StorageLevel.MEMORY_AND_DISK) -> DataFrame:
    """Leaderboards and the distinct player count from delivered match CSV files, reading them once.

    The files are read against the declared match schema, and a wrong header or value in any column fails
    the job. One pass fills the cache at ``storage_level`` before the leaderboards and the count share it. The cache
    holds the columns that they use, and a hash of the whole row, without which Spark would skip the other fields.
    """
    whole = read_csv_declared(spark, match_files, MATCH_SCHEMA)
    rows = whole.select(*REPORT_COLUMNS, F.hash(*whole.columns).alias("checked")).persist(storage_level)
    try:
        rows.count()
        published = _publish_all({
            "distinct_players": exact_distinct_count(rows, "player_name", "distinct_players"),
            "placement_leaderboard_raw": matches.placement_board(rows, named_only=False),
            "kills_leaderboard": matches.kills_board(rows),
            "score_leaderboard": matches.score_board(rows),
        }, output_dir)
        board = matches.placement_board(rows).withColumn("distinct_players", published["distinct_players"].scalar())
        return _publish(board, output_dir, "placement_leaderboard")
    finally:
        rows.unpersist()


def football_forward_report(spark: SparkSession, season_file: str, output_dir: str) -> DataFrame:
    """The ten most effective forwards plus the scorer, age-trend and league-spread tables.

    The semicolon file is parsed once and published; every output reads that table.
    """
    players = _publish(read_season_file(spark, season_file), output_dir, "season_rows")
    scorers = top_k(players, [F.col("goals").desc_nulls_last(), F.col("rk").asc()], football.TOP_K)
    points = football.trend_points(players)
    first = _publish_all({
        "top_scorers": scorers.select("rank", "player", "goals", "squad", "pos", "nation"),
        "age_trend": linear_fit(points, "player_age", "performance"),
        "league_box": box_stats(points, "comp", "performance"),
        "top_forwards": football.best_forwards(players).select(
            "rank", "rk", "player", "squad", "pos", "nation", "performance"),
    }, output_dir)
    _publish_all({
        "age_trend_points": with_fitted(points, "player_age", first["age_trend"]).select(
            "rk", "player", "player_age", "performance", "fitted"),
        "league_outliers": flag_outliers(points, first["league_box"], "comp", "performance").select(
            "comp", "rk", "player", "performance", "is_outlier"),
    }, output_dir)
    return first["top_forwards"]


def bike_station_graph(spark: SparkSession, lines: DataFrame, output_dir: str,
                       period=bikes.PERIOD, source: str = bikes.SOURCE_STATION, k: int = bikes.TOP_K,
                       timestamps: Sequence[str] = TIMESTAMPS,
                       station_id: Callable[[Column], Column] = string_hash_id) -> DataFrame:
    """Raw trip lines to a published station graph with its slice, top lists and nearest stations.

    Parsed trips are written once; the vertex and edge tables and every report read that table.
    Vertices take name and position from the first occurrence of their id in file order. ``timestamps`` lists the patterns
    that trip times may have. ``station_id`` turns a name into an id: the 32-bit name hash merges names that
    collide, while ``xxhash64`` or the name itself keep them apart.
    """
    trips = _publish(parse_trip_lines(lines, timestamps=timestamps), output_dir, "trips")
    graph = _publish_all({
        "vertices": st.first_occurrence_stations(trips, LINE_ORDER, LINE_ENDS, station_id),
        "edges": st.station_edges(trips, "start_station", "end_station",
                                  carry=("source_file", "line_no", "ride_id", "started_at", "ended_at"),
                                  station_id=station_id),
    }, output_dir)
    vertices, edges = graph["vertices"], graph["edges"]
    source_id = F.lit(spark.range(1).select(station_id(F.lit(source))).first()[0])
    routes = st.route_distances(edges, vertices)
    leaving = st.attach_ends(edges.filter(F.col("src") == source_id), vertices)
    degrees = st.both_degrees(edges)
    station_degrees = vertices.join(degrees, "id", "left").select(
        "id", "name", "lat", "lng",
        F.coalesce("in_degree", F.lit(0).cast("bigint")).alias("in_degree"),
        F.coalesce("out_degree", F.lit(0).cast("bigint")).alias("out_degree"),
    )
    return _publish_all({
        "edges_in_period": bikes.in_period(edges, period),
        "top_stations": bikes.with_names(bikes.top_both(edges, k), vertices),
        "nearest_by_distance": bikes.nearest_by_distance(routes, source_id),
        "nearest_by_duration": bikes.nearest_by_duration(leaving),
        "station_degrees": station_degrees,
    }, output_dir)["station_degrees"]


def follower_graph(spark: SparkSession, user_lines: DataFrame, follow_lines: DataFrame, output_dir: str,
                   rounds: int = followers.ROUNDS, names: tuple[str, ...] = followers.NAMED_ACCOUNTS) -> DataFrame:
    """Account and follow lines to a per-account report and the named neighbourhoods.

    The report holds display fields, accounts followed and walk depth. Of several lines for an account, the one with the least
    name counts, and one without a nickname before others. A line whose id is not an integer fails the job.
    """
    parsed = parse_user_lines(user_lines)
    users = _publish(parsed.withColumn("nickname", F.nullif("nickname", F.lit(DEFAULT_NICKNAME))), output_dir, "users")
    follows = _publish(parse_follow_lines(follow_lines), output_dir, "follows")
    return _publish_all({
        "followers_of_named": followers.followers_of(users, follows, names),
        "accounts": followers.follower_report(users, follows, rounds, blank_is_missing=False),
    }, output_dir)["accounts"]


def quarantine_matches(spark: SparkSession, rows: DataFrame, output_dir: str) -> DataFrame:
    """Split match rows into ``rankable`` (unchanged) and ``quarantine`` (with the first rule broken).

    Both tables are written with all columns; the quarantined rows are returned with those that identify them.
    """
    clean, rejected = matches.split_rankable(rows)
    published = _publish_all({
        "rankable": clean,
        "quarantine": rejected,
    }, output_dir)
    return published["quarantine"].select(
        "match_id", "team_id", "player_name", "team_placement", "game_size", "date", "reason")


def load_trip_archive(spark: SparkSession, lines: DataFrame, output_dir: str,
                      timestamps: Sequence[str] = ARCHIVE_TIMESTAMPS) -> DataFrame:
    """A whole archive of trip files as one table with every trip once, and an account of every other line.

    Lines are read as standard CSV, with timestamps in any of the given patterns. A trip that several lines deliver
    is taken from the first of them by file name and line number, so neither order nor repetition of the files matters.
    Writes ``trips``, ``rejects`` (with the reason) and ``files`` (lines loaded, repeated and rejected per file).
    """
    unnamed = F.when(F.col("ride_id") == "", F.lit("no_ride_id"))
    parsed = _publish(with_fields(lines, quoted=True, timestamps=timestamps).select(
        *TRIP_COLUMNS, "value", F.coalesce("reason", unnamed).alias("reason")), output_dir, "parsed_lines")
    kept = parsed.filter("reason is null")
    others = [c for c in TRIP_COLUMNS if c != "ride_id"]
    trips = kept.groupBy("ride_id").agg(F.min(F.struct(*others)).alias("first")).select("ride_id", "first.*")
    published = _publish_all({
        "trips": trips,
        "rejects": parsed.filter("reason is not null").select(*LINE_ORDER, "value", "reason"),
    }, output_dir)
    lines_of = parsed.select("source_file", "reason", F.lit(0).alias("loaded")).unionByName(
        published["trips"].select("source_file", F.lit(None).cast("string").alias("reason"), F.lit(1).alias("loaded")))
    loaded, rejected = F.sum("loaded"), F.count("reason")
    _publish(lines_of.groupBy("source_file").agg(
        loaded.alias("loaded"), (F.count(F.lit(1)) - 2 * loaded - rejected).alias("repeated"), rejected.alias("rejected"),
    ), output_dir, "files")
    return published["trips"]


def station_travel_times(spark: SparkSession, trips: DataFrame, output_dir: str, source: str = bikes.SOURCE_STATION,
                         station_id: Callable[[Column], Column] = lambda name: name) -> DataFrame:
    """The quickest way from ``source`` to every other station over one or more rides, round trips left out.

    A ride between two stations takes the median of their trips, each trip once. ``station_id`` tells stations apart:
    by name unless given; the 32-bit name hash merges names that collide. Also writes the median ``links``,
    the ``stations`` and, as ``nearest_by_duration``, the source's nearest station by a single trip.
    """
    trips = bikes.unique_trips(trips)
    rides = st.station_edges(trips, station_id=station_id)
    names = st.trip_ends(trips, []).filter("name is not null").select("name").distinct()
    micros = F.unix_micros("ended_at") - F.unix_micros("started_at")
    moving = rides.filter((F.col("ended_at") > F.col("started_at")) & (F.col("src") != F.col("dst")))
    medians = histogram_quantiles(moving.withColumn("micros", micros), ["src", "dst"], "micros", [0.5], ["median"])
    published = _publish_all({
        "links": medians.select("src", "dst", "n", (F.col("median") / 1_000_000).alias("seconds")),
        "stations": names.groupBy(station_id(F.col("name")).alias("id")).agg(F.min("name").alias("name")),
    }, output_dir)
    links, stations = published["links"], published["stations"]
    start = station_id(F.lit(source))
    ends = [stations.select(F.col("id").alias(end), F.col("name").alias(f"{end}_name")) for end in ("src", "dst")]
    _publish(bikes.nearest_by_duration(
        rides.filter(F.col("src") == start).join(ends[0], "src").join(ends[1], "dst"), exclude_self=True),
        output_dir, "nearest_by_duration")
    halves = F.round(F.col("seconds") * 2_000_000).cast("bigint")  # a median may end in half a microsecond
    paths = quickest_paths(links.select("src", "dst", halves.alias("time")), start)
    direct = links.filter(F.col("src") == start).select(F.col("dst").alias("id"), F.col("seconds").alias("direct_seconds"))
    return _publish(paths.join(stations, "id").join(direct, "id", "left").select(
        F.col("name").alias("station"), (F.col("time") / 2_000_000).alias("seconds"), "rides", "direct_seconds"),
        output_dir, "travel_times")


# ---------------------------------------------------------------- jobs over a table folder


def match_rows_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Set aside the match rows that cannot be ranked, with the reason, and pass the others on unchanged."""
    return quarantine_matches(spark, matches.load_matches(spark, folder), run_folder(spark, "match-quarantine"))


def bike_station_graph_job(spark: SparkSession, folder: str) -> DataFrame:
    """The station graph job over the raw trip lines table; outputs go to a new run folder."""
    return bike_station_graph(spark, read_table(spark, folder, "trip_lines"), run_folder(spark, "station-graph"))


def trip_archive_load_job(spark: SparkSession, folder: str) -> DataFrame:
    """The archive of raw trip lines as one clean trip table; outputs go to a new run folder."""
    return load_trip_archive(spark, read_table(spark, folder, "trip_lines"), run_folder(spark, "trip-archive"))


def station_travel_times_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quickest ways from the busiest terminal to every other station; outputs go to a new run folder."""
    return station_travel_times(spark, bikes.load_trips(spark, folder), run_folder(spark, "travel-times"))


def station_demand_forecast(spark: SparkSession, trips: DataFrame, output_dir: str, first_hour: dt.datetime = FORECAST_FROM,
                            weeks: int = 8, prior_hours: float = 50.0) -> DataFrame:
    """Expected departures of every station in each hour of the week from ``first_hour``, beside what happened.

    Learns from the ``weeks`` weeks before, never from later trips. Each trip counts once. Also publishes the hourly
    counts and ``forecast_errors``: the mean squared error of the forecast and of repeating the last week.
    """
    counts = _publish(weekly_counts(bikes.unique_trips(trips), "start_station_name", "started_at", first_hour, weeks),
                      output_dir, "weekly_counts")
    rows = _publish(weekly_forecast(counts, "start_station_name", first_hour, weeks, prior_hours), output_dir, "forecast")
    _publish(rows.agg(F.avg(F.pow(F.col("forecast") - F.col("actual"), F.lit(2))).alias("forecast_error"),
                      F.avg(F.pow(F.col("last_week") - F.col("actual"), F.lit(2))).alias("last_week_error")),
             output_dir, "forecast_errors")
    return rows.select(F.col("start_station_name").alias("station"), "hour", "forecast", F.col("actual").alias("departures"))


def station_demand_forecast_job(spark: SparkSession, folder: str) -> DataFrame:
    """Departures of every station forecast for the first week of 2022; outputs go to a new run folder."""
    return station_demand_forecast(spark, bikes.load_trips(spark, folder), run_folder(spark, "demand-forecast"))

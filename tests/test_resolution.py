"""Identity resolution of player names and reconciliation of station name variants, on small built tables."""

import datetime as dt

from tallyho.plans import bikes, matches

UTC = dt.timezone.utc


def test_names_merge_and_guests_keep_one_account_across_matches(spark):
    t = dt.datetime(2018, 1, 1, tzinfo=UTC)
    cols = "match_id string, team_id int, player_name string, date timestamp, player_kills int, player_survive_time double"
    rows = [
        ("m1", 1, "Bob", t, 1, 5.0), ("m1", 2, " bob  ", t, 0, 5.0), ("m2", 1, "bob", t, 0, 5.0),
        ("m1", 3, "guest_player", t, 0, 5.0), ("m2", 3, "guest_player", t, 7, 6.0),  # one device in two matches
        ("m1", 4, "guest_player", t, 1, 9.0), ("m1", 4, "guest_player", t, 2, 9.0), ("m1", 4, "guest_player", t, 2, 9.0),
        ("m1", 5, None, t, 0, 5.0), ("m1", 6, "guest_player", t, 0, 5.0), ("m1", 7, None, t, 0, 5.0),
    ]
    log = [(20, "m1", 3, 5.0), (20, "m2", 3, 6.0), (20, "m2", 3, 6.0), (31, "m1", 4, 9.0), (30, "m1", 4, 9.0), (40, "m1", 5, 5.0)]
    sessions = spark.createDataFrame(log, "device_id bigint, match_id string, team_id int, survive_time double")
    found = matches.with_accounts(spark.createDataFrame(rows, cols), sessions)
    assert sorted((r.match_id, r.team_id, r.player_kills, str(r.account), r.rule) for r in found.collect()) == sorted([
        ("m1", 1, 1, "bob", "case_space"), ("m1", 2, 0, "bob", "case_space"), ("m2", 1, 0, "bob", "exact"),
        ("m1", 3, 0, "device:20", "guest_device"), ("m2", 3, 7, "device:20", "guest_device"),
        ("m1", 4, 1, "device:30", "guest_device"), ("m1", 4, 2, "device:31", "guest_device"), ("m1", 4, 2, "device:31", "guest_device"),
        ("m1", 5, 0, "device:40", "guest_device"), ("m1", 6, 0, "None", "no_session"), ("m1", 7, 0, "None", "no_session"),
    ])


def test_retention_lists_weeks_without_a_return(spark):
    days = [("a", 3), ("a", 3), ("b", 4), ("a", 18), ("c", 10), (None, 30), ("c", 24)]  # days of December 2017; the 4th is a Monday
    rows = [(account, dt.datetime(2017, 12, day, 23, 30, tzinfo=UTC)) for account, day in days]
    found = matches.weekly_retention(spark.createDataFrame(rows, "account string, date timestamp"))
    assert sorted((r.cohort.day, r.week.day, r.players, r.active, r.retention) for r in found.collect()) == [
        (4, 4, 2, 2, 1.0), (4, 11, 2, 0, 0.0), (4, 18, 2, 1, 0.5), (27, 4, 1, 0, 0.0), (27, 11, 1, 0, 0.0),
        (27, 18, 1, 1, 1.0), (27, 27, 1, 1, 1.0)]


def test_station_variants_map_to_physical_stations(spark):
    t = dt.datetime(2021, 12, 1, tzinfo=UTC)
    cols = ("ride_id string, rideable_type string, started_at timestamp, ended_at timestamp, "
            "start_station_name string, end_station_name string, start_lat double, start_lng double, "
            "end_lat double, end_lng double")
    a, b = (41.300000, -72.900000), (41.400000, -72.800000)
    rows = [
        ("r1", "classic_bike", t, t, "Pier A", "Dock B", *a, *b),
        ("r2", "classic_bike", t, t, "Pier A", "Dock B", *a, *b),
        ("r3", "electric_bike", t, t, "Pier A ", "Aa", 41.30, -72.91, 41.50, -72.70),
        ("r4", "electric_bike", t, t, "", "BB", 41.3005, -72.9005, 41.60, -72.60),
        ("r5", "electric_bike", t, t, None, None, 41.90, -72.10, None, None),
    ]
    got = {(r.raw_name, r.lat, r.lng): r for r in bikes.reconcile_station_names(
        spark.createDataFrame(rows, cols)).collect()}
    assert got[("Pier A", *a)].rule == "exact" and got[("Pier A", *a)].station_lat == a[0]
    trimmed = got[("Pier A ", 41.30, -72.91)]
    assert (trimmed.station, trimmed.rule, trimmed.station_lat) == ("Pier A", "trimmed", a[0])
    near = got[("", 41.3005, -72.9005)]
    assert (near.station, near.rule) == ("Pier A", "nearest_by_position") and near.distance_km < 0.1
    assert got[(None, 41.90, -72.10)].rule == "unresolved"
    assert got[("Aa", 41.50, -72.70)].id_collision and got[("BB", 41.60, -72.60)].id_collision
    assert not got[("Dock B", *b)].id_collision
    assert got[(None, None, None)].rule == "unresolved"
    assert len(got) == 8


def test_every_trip_end_is_accounted_for_at_any_radius(spark, data_dir):
    trips = spark.read.parquet(f"{data_dir}/odd/bike_trips.parquet")
    assert bikes.reconcile_station_names(trips).agg({"ends": "sum"}).first()[0] == 2 * trips.count()


def test_a_wide_radius_finds_distant_stations(spark, data_dir):
    trips = spark.read.parquet(f"{data_dir}/odd/bike_trips.parquet").limit(1)
    from pyspark.sql import functions as F
    named = trips.withColumns({"start_station_name": F.lit("Pier"), "start_lat": F.lit(60.0), "start_lng": F.lit(10.0),
                               "end_station_name": F.lit(None).cast("string"), "end_lat": F.lit(60.0), "end_lng": F.lit(10.05)})
    near = [r for r in bikes.reconcile_station_names(named, radius_km=5.0).collect() if r.raw_name is None]
    assert [(r.station, round(r.distance_km, 1)) for r in near] == [("Pier", 2.8)]
    assert [r.rule for r in bikes.reconcile_station_names(named, radius_km=2.0).collect() if r.raw_name is None] == ["unresolved"]

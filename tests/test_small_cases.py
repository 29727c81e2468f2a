"""Hand-computed answers on small tables built here, including null keys, ties and boundary values."""

import datetime as dt

from pyspark.sql import functions as F

from tallyho.functions.hashing import hash_id_of, string_hash_id
from tallyho.operators import stations as st
from tallyho.operators.graph import aggregate_messages, consistent_vertices, walk_depth
from tallyho.operators.stats import box_stats, flag_outliers, linear_fit
from tallyho.plans import bikes, football, matches

UTC = dt.timezone.utc
MATCH_SCHEMA = ("row_id long, player_name string, team_placement int, player_kills int, player_assists int, "
                "player_dmg int, date timestamp, match_id string, team_id int")


def _matches(spark):
    t0 = dt.datetime(2018, 1, 1, tzinfo=UTC)
    rows = [
        (1, "a", 1, 3, 1, 250), (2, "a", 11, 0, 0, 0), (3, "a", 5, 1, 2, 100), (4, "a", 3, 2, 0, 40),
        (5, "b", 2, 9, 0, 900), (6, "b", None, 0, 0, 0),
        (7, None, 4, 0, 0, 0), (8, None, 4, 0, 0, 0), (9, None, 4, 0, 0, 0), (10, None, 4, 0, 0, 0),
    ]
    return spark.createDataFrame(
        [(*r, t0 + dt.timedelta(minutes=r[0]), f"m{r[0]}", 1) for r in rows], MATCH_SCHEMA)


def test_match_scores_and_null_inputs(spark):
    scores = {r.row_id: r.score for r in matches.with_score(_matches(spark)).collect()}
    assert scores == {1: 1600, 2: 900, 3: 1260, 4: 1220, 5: 2790, 6: None, 7: 970, 8: 970, 9: 970, 10: 970}


def test_placement_means_keep_the_null_group(spark):
    got = {r.player_name: (r.average_position, r.number_of_games)
           for r in matches.placement_averages(_matches(spark)).collect()}
    assert got == {"a": (5.0, 4), "b": (2.0, 1), None: (4.0, 4)}


def test_raw_board_ranks_null_group_and_clean_board_drops_it(spark):
    raw = [(r.rank, r.player_name) for r in matches.placement_board(_matches(spark), named_only=False).collect()]
    clean = [(r.rank, r.player_name) for r in matches.placement_board(_matches(spark)).collect()]
    assert raw == [(1, None), (2, "a")]
    assert clean == [(1, "a")]


def test_score_board_orders_by_mean_score(spark):
    got = [(r.player_name, r.average_score, r.number_of_games) for r in matches.score_board(_matches(spark)).collect()]
    assert got == [("b", 2790.0, 1), ("a", 1245.0, 4), (None, 970.0, 4)]


def test_last_placement_takes_the_last_row_even_when_null(spark):
    from tallyho.operators.aggregates import last_value_per_key
    got = {r.player_name: r.placement for r in last_value_per_key(
        _matches(spark), "player_name", "team_placement", ["date", "match_id", "team_id", "team_placement"],
        "placement").collect()}
    assert got == {"a": 3, "b": None, None: 4}


def test_distinct_count_counts_null_once(spark):
    from tallyho.operators.aggregates import approx_distinct_count, exact_distinct_count
    assert exact_distinct_count(_matches(spark), "player_name", "n").first().n == 3
    assert approx_distinct_count(_matches(spark), "player_name", "n").first().n == 3


def test_quarantine_reasons_in_rule_order(spark):
    rows = spark.createDataFrame([
        (None, None, 5, 1, 0, 0, 0, 0.0, 0.0, 1.0),
        ("x", None, 5, 1, 0, 0, 0, 0.0, 0.0, 1.0),
        ("x", 9, 5, 1, 0, 0, 0, 0.0, 0.0, 1.0),
        ("x", 0, 5, 1, 0, 0, 0, 0.0, 0.0, 1.0),
        ("x", 2, 5, -1, 0, 0, 0, 0.0, 0.0, 1.0),
        ("x", 2, 5, 1, 0, 0, 0, float("nan"), 0.0, 1.0),
        ("guest_player", 5, 5, 1, 0, 0, 0, 0.0, 0.0, 0.0),
    ], "player_name string, team_placement int, game_size int, player_kills int, player_assists int, "
       "player_dbno int, player_dmg int, player_dist_ride double, player_dist_walk double, "
       "player_survive_time double")
    reasons = [r.reason for r in matches.quarantine_reason(rows).collect()]
    assert reasons == ["null_name", "null_placement", "placement_out_of_range", "placement_out_of_range",
                       "negative_stat", "negative_stat", None]


def _seasons(spark):
    return spark.createDataFrame([
        (1, "p1", "FW", 501, 10, 50.0, 2.0, 4.0, 1998, "L1"),
        (2, "p2", "MFFW", 900, 1, 20.0, 0.0, 1.0, 1993, "L1"),
        (3, "p3", "FW", 500, 5, 40.0, 0.0, 0.0, 1990, "L1"),
        (4, "p4", "MF", 900, 5, 40.0, 0.0, 0.0, 1990, "L2"),
        (5, "p5", None, 900, 5, 40.0, 0.0, 0.0, 1990, "L2"),
        (6, "p6", " FW", 700, 2, None, 0.0, 0.0, 2000, "L2"),
        (7, "p7", "fw", 700, 2, 10.0, 0.0, 0.0, 2000, "L2"),
    ], "rk long, player string, pos string, minutes_played int, goals int, sot_pct double, sho_pk double, "
       "assists double, born int, comp string")


def test_forwards_filter_is_substring_and_strict(spark):
    assert sorted(r.rk for r in football.forwards(_seasons(spark)).collect()) == [1, 2, 6]


def test_weighted_index_normalises_weights_only(spark):
    row = football.with_performance(_seasons(spark)).filter("rk = 1").first()
    assert abs(row.performance - 53.4 / 2.8) < 1e-9
    scaled = football.with_performance(_seasons(spark), {"goals": 2.0, "sot_pct": 1.6, "sho_pk": 0.6, "assists": 1.4})
    assert abs(scaled.filter("rk = 1").first().performance - row.performance) < 1e-9
    assert football.with_performance(_seasons(spark)).filter("rk = 6").first().performance is None


def test_linear_fit_and_degenerate_x(spark):
    pts = spark.createDataFrame([(20, 10.0), (25, 20.0), (30, 30.0)], "x int, y double")
    fit = linear_fit(pts, "x", "y").first()
    assert abs(fit.slope - 2.0) < 1e-9 and abs(fit.intercept + 30.0) < 1e-9 and fit.n == 3
    flat = linear_fit(spark.createDataFrame([(20, 1.0), (20, 2.0)], "x int, y double"), "x", "y").first()
    assert flat.slope is None and flat.intercept is None and flat.n == 2


def test_box_stats_and_outliers(spark):
    vals = spark.createDataFrame([("g", float(v)) for v in [1, 2, 3, 4, 5, 6, 7, 100]], "comp string, v double")
    box = box_stats(vals, "comp", "v").first()
    assert (box.q1, box.median, box.q3) == (2.75, 4.5, 6.25)
    assert (box.whisker_low, box.whisker_high) == (1.0, 7.0)
    flagged = flag_outliers(vals, box_stats(vals, "comp", "v"), "comp", "v").filter("is_outlier").collect()
    assert [r.v for r in flagged] == [100.0]
    skew = spark.createDataFrame([("g", float(v)) for v in [0, 0, 0, 100]], "comp string, v double")
    assert box_stats(skew, "comp", "v").first().whisker_high == 25.0


def test_station_ids_match_published_values(spark):
    names = {
        "Grove St PATH": 639314359, "Sip Ave": 3758876234, "Hamilton Park": 3808540238,
        "Newport PATH": 3815922404, "Marin Light Rail": 2672553465, "": 0, "é": 233, "Aa": 2112, "BB": 2112,
    }
    df = spark.createDataFrame([(n,) for n in names], "name string")
    got = {r.name: r.id for r in df.select("name", string_hash_id("name").alias("id")).collect()}
    assert got == names


def _trips(spark):
    a, b, c = (40.70, -74.00), (40.71, -74.00), (40.70, -73.989)
    pos = {"A": a, "B": b, "C": c}
    rows = [
        ("r1", "A", "A", dt.datetime(2021, 12, 5, 0, 0, 0), 70),
        ("r2", "A", "B", dt.datetime(2021, 12, 4, 23, 59, 59), 59),
        ("r3", "A", "B", dt.datetime(2021, 12, 10, 8, 0, 0), 150),
        ("r4", "A", "C", dt.datetime(2021, 12, 24, 23, 55, 0), 300),
        ("r5", "B", "C", dt.datetime(2021, 12, 25, 9, 0, 0), 600),
        ("r6", "B", "A", dt.datetime(2021, 11, 30, 23, 55, 0), 600),
    ]
    return spark.createDataFrame([
        (rid, s.replace(tzinfo=UTC), (s + dt.timedelta(seconds=secs)).replace(tzinfo=UTC), src, dst,
         pos[src][0], pos[src][1], pos[dst][0], pos[dst][1])
        for rid, src, dst, s, secs in rows
    ], "ride_id string, started_at timestamp, ended_at timestamp, start_station_name string, "
       "end_station_name string, start_lat double, start_lng double, end_lat double, end_lng double")


def test_period_keeps_trips_wholly_inside(spark):
    assert sorted(r.ride_id for r in bikes.in_period(bikes.edges_of(_trips(spark))).collect()) == ["r1", "r3", "r4"]


def test_durations_truncate_toward_zero(spark):
    got = {r.ride_id: r.duration_min for r in bikes.edges_of(_trips(spark)).collect()}
    assert got == {"r1": 1, "r2": 0, "r3": 2, "r4": 5, "r5": 10, "r6": 10}
    neg = spark.createDataFrame([(dt.datetime(2021, 1, 1, 0, 1, 30, tzinfo=UTC), dt.datetime(2021, 1, 1, tzinfo=UTC))],
                                "s timestamp, e timestamp")
    from tallyho.functions.timecols import whole_minutes_between
    assert neg.select(whole_minutes_between("s", "e").alias("m")).first().m == -1


def test_degrees_and_nearest(spark):
    trips = _trips(spark)
    edges, stations = bikes.edges_of(trips), bikes.stations_of(trips)
    ids = {r.name: r.id for r in stations.collect()}
    ins = {r.id: r.in_degree for r in st.in_degrees(edges).collect()}
    outs = {r.id: r.out_degree for r in st.out_degrees(edges).collect()}
    assert ins == {ids["A"]: 2, ids["B"]: 2, ids["C"]: 2}
    assert outs == {ids["A"]: 4, ids["B"]: 2}
    routes = st.route_distances(edges, stations)
    dist = {(r.src_name, r.dst_name): r.distance_km for r in routes.collect()}
    assert abs(dist[("A", "B")] - 1.111949) < 1e-6 and abs(dist[("A", "C")] - 0.927308) < 1e-6
    assert dist[("A", "A")] == 0.0
    near = bikes.nearest_by_distance(routes, F.lit(hash_id_of("A"))).collect()
    assert [(r.src_name, r.dst_name) for r in near] == [("A", "C")]
    assert bikes.nearest_by_distance(routes, F.lit(hash_id_of("C"))).collect() == []
    leaving = bikes.from_station(st.attach_ends(edges, stations), "A")
    best = bikes.nearest_by_duration(leaving).first()
    assert (best.dst_name, best.duration_min) == ("A", 1)


def test_earliest_trip_per_pair(spark, scratch):
    _trips(spark).write.parquet(f"{scratch}/bike_trips.parquet")
    first = {(r.src, r.dst): r.ride_id for r in bikes.earliest_trip_per_pair(spark, scratch).collect()}
    assert first[hash_id_of("A"), hash_id_of("B")] == "r2"


def test_quartiles_with_one_value_in_most_rows(spark):
    from tallyho.operators.stats import exact_quantiles
    rows = [("x", 5.0)] * 900 + [("x", float(v)) for v in range(100, 200)] + [("y", 1.0), ("y", 2.0), (None, 3.0), ("y", None)]
    got = {r.g: (r.n, r.q1, r.median, r.q3) for r in exact_quantiles(spark.createDataFrame(rows, "g string, v double"), "g", "v").collect()}
    assert got == {"x": (1000, 5.0, 5.0, 5.0), "y": (2, 1.25, 1.5, 1.75), None: (1, 3.0, 3.0, 3.0)}


def _toy_graph(spark):
    users = spark.createDataFrame(
        [(i, f"u{i}", f"nick{i}" if i != 90 else None) for i in (10, 20, 30, 40, 50, 90)], "id long, name string, nickname string")
    follows = spark.createDataFrame([(10, 20), (20, 30), (30, 40), (50, 50), (50, 30)], "src long, dst long")
    return users, follows


def test_toy_graph_degrees_and_depth(spark):
    users, follows = _toy_graph(spark)
    outs = {r.id: r.out_degree for r in aggregate_messages(follows, "src", F.lit(1), F.sum, "out_degree").collect()}
    assert outs == {10: 1, 20: 1, 30: 1, 50: 2}
    vertices = consistent_vertices(users, follows, ["name", "nickname"])
    depth = {r.id: r.distance for r in walk_depth(vertices, follows, 2).collect()}
    assert depth == {10: 0, 20: 1, 30: 2, 40: 2, 50: 2, 90: 0}


def test_chain_depth_is_capped_by_rounds(spark):
    vertices = spark.createDataFrame([(i,) for i in (1, 2, 3, 4)], "id long")
    chain = spark.createDataFrame([(1, 2), (2, 3), (3, 4)], "src long, dst long")
    two = {r.id: r.distance for r in walk_depth(vertices, chain, 2).collect()}
    five = {r.id: r.distance for r in walk_depth(vertices, chain, 5).collect()}
    assert two == {1: 0, 2: 1, 3: 2, 4: 2}
    assert five == {1: 0, 2: 1, 3: 2, 4: 3}


def test_edge_only_ids_become_vertices(spark):
    users, follows = _toy_graph(spark)
    more = follows.unionByName(spark.createDataFrame([(8, 9)], "src long, dst long"))
    vertices = {r.id: r.name for r in consistent_vertices(users, more, ["name", "nickname"]).collect()}
    assert len(vertices) == 8 and vertices[9] is None


def test_hash_forms_agree_on_every_station_name(spark, data_dir):
    from tallyho.functions.hashing import string_hash_id_expression
    trips = spark.read.parquet(f"{data_dir}/odd/bike_trips.parquet")
    names = trips.select(F.col("start_station_name").alias("n")).union(trips.select("end_station_name")).union(
        spark.createDataFrame([("é",), ("Aa",), ("😀 pier",), ("",), (None,)], "n string"))
    mismatches = names.filter(~string_hash_id("n").eqNullSafe(string_hash_id_expression("n")))
    assert mismatches.count() == 0


def test_driver_side_id_equals_column_id(spark):
    names = ["Central Ferry Terminal", "Place de la Façade", "", "😀 pier", "Pier 9, North Slip "]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    assert {r.n: r.id for r in df.select("n", string_hash_id("n").alias("id")).collect()} == {
        n: hash_id_of(n) for n in names}


def test_exact_quantiles_match_numpy_on_a_skewed_group(spark):
    import numpy as np

    from tallyho.operators.stats import exact_quantiles
    rows = [("hot", float((i * 37) % 1001)) for i in range(3000)] + [("cold", float(i)) for i in range(5)] + [
        (None, 1.0), (None, 4.0), ("one", 7.0), ("hot", None)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(5)
    got = {r.g: r for r in exact_quantiles(df, "g", "v").collect()}
    for g in ("hot", "cold", None, "one"):
        vals = [v for k, v in rows if k == g and v is not None]
        q1, med, q3 = np.quantile(vals, [0.25, 0.5, 0.75])
        assert got[g].n == len(vals)
        assert abs(got[g].q1 - q1) < 1e-9 and abs(got[g].median - med) < 1e-9 and abs(got[g].q3 - q3) < 1e-9


def test_box_stats_keep_a_null_group(spark):
    vals = spark.createDataFrame([(None, float(v)) for v in [1, 2, 3, 4, 5, 6, 7, 100]] + [("g", 1.0)],
                                 "comp string, v double")
    box = {r.comp: r for r in box_stats(vals, "comp", "v").collect()}
    assert (box[None].q1, box[None].whisker_high) == (2.75, 7.0) and box["g"].n == 1
    flagged = flag_outliers(vals, box_stats(vals, "comp", "v"), "comp", "v")
    assert flagged.count() == 9 and [r.v for r in flagged.filter("is_outlier").collect()] == [100.0]


def test_follower_report_fails_on_text_ids_that_are_not_integers(spark):
    import pytest

    from tallyho.plans.followers import follower_report
    users = spark.createDataFrame([("1", "u1", None), ("2", "u2", "")], "id string, name string, nickname string")
    good = spark.createDataFrame([("1", "2")], "src string, dst string")
    rows = {r.id: (r.nickname, r.out_degree, r.distance) for r in follower_report(users, good).collect()}
    assert rows == {1: ("NOT DEFINED", 1, 0), 2: ("NOT DEFINED", 0, 1)}
    bad = spark.createDataFrame([("1", "2x")], "src string, dst string")
    with pytest.raises(Exception):
        follower_report(users, bad).collect()


def test_histogram_quantiles_equal_exact_quantiles(spark):
    from tallyho.operators.stats import exact_quantiles, histogram_quantiles
    rows = [("a", i % 7) for i in range(500)] + [("b", 3), ("b", 3), ("b", 9)] + [(None, 1), (None, 2)] + [("a", None)]
    df = spark.createDataFrame(rows, "g string, v int")
    hist = {r.g: r for r in histogram_quantiles(df, ["g"], "v").collect()}
    exact = {r.g: r for r in exact_quantiles(df, "g", "v").collect()}
    assert set(hist) == set(exact) == {"a", "b", None}
    for g in exact:
        assert hist[g].n == exact[g].n
        for q in ("q1", "median", "q3"):
            assert abs(hist[g][q] - exact[g][q]) < 1e-12


def test_quarantine_publishes_both_sides(spark, data_dir, scratch):
    from tallyho.plans.jobs import quarantine_matches
    rows = spark.read.parquet(f"{data_dir}/odd/match_stats.parquet")
    rejected = quarantine_matches(spark, rows, scratch)
    clean = spark.read.parquet(f"{scratch}/rankable")
    assert clean.count() + rejected.count() == rows.count()
    assert clean.columns == rows.columns
    assert clean.filter(F.col("player_name").isNull() | F.col("team_placement").isNull()).count() == 0


def test_results_do_not_depend_on_the_session_time_zone(spark, data_dir):
    from tallyho.sources.trip_lines import parse_trip_lines

    folder = f"{data_dir}/sf0.001"

    def snapshot():
        flow = sorted((r.station, r.day, r.departures, r.arrivals) for r in bikes.station_daily_flow(spark, folder)
                      .collect())
        period = bikes.trips_in_period(spark, folder).count()
        parsed = parse_trip_lines(bikes.load_trip_lines(spark, folder)).agg(
            F.sum(F.unix_micros("started_at")).alias("s"), F.sum("duration_min").alias("d")).first()
        hours = sorted(r[0] for r in bikes.load_trips(spark, folder).select(
            F.unix_seconds(F.window("started_at", "1 hour").start)).distinct().collect())
        return flow, period, tuple(parsed), hours

    key = "spark.sql.session.timeZone"
    saved = spark.conf.get(key)
    try:
        spark.conf.set(key, "UTC")
        utc = snapshot()
        spark.conf.set(key, "America/New_York")
        assert snapshot() == utc
    finally:
        spark.conf.set(key, saved)

"""First and last rows per key against plain Python, with few keys and with too many to broadcast."""

import random

import pytest
from pyspark.sql import functions as F

from tallyho.operators import aggregates, joins
from tallyho.operators.aggregates import first_rows, last_value_per_key
from tallyho.operators.graph import consistent_vertices
from tallyho.operators.ranking import top_k_lists
from tallyho.plans import bikes, followers, matches
from tallyho.plans.jobs import bike_station_graph

ROWS = "key string, file string, at int, note string, v int"


def _plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


def _sortable(row):
    return tuple((x is not None, x) for x in row)


@pytest.mark.parametrize("order", [["at", "note"], ["file", "at", "note"], ["file", "note"]])
@pytest.mark.parametrize("latest", [False, True])
@pytest.mark.parametrize("most_bytes", [10**6, 0])
def test_first_rows_match_plain_python(spark, monkeypatch, order, latest, most_bytes):
    monkeypatch.setattr(aggregates, "broadcast_if_small", lambda df: joins.broadcast_if_small(df, most_bytes))
    rng = random.Random(5)
    pick = lambda *values: rng.choice(values)
    rows = [(pick("a", "b", "c", None), pick("x", "y", None), pick(1, 2, None), pick("p", "q", None), pick(7, 8, None))
            for _ in range(60)]
    names = ROWS.replace(",", "").split()[::2]
    at = [names.index(c) for c in (*order, "v")]
    expected = {}
    for row in rows:
        mine = tuple(row[i] for i in at)
        best = (max if latest else min)(expected.get(row[0], mine), mine, key=_sortable)
        expected[row[0]] = best
    found = first_rows(spark.createDataFrame(rows, ROWS), ["key"], order, ["v"], latest).collect()
    assert {r.key: tuple(r[1:]) for r in found} == expected and len(found) == len(expected)


def test_last_value_is_kept_when_null(spark):
    df = spark.createDataFrame([("a", 1, 5), ("a", 2, None), (None, 1, 3), (None, 1, 4)], "k string, at int, v int")
    got = {r.k: r.last for r in last_value_per_key(df, "k", "v", ["at"], "last").collect()}
    assert got == {"a": None, None: 4}


@pytest.mark.parametrize("query", [
    bikes.stations_from_trips, bikes.earliest_trip_per_pair, matches.last_placement_per_player])
def test_only_tied_rows_are_sorted(spark, data_dir, query):
    plan = _plan(query(spark, f"{data_dir}/sf0.001"))
    deepest = plan[plan.rindex("SortAggregate"):]
    assert "BroadcastHashJoin" in deepest and "LeftSemi" in deepest


@pytest.mark.parametrize("query,scans", [(bikes.top_stations_named, 1), (matches.leaderboard_overlap, 1)])
def test_top_lists_share_a_scan(spark, data_dir, query, scans):
    assert _plan(query(spark, f"{data_dir}/sf0.001")).count("Scan parquet") == scans


def test_vertices_are_distinct_before_they_are_compared(spark, data_dir):
    plan = _plan(followers.follower_graph_vertices(spark, f"{data_dir}/sf0.001"))
    assert plan[plan.rindex("SortAggregate"):].count("HashAggregate") >= 4
    users = spark.createDataFrame([(1, "b"), (1, "a"), (1, "a"), (2, None)], "id int, name string")
    follows = spark.createDataFrame([(1, 3), (1, 3), (None, 2)], "src int, dst int")
    got = sorted(consistent_vertices(users, follows, ["name"]).collect(), key=_sortable)
    assert [tuple(r) for r in got] == [(None, None), (1, "a"), (2, None), (3, None)]


def test_several_top_lists_in_one_pass(spark):
    df = spark.createDataFrame([("a", 3, 1), ("b", 3, 9), ("c", 1, None), ("d", 0, 5)], "id string, up int, down int")
    got = top_k_lists(df, {"low": (F.col("up") > 0, F.col("up")), "high": (F.lit(True), -F.col("down"))}, [F.col("id")], 2)
    assert sorted((r.list, r["rank"], r.id) for r in got.collect()) == [
        ("high", 1, "b"), ("high", 2, "d"), ("low", 1, "c"), ("low", 2, "a")]


def test_station_graph_takes_timestamp_patterns_and_station_ids(spark, scratch):
    # Made-up lines: "Aa" and "BB" share the 32-bit hash, and one trip has its own timestamp style.
    line = "r{},classic_bike,{},{},Aa,1,BB,2,1.0,2.0,3.0,4.0,member"
    values = [line.format(1, "2021-12-06 08:00:00", "2021-12-06 08:05:00"), line.format(2, "06.12.2021 08:00", "06.12.2021 08:07")]
    lines = spark.createDataFrame([("f", i, v) for i, v in enumerate(values, 1)], "source_file string, line_no bigint, value string")
    patterns = ("yyyy-MM-dd HH:mm:ss", "dd.MM.yyyy HH:mm")
    merged = bike_station_graph(spark, lines, f"{scratch}/merged", timestamps=patterns).collect()
    apart = bike_station_graph(spark, lines, f"{scratch}/apart", source="Aa", timestamps=patterns, station_id=F.xxhash64)
    assert [(r.name, r.in_degree, r.out_degree) for r in merged] == [("Aa", 2, 2)]
    assert sorted((r.name, r.in_degree, r.out_degree) for r in apart.collect()) == [("Aa", 0, 2), ("BB", 2, 0)]
    near = spark.read.parquet(f"{scratch}/apart/nearest_by_duration").first()
    assert (near.dst_name, near.duration_min) == ("BB", 5)

"""Regression, influence, travel times and the trip archive against plain Python over whole tables."""

import heapq
import re
import statistics
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallyho.functions.hashing import hash_id_of, string_hash_id
from tallyho.operators.stats import additive_fit
from tallyho.plans import bikes, followers, football, jobs
from tests.test_brute_force import _python_quoted_parse

FOLDERS = pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])


@FOLDERS
def test_performance_drivers_match_least_squares(spark, data_dir, folder_name):
    folder = f"{data_dir}/{folder_name}"
    points = football.trend_points(football.load_seasons(spark, folder)).dropna(subset=["player_age", "performance"]).toPandas()
    leagues = sorted(points["comp"].unique(), key=str.encode)
    age, y = points["player_age"].to_numpy(float), points["performance"].to_numpy(float)
    design = np.column_stack([np.ones(len(y)), age, *[(points["comp"] == c).to_numpy(float) for c in leagues[1:]]])
    got = {r.term: r for r in football.forward_performance_drivers(spark, folder).collect()}
    if len(y) <= design.shape[1] or np.linalg.matrix_rank(design) < design.shape[1]:
        assert got == {}
        return
    estimate = np.linalg.lstsq(design, y, rcond=None)[0]
    rest = ((y - design @ estimate) ** 2).sum()
    errors = np.sqrt(np.diag(np.linalg.inv(design.T @ design)) * rest / (len(y) - design.shape[1]))
    assert list(got) and set(got) == {"intercept", "age", *[f"comp: {c}" for c in leagues[1:]]}
    for name, b, error in zip(["intercept", "age", *[f"comp: {c}" for c in leagues[1:]]], estimate, errors):
        row = got[name]
        assert np.allclose([row.estimate, row.std_error, row.t_value], [b, error, b / error], rtol=1e-7)
        assert row.n == len(y) and np.isclose(row.r_squared, 1 - rest / ((y - y.mean()) ** 2).sum())


def test_no_regression_without_enough_variety(spark):
    fit = lambda rows: additive_fit(spark.createDataFrame(rows, "x double, y double, g string"), "x", "y", "g").count()
    assert fit([(1.0, 1.0, "a"), (2.0, 3.0, "a")]) == 0
    assert fit([(1.0, 1.0, "a"), (1.0, 3.0, "a"), (2.0, 5.0, "b"), (2.0, 4.0, "b")]) == 0
    assert fit([(1.0, 2.0, "a"), (2.0, 2.0, "a"), (3.0, 2.0, "a"), (None, 9.0, "a")]) == 0
    assert fit([]) == 0


@FOLDERS
def test_influence_solves_its_equation(spark, data_dir, folder_name):
    folder = f"{data_dir}/{folder_name}"
    rows = followers.follower_influence_job(spark, folder).collect()
    links = {(r["src"], r["dst"]) for r in pq.read_table(f"{folder}/social_follows.parquet").to_pylist() if r["src"] != r["dst"]}
    place = {r.id: i for i, r in enumerate(rows)}
    assert len(place) == len(rows)
    moves = np.zeros((len(rows), len(rows)))
    for src, dst in links:
        moves[place[dst], place[src]] = 1
    leaving = moves.sum(axis=0)
    moves = np.where(leaving > 0, moves / np.maximum(leaving, 1), 1 / len(rows))
    exact = np.linalg.solve(np.eye(len(rows)) - 0.85 * moves, np.full(len(rows), 0.15 / len(rows)))
    assert np.allclose([r.influence for r in rows], exact, rtol=5e-4)
    arriving = Counter(dst for _, dst in links)
    assert all(r.followers == arriving[r.id] for r in rows)


def _median_links(folder):
    trips = {r["ride_id"]: r for r in pq.read_table(f"{folder}/bike_trips.parquet").to_pylist()}
    times = defaultdict(list)
    for r in trips.values():
        a, b = r["start_station_name"], r["end_station_name"]
        if a is not None and b is not None and a != b and r["ended_at"] > r["started_at"]:
            times[a, b].append((r["ended_at"] - r["started_at"]).total_seconds())
    links = defaultdict(dict)
    for (a, b), seconds in times.items():
        links[a][b] = statistics.median(seconds)
    return links


@FOLDERS
def test_travel_times_match_a_priority_queue_search(spark, data_dir, folder_name):
    folder, source = f"{data_dir}/{folder_name}", bikes.SOURCE_STATION
    links, settled, waiting = _median_links(folder), {}, [(0.0, 0, source)]
    while waiting:
        seconds, rides, at = heapq.heappop(waiting)
        if at not in settled:
            settled[at] = (seconds, rides)
            for to, more in links[at].items():
                heapq.heappush(waiting, (seconds + more, rides + 1, to))
    expected = {s: (*found, links[source].get(s)) for s, found in settled.items() if s != source}
    got = {r.station: (r.seconds, r.rides, r.direct_seconds) for r in jobs.station_travel_times_job(spark, folder).collect()}
    assert got == expected


def test_travel_times_take_the_station_id_function(spark, data_dir, scratch):
    trips = bikes.load_trips(spark, f"{data_dir}/sf0.001")
    jobs.station_travel_times(spark, trips, scratch, station_id=string_hash_id)
    ids = {r.id: r.name for r in spark.read.parquet(f"{scratch}/stations").collect()}
    assert all(i == hash_id_of(name) for i, name in ids.items())
    nearest = spark.read.parquet(f"{scratch}/nearest_by_duration").collect()
    assert len(nearest) == 1 and nearest[0].src_name == bikes.SOURCE_STATION != nearest[0].dst_name


@FOLDERS
def test_archive_keeps_each_trip_once_and_accounts_for_every_line(spark, data_dir, scratch, folder_name):
    lines = spark.read.parquet(f"{data_dir}/{folder_name}/trip_lines.parquet")
    loaded = jobs.load_trip_archive(spark, lines, scratch).collect()
    expected, kept = {}, Counter()
    stamp = re.compile(r"(?<=,)(\d{4}-\d\d-\d\d)[ T](\d\d:\d\d:\d\d)(\.\d{3})?(?=,)")
    rows = sorted(lines.collect(), key=lambda r: (r.source_file.encode(), r.line_no))
    for r in rows:
        parsed = _python_quoted_parse(stamp.sub(r"\1 \2", r.value))
        if parsed and parsed[0]:
            kept[r.source_file] += 1
            expected.setdefault(parsed[0], (r.source_file, r.line_no, parsed[1], parsed[2], *parsed[5:9]))
    assert {r.ride_id: (r.source_file, r.line_no, r.start_station, r.end_station, r.start_lat, r.start_lng, r.end_lat, r.end_lng)
            for r in loaded} == expected and len(loaded) == len(expected)
    first = Counter(file for file, *_ in expected.values())
    total = Counter(r.source_file for r in rows)
    files = {r.source_file: (r.loaded, r.repeated, r.rejected) for r in spark.read.parquet(f"{scratch}/files").collect()}
    assert files == {f: (first[f], kept[f] - first[f], total[f] - kept[f]) for f in total}
    assert spark.read.parquet(f"{scratch}/rejects").count() == sum(total.values()) - sum(kept.values())


def test_archive_reads_every_timestamp_pattern_and_keeps_fractions(spark, scratch):
    # Made-up lines for the test: one trip in each way of writing a time, one repeated, one without an id.
    line = "{},classic_bike,{},2021-12-05 00:10:00,A,S1,B,S2,40.7,-74.0,40.71,-74.0,member"
    times = ["2021-12-05 00:00:00", "2021-12-05T00:00:00", "2021-12-05 00:00:00.250", "2021-12-05T00:00:00.250"]
    values = [line.format(f"r{i}", t) for i, t in enumerate(times)]
    values += [values[0], line.format("", times[0]), line.format("r9", "2021-12-05 00:00:00.2"), line.format("r8", "05/12/2021")]
    lines = spark.createDataFrame([("f.csv", i, v) for i, v in enumerate(values)], "source_file string, line_no long, value string")
    got = jobs.load_trip_archive(spark, lines, scratch).select("ride_id", F.unix_millis("started_at"), "duration_min").collect()
    whole = 1638662400000
    assert sorted(map(tuple, got)) == [("r0", whole, 10), ("r1", whole, 10), ("r2", whole + 250, 9), ("r3", whole + 250, 9)]
    assert [tuple(r) for r in spark.read.parquet(f"{scratch}/files").collect()] == [("f.csv", 4, 1, 3)]

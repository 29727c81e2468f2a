"""Streaming jobs give the batch answer whatever the batch split, and resume after a stop without loss or doubles."""

import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tallyho.plans import bikes, matches
from tallyho.sources.trip_lines import parse_trip_lines
from tallyho.streaming import match_streams, trip_streams
from tallyho.streaming.feeds import parquet_stream
from tests.compare import assert_same_rows


def _split(source: str, folder: str, parts: int, start: int = 0) -> list[str]:
    """Write the table at ``source`` as ``parts`` files of consecutive rows under ``folder``."""
    table = pq.read_table(source)
    os.makedirs(folder, exist_ok=True)
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = f"{folder}/part-{start + i:04d}.parquet"
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def _deliver_twice(data_dir, name, scratch):
    """Deliver a table in four files, stop, then deliver four more files that repeat the first two."""
    feed = f"{scratch}/feed"
    source = f"{data_dir}/sf0.001/{name}.parquet"
    _split(source, feed, 4)
    table = pq.read_table(source)
    step = -(-table.num_rows // 4)
    extra = [table.slice(0, step), table.slice(step, step)]
    return feed, extra


def _add_files(feed, tables, start):
    for i, t in enumerate(tables):
        pq.write_table(t, f"{feed}/part-{start + i:04d}.parquet")


def test_live_stats_match_batch_answer_across_restart(spark, data_dir, scratch):
    feed, extra = _deliver_twice(data_dir, "match_stats", scratch)
    out, ck = f"{scratch}/out", f"{scratch}/ck"
    match_streams.start_live_stats(parquet_stream(spark, feed, 1), out, ck)
    _add_files(feed, extra, 10)
    match_streams.start_live_stats(parquet_stream(spark, feed, 1), out, ck)
    rows = spark.read.parquet(feed)
    expected = rows.groupBy("player_name").agg(
        F.count("team_placement").alias("number_of_games"), F.avg("team_placement").alias("average_position"),
        F.sum("player_kills").cast("bigint").alias("total_kills"))
    assert_same_rows(match_streams.read_live_stats(spark, out).toPandas(), expected.toPandas())


def test_dedup_landing_holds_each_distinct_row_once(spark, data_dir, scratch):
    feed, extra = _deliver_twice(data_dir, "match_stats", scratch)
    out, ck = f"{scratch}/out", f"{scratch}/ck"
    match_streams.start_dedup_landing(parquet_stream(spark, feed, 1), out, ck)
    _add_files(feed, extra, 10)
    match_streams.start_dedup_landing(parquet_stream(spark, feed, 1), out, ck)
    expected = spark.read.parquet(f"{data_dir}/sf0.001/match_stats.parquet").distinct()
    assert_same_rows(match_streams.read_landed_rows(spark, out).toPandas(), expected.toPandas())


def test_career_upsert_ignores_redelivered_rows(spark, data_dir, scratch):
    feed, extra = _deliver_twice(data_dir, "match_stats", scratch)
    out, ck = f"{scratch}/out", f"{scratch}/ck"
    match_streams.start_career_upsert(parquet_stream(spark, feed, 1), out, ck)
    _add_files(feed, extra, 10)
    match_streams.start_career_upsert(parquet_stream(spark, feed, 1), out, ck)
    rows = spark.read.parquet(f"{data_dir}/sf0.001/match_stats.parquet")
    expected = match_streams.careers(matches.distinct_rows(rows))
    assert_same_rows(match_streams.read_careers(spark, out).toPandas(), expected.toPandas())


def test_hourly_departures_count_each_ride_once(spark, data_dir, scratch):
    feed, extra = _deliver_twice(data_dir, "bike_trips", scratch)
    out, ck = f"{scratch}/out", f"{scratch}/ck"
    trip_streams.start_hourly_departures(parquet_stream(spark, feed, 1), out, ck)
    _add_files(feed, extra, 10)
    trip_streams.start_hourly_departures(parquet_stream(spark, feed, 1), out, ck)
    trips = bikes.unique_trips(spark.read.parquet(f"{data_dir}/sf0.001/bike_trips.parquet"))
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("started_at") / 3600) * 3600)
    expected = trips.filter(F.col("start_station_name").isNotNull()).groupBy(
        "start_station_name", hour.alias("window_start")).agg(F.count(F.lit(1)).alias("departures")).select(
        "start_station_name", "window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
        "departures")
    assert_same_rows(trip_streams.read_hourly_departures(spark, out).toPandas(), expected.toPandas())


def test_trip_line_ingest_lands_each_line_once_across_restart(spark, data_dir, scratch):
    feed = f"{scratch}/feed"
    source = f"{data_dir}/sf0.001/trip_lines.parquet"
    table = pq.read_table(source)
    step = -(-table.num_rows // 4)
    os.makedirs(feed)
    _add_files(feed, [table.slice(0, step), table.slice(step, step)], 0)
    out, ck = f"{scratch}/out", f"{scratch}/ck"
    trip_streams.start_trip_line_ingest(parquet_stream(spark, feed, 1), out, ck)
    _add_files(feed, [table.slice(2 * step, step), table.slice(3 * step, step)], 2)
    trip_streams.start_trip_line_ingest(parquet_stream(spark, feed, 1), out, ck)
    lines = spark.read.parquet(source)
    assert_same_rows(trip_streams.read_ingested_trips(spark, out).toPandas(), parse_trip_lines(lines).toPandas())
    quarantined = trip_streams.read_quarantine(spark, out)
    assert quarantined.count() + parse_trip_lines(lines).count() == lines.count()


def test_station_registry_does_not_depend_on_batches(spark, data_dir, scratch):
    feed, extra = _deliver_twice(data_dir, "bike_trips", scratch)
    out, ck = f"{scratch}/out", f"{scratch}/ck"
    trip_streams.start_station_registry(parquet_stream(spark, feed, 1), out, ck)
    _add_files(feed, extra, 10)
    trip_streams.start_station_registry(parquet_stream(spark, feed, 1), out, ck)
    once = f"{scratch}/once"
    trip_streams.start_station_registry(
        parquet_stream(spark, f"{data_dir}/sf0.001/bike_trips.parquet"), once, f"{scratch}/ck-once")
    assert_same_rows(trip_streams.read_station_registry(spark, out).toPandas(),
                     trip_streams.read_station_registry(spark, once).toPandas())


def test_station_registry_matches_brute_force(spark, data_dir, scratch):
    source = f"{data_dir}/odd/bike_trips.parquet"
    out = f"{scratch}/out"
    trip_streams.start_station_registry(parquet_stream(spark, source), out, f"{scratch}/ck")
    got = {r.name: r for r in trip_streams.read_station_registry(spark, out).collect()}
    trips = pq.read_table(source).to_pylist()
    best = {}
    for t in trips:
        for side, (name, seen, lat, lng) in enumerate([
                (t["start_station_name"], t["started_at"], t["start_lat"], t["start_lng"]),
                (t["end_station_name"], t["ended_at"], t["end_lat"], t["end_lng"])]):
            if name is None:
                continue
            entry = best.setdefault(name, {"first": seen, "last": seen, "key": None, "pos": (None, None)})
            entry["first"] = min(entry["first"], seen)
            entry["last"] = max(entry["last"], seen)
            if lat is not None and lng is not None:
                key = (seen, t["ride_id"], side)
                if entry["key"] is None or key > entry["key"]:
                    entry["key"], entry["pos"] = key, (lat, lng)
    assert set(got) == set(best)
    for name, entry in best.items():
        row = got[name]
        assert row.first_seen == entry["first"].replace(tzinfo=None)
        assert row.last_seen == entry["last"].replace(tzinfo=None)
        assert (row.lat, row.lng) == entry["pos"]


def test_dedup_landing_with_rocksdb_state(spark, data_dir, scratch):
    from tallyho.streaming.feeds import use_rocksdb_state
    key = "spark.sql.streaming.stateStore.providerClass"
    saved = spark.conf.get(key)
    use_rocksdb_state(spark)
    try:
        feed, extra = _deliver_twice(data_dir, "match_stats", scratch)
        out, ck = f"{scratch}/out", f"{scratch}/ck"
        match_streams.start_dedup_landing(parquet_stream(spark, feed, 2), out, ck)
        _add_files(feed, extra, 10)
        match_streams.start_dedup_landing(parquet_stream(spark, feed, 2), out, ck)
    finally:
        spark.conf.set(key, saved)
    expected = spark.read.parquet(f"{data_dir}/sf0.001/match_stats.parquet").distinct()
    assert_same_rows(match_streams.read_landed_rows(spark, out).toPandas(), expected.toPandas())


def test_an_attempt_cut_off_midway_neither_loses_nor_doubles_rows(spark, scratch):
    from tallyho.streaming.feeds import read_batches, write_batch
    rows = spark.createDataFrame([(i, "a") for i in range(10)], "k int, v string")
    write_batch(rows, f"{scratch}/log", 0)
    # What a stop leaves behind: some rows of batch 1 in place, and no commit.
    rows.limit(3).withColumns({"batch_id": F.lit(1), "attempt": F.lit("cut-off")}).write.mode("append").partitionBy(
        "batch_id", "attempt").parquet(f"{scratch}/log/rows")
    write_batch(rows, f"{scratch}/log", 1)
    write_batch(rows.limit(1), f"{scratch}/log", 1)
    got = sorted((r.batch_id, r.k) for r in read_batches(spark, f"{scratch}/log", "k int, v string").collect())
    assert got == [(b, k) for b in (0, 1) for k in range(10)]


def test_merged_table_reads_only_its_last_part(spark, scratch, monkeypatch):
    from tallyho.streaming import feeds
    monkeypatch.setattr(feeds, "PART_BATCHES", 3)
    schema, path, want = "k int, v string", f"{scratch}/table", {}
    assert feeds.read_merged(spark, path, schema, ["k"]).count() == 0
    for batch_id in (0, 1, 2, 3, 3, 4, 10, 11):  # one batch is replayed, and one part gets no batch
        rows = [(batch_id % 4, f"b{batch_id}"), (100 + batch_id, None)]
        want.update(rows)
        feeds.merge_batch(spark.createDataFrame(rows, schema), path, batch_id, schema, ["k"])
    table = feeds.read_merged(spark, path, schema, ["k"])
    assert sorted(map(tuple, table.collect())) == sorted(want.items())
    assert all("/table/3/" in f for f in table.inputFiles() if "/table/" in f)


def test_reading_when_no_batch_had_rows(spark, scratch):
    lines = spark.createDataFrame([("f", 1, "r,x,2021-12-01 00:00:00,2021-12-01 00:10:00,A,i,B,j,1.0,2.0,3.0,4.0,member")],
                                  "source_file string, line_no bigint, value string")
    lines.write.parquet(f"{scratch}/feed")
    trip_streams.start_trip_line_ingest(parquet_stream(spark, f"{scratch}/feed"), f"{scratch}/out", f"{scratch}/ck")
    assert trip_streams.read_quarantine(spark, f"{scratch}/out").count() == 0
    assert trip_streams.read_ingested_trips(spark, f"{scratch}/out").first().duration_min == 10


def test_published_tables_are_never_replaced(spark, scratch):
    import pytest

    from tallyho.plans.jobs import _publish
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    _publish(rows, scratch, "out")
    with pytest.raises(Exception):
        _publish(rows, scratch, "out")

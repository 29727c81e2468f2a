"""The hourly demand forecast against plain counts, and its independence from later trips and repeated rows."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallyho.plans import bikes, jobs

WEEK = dt.timedelta(days=7)
START = dt.datetime(2022, 1, 1)


def _rows(df):
    return {(r.station, r.hour): r for r in df.collect()}


@pytest.mark.parametrize("folder_name", ["sf0.01", "sf0.1", "odd"])
def test_forecast_beats_the_last_week(spark, data_dir, scratch, folder_name):
    trips = bikes.load_trips(spark, f"{data_dir}/{folder_name}")
    got = _rows(jobs.station_demand_forecast(spark, trips, scratch))
    known = {r.ride_id: (r.start_station_name, r.started_at.replace(minute=0, second=0, microsecond=0))
             for r in trips.select("ride_id", "start_station_name", "started_at").collect()}
    counts = Counter(known.values())
    stations = {s for s, hour in counts if s is not None and hour < START}
    assert set(got) == {(s, START + dt.timedelta(hours=h)) for s in stations for h in range(168)}
    assert all(r.departures == counts[key] and r.forecast >= 0 for key, r in got.items())
    error = sum((r.forecast - r.departures) ** 2 for r in got.values()) / len(got)
    plain = sum((counts[s, hour - WEEK] - r.departures) ** 2 for (s, hour), r in got.items()) / len(got)
    written = spark.read.parquet(f"{scratch}/forecast_errors").first()
    assert abs(written.forecast_error - error) < 1e-9 and abs(written.last_week_error - plain) < 1e-9
    assert error <= 0.75 * plain, error / plain


def test_later_trips_and_repeats_change_no_forecast(spark, data_dir, scratch):
    trips = bikes.load_trips(spark, f"{data_dir}/sf0.001")
    early = trips.where(F.col("started_at") < F.lit("2022-01-01").cast("timestamp"))
    first = _rows(jobs.station_demand_forecast(spark, trips, f"{scratch}/a"))
    second = _rows(jobs.station_demand_forecast(spark, early.union(early), f"{scratch}/b"))
    assert first.keys() == second.keys() and all(abs(first[k].forecast - second[k].forecast) < 1e-9 for k in first)
    assert not any(r.departures for r in second.values())
    later = jobs.station_demand_forecast(spark, trips, f"{scratch}/c", dt.datetime(2023, 1, 1, tzinfo=dt.timezone.utc))
    assert later.agg(F.sum("forecast"), F.sum("departures")).first() == (0, 0)
    assert jobs.station_demand_forecast(spark, trips.limit(0), f"{scratch}/d").count() == 0

"""Streaming jobs over trips: raw line ingest with quarantine, hourly departures, the station registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyho.session import run_folder
from tallyho.sources.trip_lines import TRIP_COLUMNS, with_fields
from tallyho.streaming.feeds import (
    merge_batch,
    read_batches,
    read_merged,
    run_available,
    table_stream,
    use_rocksdb_state,
    write_batch,
)

HOUR = "1 hour"
LANDED_TRIPS = (
    "source_file string, line_no bigint, ride_id string, start_station string, end_station string, started_at timestamp,"
    "ended_at timestamp, start_lat double, start_lng double, end_lat double, end_lng double, duration_min bigint"
)
QUARANTINE = "source_file string, line_no bigint, value string, reason string"
HOURLY = "start_station_name string, window_start timestamp, window_end timestamp, departures bigint"
SIGHTINGS = (
    "name string, first_seen timestamp, last_seen timestamp,"
    "position struct<seen:timestamp,ride_id:string,side:int,lat:double,lng:double>"
)


def _start(writer, trigger: dict | None) -> StreamingQuery:
    return run_available(writer) if trigger is None else writer.trigger(**trigger).start()


# ---------------------------------------------------------------- raw line ingest

def start_trip_line_ingest(lines: DataFrame, output_dir: str, checkpoint_dir: str, trigger: dict | None = None
                           ) -> StreamingQuery:
    """Parse streamed trip lines into ``output_dir/trips`` and set failing lines aside in ``quarantine``.

    Each micro-batch is parsed once (cached for its two writes) and written under its batch id, so a
    batch replayed after a stop lands exactly once.
    """
    def land(batch: DataFrame, batch_id: int) -> None:
        parsed = with_fields(batch).persist()
        try:
            write_batch(parsed.filter(F.col("reason").isNull()).select(*TRIP_COLUMNS),
                        f"{output_dir}/trips", batch_id)
            write_batch(parsed.filter(F.col("reason").isNotNull()).select(
                "source_file", "line_no", "value", "reason"), f"{output_dir}/quarantine", batch_id)
        finally:
            parsed.unpersist()

    return _start(lines.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(land), trigger)


def read_ingested_trips(spark: SparkSession, output_dir: str) -> DataFrame:
    """The trips landed so far."""
    return read_batches(spark, f"{output_dir}/trips", LANDED_TRIPS).drop("batch_id")


def read_quarantine(spark: SparkSession, output_dir: str) -> DataFrame:
    """The lines set aside so far, with the rule each broke."""
    return read_batches(spark, f"{output_dir}/quarantine", QUARANTINE).drop("batch_id")


# ---------------------------------------------------------------- hourly departures

def hourly_departures(trips: DataFrame) -> DataFrame:
    """Distinct trips per start station per UTC hour of ``started_at`` in a trip stream.

    A re-delivered ride_id is dropped by the de-duplication state; no watermark is set, so a late trip
    still counts toward its hour whenever it arrives.
    """
    return (
        trips.dropDuplicates(["ride_id"])
        .filter(F.col("start_station_name").isNotNull())
        .groupBy("start_station_name", F.window("started_at", HOUR).alias("w"))
        .agg(F.count(F.lit(1)).alias("departures"))
        .select("start_station_name", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                "departures")
    )


def start_hourly_departures(trips: DataFrame, output_dir: str, checkpoint_dir: str, trigger: dict | None = None
                            ) -> StreamingQuery:
    """Keep ``output_dir/changes`` current: each micro-batch appends the (station, hour) counts it changed."""
    use_rocksdb_state(trips.sparkSession)
    writer = (
        hourly_departures(trips).writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(lambda batch, batch_id: merge_batch(
            batch, f"{output_dir}/changes", batch_id, HOURLY, ["start_station_name", "window_start"]))
    )
    return _start(writer, trigger)


def read_hourly_departures(spark: SparkSession, output_dir: str) -> DataFrame:
    """The current counts: every (station, hour)'s most recent record."""
    return read_merged(spark, f"{output_dir}/changes", HOURLY, ["start_station_name", "window_start"])


# ---------------------------------------------------------------- station registry merges

def station_sightings(trips: DataFrame) -> DataFrame:
    """Each named trip end as a sighting: time, and for ends with both coordinates a position key."""
    ends = trips.select(F.inline(F.array(
        F.struct(F.col("start_station_name").alias("name"), F.col("started_at").alias("seen"),
                 F.col("start_lat").alias("lat"), F.col("start_lng").alias("lng"), F.lit(0).alias("side"),
                 F.col("ride_id").alias("ride_id")),
        F.struct(F.col("end_station_name").alias("name"), F.col("ended_at").alias("seen"),
                 F.col("end_lat").alias("lat"), F.col("end_lng").alias("lng"), F.lit(1).alias("side"),
                 F.col("ride_id").alias("ride_id")),
    ))).filter(F.col("name").isNotNull())
    located = F.col("lat").isNotNull() & F.col("lng").isNotNull()
    return ends.select(
        "name",
        F.col("seen").alias("first_seen"),
        F.col("seen").alias("last_seen"),
        F.when(located, F.struct("seen", "ride_id", "side", "lat", "lng")).alias("position"),
    )


def combine_sightings(parts: DataFrame) -> DataFrame:
    """Merge registry rows and sightings per name: widest time span, latest located sighting.

    Every part is a min, a max or a max over (time, ride_id, end over start), so merging the same
    sightings twice changes nothing and the order of batches does not matter.
    """
    return parts.groupBy("name").agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.max("position").alias("position"),
    )


def start_station_registry(trips: DataFrame, output_dir: str, checkpoint_dir: str, trigger: dict | None = None
                           ) -> StreamingQuery:
    """Merge the trips into the station table: each batch appends the stations it changed to ``output_dir/stations``.

    What is known of each station is kept in the stream's state store, so a batch costs what it holds.
    """
    use_rocksdb_state(trips.sparkSession)
    writer = (
        combine_sightings(station_sightings(trips)).writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(lambda batch, batch_id: merge_batch(
            batch, f"{output_dir}/stations", batch_id, SIGHTINGS, ["name"]))
    )
    return _start(writer, trigger)


def read_station_registry(spark: SparkSession, output_dir: str) -> DataFrame:
    """The current station table: every station's most recent record."""
    return read_merged(spark, f"{output_dir}/stations", SIGHTINGS, ["name"]).select(
        "name", "first_seen", "last_seen", F.col("position.lat").alias("lat"), F.col("position.lng").alias("lng"))


# ---------------------------------------------------------------- runs over a table folder

def trip_lines_stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the raw trip lines table through the ingest job and return the landed trips."""
    run = run_folder(spark, "trip-line-ingest")
    start_trip_line_ingest(table_stream(spark, folder, "trip_lines"), run, f"{run}/_checkpoint")
    return read_ingested_trips(spark, run)


def hourly_station_departures_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the trip table through the hourly departure counts and return the final counts."""
    run = run_folder(spark, "hourly-departures")
    start_hourly_departures(table_stream(spark, folder, "bike_trips"), run, f"{run}/_checkpoint")
    return read_hourly_departures(spark, run)


def station_registry_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the trip table, batch by batch, into the station registry."""
    run = run_folder(spark, "station-registry")
    start_station_registry(table_stream(spark, folder, "bike_trips"), run, f"{run}/_checkpoint")
    return read_station_registry(spark, run)

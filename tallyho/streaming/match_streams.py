"""Streaming jobs over the match feed: live per-player statistics, de-duplicated landing, career merges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyho.plans.matches import MATCH_COLUMNS
from tallyho.session import run_folder
from tallyho.streaming.feeds import (
    merge_batch,
    read_merged,
    run_available,
    table_stream,
    use_rocksdb_state,
)

LIVE_STATS = "player_name string, number_of_games bigint, average_position double, total_kills bigint"
CAREERS = (
    "player_name string, games bigint, wins bigint, kills bigint, damage bigint, first_played timestamp,"
    "last_played timestamp"
)


# ---------------------------------------------------------------- live per-player statistics

def live_stats(matches: DataFrame) -> DataFrame:
    """Running per-player statistics of a match stream; every row counts, null name is one group."""
    return matches.groupBy("player_name").agg(
        F.count("team_placement").alias("number_of_games"),
        F.avg("team_placement").alias("average_position"),
        F.sum("player_kills").cast("bigint").alias("total_kills"),
    )


def start_live_stats(matches: DataFrame, output_dir: str, checkpoint_dir: str, trigger: dict | None = None
                     ) -> StreamingQuery:
    """Keep ``output_dir/changes`` current: each micro-batch appends the players whose totals changed.

    Totals live in the stream's state store, so the result depends neither on batch boundaries nor on
    restarts. ``trigger`` defaults to processing everything available and stopping.
    """
    use_rocksdb_state(matches.sparkSession)
    writer = (
        live_stats(matches).writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(lambda batch, batch_id: merge_batch(
            batch, f"{output_dir}/changes", batch_id, LIVE_STATS, ["player_name"]))
    )
    if trigger is None:
        return run_available(writer)
    return writer.trigger(**trigger).start()


def read_live_stats(spark: SparkSession, output_dir: str) -> DataFrame:
    """The current statistics: every player's most recent record."""
    return read_merged(spark, f"{output_dir}/changes", LIVE_STATS, ["player_name"])


# ---------------------------------------------------------------- de-duplicated landing

def start_dedup_landing(matches: DataFrame, output_dir: str, checkpoint_dir: str, trigger: dict | None = None
                        ) -> StreamingQuery:
    """Append each distinct match row once to ``output_dir/rows``, across re-deliveries and restarts.

    Rows already seen are remembered in the state store (all columns are the key, nulls equal); the
    file sink commits each batch's files in its log, so a replayed batch never lands twice.
    """
    use_rocksdb_state(matches.sparkSession)
    writer = (
        matches.dropDuplicates().writeStream.outputMode("append").format("parquet")
        .option("path", f"{output_dir}/rows").option("checkpointLocation", checkpoint_dir)
    )
    if trigger is None:
        return run_available(writer)
    return writer.trigger(**trigger).start()


def read_landed_rows(spark: SparkSession, output_dir: str) -> DataFrame:
    """The distinct match rows landed so far."""
    return spark.read.parquet(f"{output_dir}/rows").select(*MATCH_COLUMNS)


# ---------------------------------------------------------------- career table merges

def careers(rows: DataFrame) -> DataFrame:
    """Career totals of distinct, named match rows, per player."""
    return rows.filter(F.col("player_name").isNotNull()).groupBy("player_name").agg(
        F.count(F.lit(1)).alias("games"),
        F.count(F.when(F.col("team_placement") == 1, True)).alias("wins"),
        F.sum("player_kills").cast("bigint").alias("kills"),
        F.sum("player_dmg").cast("bigint").alias("damage"),
        F.min("date").alias("first_played"),
        F.max("date").alias("last_played"),
    )


def start_career_upsert(matches: DataFrame, output_dir: str, checkpoint_dir: str, trigger: dict | None = None
                        ) -> StreamingQuery:
    """Merge the match rows into the career table: each batch appends the careers it changed to ``output_dir/careers``.

    Exact repeats, in one batch or across batches and restarts, are dropped by the stream's de-duplication state
    before they reach the totals, which are kept in the state store too. So a batch costs what it holds.
    """
    use_rocksdb_state(matches.sparkSession)
    writer = (
        careers(matches.dropDuplicates()).writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(lambda batch, batch_id: merge_batch(
            batch, f"{output_dir}/careers", batch_id, CAREERS, ["player_name"]))
    )
    if trigger is None:
        return run_available(writer)
    return writer.trigger(**trigger).start()


def read_careers(spark: SparkSession, output_dir: str) -> DataFrame:
    """The current career table: every player's most recent record."""
    return read_merged(spark, f"{output_dir}/careers", CAREERS, ["player_name"])


# ---------------------------------------------------------------- runs over a table folder

def live_player_stats_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the match table through the live statistics job and return the final result."""
    run = run_folder(spark, "live-player-stats")
    start_live_stats(table_stream(spark, folder, "match_stats"), run, f"{run}/_checkpoint")
    return read_live_stats(spark, run)


def match_stats_stream_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the match table into a landing table holding every distinct row once."""
    run = run_folder(spark, "match-landing")
    start_dedup_landing(table_stream(spark, folder, "match_stats"), run, f"{run}/_checkpoint")
    return read_landed_rows(spark, run)


def player_career_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the match table, batch by batch, into the per-player career table."""
    run = run_folder(spark, "career-upsert")
    start_career_upsert(table_stream(spark, folder, "match_stats"), run, f"{run}/_checkpoint")
    return read_careers(spark, run)

"""Delimited text files with a header line: inferred types, declared schemas and the season file.

Quotes follow the common CSV convention (a doubled quote inside a quoted field stands for one),
values keep their leading and trailing spaces, an empty unquoted field is null and ``""`` is the
empty string.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

MATCH_SCHEMA = StructType([
    StructField("date", TimestampType()),
    StructField("game_size", IntegerType()),
    StructField("match_id", StringType()),
    StructField("match_mode", StringType()),
    StructField("party_size", IntegerType()),
    StructField("player_assists", IntegerType()),
    StructField("player_dbno", IntegerType()),
    StructField("player_dist_ride", DoubleType()),
    StructField("player_dist_walk", DoubleType()),
    StructField("player_dmg", IntegerType()),
    StructField("player_kills", IntegerType()),
    StructField("player_name", StringType()),
    StructField("player_survive_time", DoubleType()),
    StructField("team_id", IntegerType()),
    StructField("team_placement", IntegerType()),
])

# Header of the season file and the column name used for each field, in file order.
SEASON_HEADER = {
    "Rk": "rk", "Player": "player", "Nation": "nation", "Pos": "pos", "Squad": "squad", "Comp": "comp",
    "Age": "age", "Born": "born", "MP": "mp", "Starts": "starts", "Min": "minutes_played", "Goals": "goals",
    "Shots": "shots", "SoT": "sot", "SoT%": "sot_pct", "ShoPK": "sho_pk", "Assists": "assists",
}
SEASON_DECIMALS = {"sot_pct", "sho_pk", "assists"}
SEASON_TEXT = {"player", "nation", "pos", "squad", "comp"}


def read_csv_inferred(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Read delimited files with a header, inferring each column's type from all values.

    Inference costs one extra pass over the files; prefer ``read_csv_declared`` when the schema is known.
    """
    return spark.read.options(**CSV_OPTIONS).option("sep", sep).option("inferSchema", "true").csv(path)


def read_csv_declared(spark: SparkSession, path: str, schema: StructType, sep: str = ",") -> DataFrame:
    """Read delimited files against a declared schema, with no inference.

    The header must name the schema's columns in order, and every value must convert to its column's
    type; otherwise the read fails instead of producing nulls.
    """
    return (
        spark.read.options(**CSV_OPTIONS).option("sep", sep)
        .option("enforceSchema", "false").option("mode", "FAILFAST")
        .schema(schema).csv(path)
    )


def read_season_file(spark: SparkSession, path: str) -> DataFrame:
    """Read the semicolon-separated season file and give its columns the table's names and types.

    Whole-number columns come back as bigint, decimal ones as double, text unchanged.
    """
    raw = read_csv_inferred(spark, path, sep=";")
    cols = []
    for header, name in SEASON_HEADER.items():
        c = F.col(f"`{header}`")
        if name in SEASON_TEXT:
            cols.append(c.cast("string").alias(name))
        elif name in SEASON_DECIMALS:
            cols.append(c.cast("double").alias(name))
        else:
            cols.append(c.cast("bigint").alias(name))
    return raw.select(*cols)


def season_header_frame(players: DataFrame) -> DataFrame:
    """Season rows with the file's header names, in file order, ready to be written as text."""
    return players.select(*[F.col(name).alias(header) for header, name in SEASON_HEADER.items()])


def write_csv(df: DataFrame, path: str, sep: str = ",") -> None:
    """Write delimited files with a header, in the convention the readers above expect."""
    df.write.options(**CSV_OPTIONS).option("sep", sep).mode("errorifexists").csv(path)


__all__ = [
    "MATCH_SCHEMA", "SEASON_HEADER", "read_csv_declared", "read_csv_inferred",
    "read_season_file", "season_header_frame", "write_csv",
]

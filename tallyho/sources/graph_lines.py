"""Follower-graph text files: accounts as ``id,name[,nickname]`` and follows as ``src dst`` lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_NICKNAME = "NOT DEFINED"
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"


def strict_id(text: Column) -> Column:
    """A 64-bit id from text; anything that is not an integer in range fails the job."""
    as_text = text.cast("string")
    parsed = F.when(as_text.rlike(INTEGER_PATTERN), as_text.try_cast("bigint"))
    return F.coalesce(parsed, F.raise_error(F.concat(F.lit("not an integer id: "), F.coalesce(as_text, F.lit("null")))))


def id_column(df: DataFrame, name: str) -> Column:
    """Column ``name`` of ``df`` as a 64-bit id: integral columns are widened, anything else must parse."""
    if dict(df.dtypes)[name] in ("bigint", "int", "smallint", "tinyint"):
        return F.col(name).cast("bigint")
    return strict_id(F.col(name))


def parse_user_lines(lines: DataFrame, default_nickname: str = DEFAULT_NICKNAME) -> DataFrame:
    """Accounts from ``value`` lines split at commas, with trailing empty fields dropped.

    The nickname is field 2 when the line still has a third field, else ``default_nickname``; so a
    missing or empty nickname gets the default and a nickname holding a comma keeps its first part.
    """
    fields = F.split(F.col("value"), ",", -1)
    # After the second comma, some character other than a comma: a third field survives trimming.
    has_third = F.col("value").rlike(r"^[^,]*,[^,]*,.*[^,]")
    return lines.select(
        strict_id(F.get(fields, 0)).alias("id"),
        F.coalesce(F.get(fields, 1), F.lit("")).alias("name"),
        F.when(has_third, F.get(fields, 2)).otherwise(F.lit(default_nickname)).alias("nickname"),
    )


def parse_follow_lines(lines: DataFrame) -> DataFrame:
    """Follow edges from ``value`` lines split at single spaces: fields 0 and 1, weight 1, rest ignored."""
    fields = F.split(F.col("value"), " ", -1)
    return lines.select(
        strict_id(F.get(fields, 0)).alias("src"),
        strict_id(F.get(fields, 1)).alias("dst"),
        F.lit(1).alias("weight"),
    )


def user_lines(users: DataFrame) -> DataFrame:
    """Text lines for account rows: ``id,name,nickname``, leaving out the last field when nickname is null."""
    return users.select(F.concat_ws(",", F.col("id").cast("string"), "name", "nickname").alias("value"))


def follow_lines(follows: DataFrame) -> DataFrame:
    """Text lines for follow rows: ``src dst``."""
    return follows.select(F.concat_ws(" ", F.col("src").cast("string"), F.col("dst").cast("string")).alias("value"))

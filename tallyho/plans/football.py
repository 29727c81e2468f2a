"""Football season statistics: forwards, the weighted attacking index, age trends and league spreads.

The season table has one row per player per squad; a player who changed squads has two rows and is
ranked per row. A forward is a row whose position contains ``FW`` (case-sensitive), so `` FW`` and
``MFFW`` qualify while ``fw`` and a null position do not.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyho.functions.scoring import weighted_terms
from tallyho.operators.neighbours import nearest_others
from tallyho.operators.ranking import rank_all, top_k, top_k_per_group
from tallyho.operators.stats import additive_fit, approx_quartiles, box_stats, flag_outliers, linear_fit, with_fitted
from tallyho.sources.tables import read_table

FORWARD_ROLE = "FW"
TREND_MINUTES = 500
TOP_MINUTES = 1200
AS_OF = dt.date(2023, 6, 30)
TOP_K = 10


def load_seasons(spark: SparkSession, folder: str) -> DataFrame:
    """The season table: one row per player per squad."""
    return read_table(spark, folder, "player_season_stats")


# ---------------------------------------------------------------- DataFrame-level building blocks

def forwards(players: DataFrame, minimum_minutes: int = TREND_MINUTES, role: str = FORWARD_ROLE) -> DataFrame:
    """Rows whose position contains ``role`` and whose minutes are strictly above ``minimum_minutes``."""
    return players.filter(F.col("pos").contains(role) & (F.col("minutes_played") > minimum_minutes))


def with_performance(players: DataFrame, weights: dict[str, float] | None = None) -> DataFrame:
    """Add the weighted statistic columns and their sum ``performance``."""
    return players.withColumns(weighted_terms(weights))


def with_age(players: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Add ``player_age``: the year of ``as_of`` minus the birth year (null when born is null)."""
    return players.withColumn("player_age", (F.lit(as_of.year) - F.col("born")).cast("int"))


def trend_points(players: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Forwards over the trend threshold with their age and performance."""
    return with_age(with_performance(forwards(players)), as_of)


def performance_order():
    """Best performance first, null last, ties by rk."""
    return [F.col("performance").desc_nulls_last(), F.col("rk").asc()]


def best_forwards(players: DataFrame, k: int = TOP_K, minimum_minutes: int = TOP_MINUTES) -> DataFrame:
    """The ``k`` forwards over ``minimum_minutes`` with the highest performance, numbered by ``rank``."""
    return top_k(with_performance(forwards(players, minimum_minutes)), performance_order(), k)


def playing_profiles(players: DataFrame) -> DataFrame:
    """Position of every complete forward row by goals, penalties and assists per 90 minutes and shots on target.

    Each number is standardised over all of them. ``owner`` is the person: rows with equal name and birth year share it.
    """
    per_game = lambda c: F.col(c) * 90.0 / F.col("minutes_played")
    parts = {"goals": per_game("goals"), "sot_pct": F.col("sot_pct"), "sho_pk": per_game("sho_pk"), "assists": per_game("assists")}
    rows = forwards(players).dropna(subset=list(parts))
    means = rows.agg(*[F.avg(v).alias(c) for c, v in parts.items()], *[F.stddev_pop(v).alias(f"{c}_spread") for c, v in parts.items()]).first()
    scaled = [(v - means[c]) / means[f"{c}_spread"] if means[f"{c}_spread"] else F.lit(0.0) for c, v in parts.items()]
    return rows.select(F.col("rk").alias("id"), F.xxhash64(F.struct("player", F.col("born").isNull(), "born")).alias("owner"),
                       F.array(*scaled).alias("at"))


def league_box(players: DataFrame) -> DataFrame:
    """Box-plot statistics of forward performance per league."""
    return box_stats(with_performance(forwards(players)), "comp", "performance")


# ---------------------------------------------------------------- queries over a table folder

def forwards_over_minutes(spark: SparkSession, folder: str) -> DataFrame:
    """Forwards with more than 500 minutes, all columns unchanged."""
    return forwards(load_seasons(spark, folder))


def forward_weighted_index(spark: SparkSession, folder: str) -> DataFrame:
    """Every season row with its weighted statistics and attacking performance index."""
    cols = ["rk", "player", "weighted_goals", "weighted_sot_pct", "weighted_sho_pk", "weighted_assists", "performance"]
    return with_performance(load_seasons(spark, folder)).select(*cols)


def forward_performance_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """All forwards over 500 minutes ranked by performance, best first, with no limit."""
    ranked = rank_all(with_performance(forwards(load_seasons(spark, folder))), performance_order())
    return ranked.select("rank", "rk", "player", "squad", "comp", "pos", "minutes_played", "performance")


def top_finishers(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most effective forwards with more than 1200 minutes, without the index itself."""
    return best_forwards(load_seasons(spark, folder)).select("rank", "player", "squad", "pos", "nation")


def top_scorers(spark: SparkSession, folder: str, k: int = TOP_K) -> DataFrame:
    """The ten season rows with the most goals, in any position."""
    board = top_k(load_seasons(spark, folder), [F.col("goals").desc_nulls_last(), F.col("rk").asc()], k)
    return board.select("rank", "player", "goals", "squad", "pos", "nation")


def player_ages(spark: SparkSession, folder: str) -> DataFrame:
    """Each row's age as 2023 minus the birth year."""
    return with_age(load_seasons(spark, folder)).select("rk", "player", "born", "player_age")


def age_performance_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares line of performance on age for forwards over 500 minutes."""
    return linear_fit(trend_points(load_seasons(spark, folder)), "player_age", "performance")


def age_performance_fitted(spark: SparkSession, folder: str) -> DataFrame:
    """Each forward's age and performance beside the fitted trend value: the data behind the scatter chart."""
    points = trend_points(load_seasons(spark, folder))
    fit = linear_fit(points, "player_age", "performance")
    return with_fitted(points, "player_age", fit).select("rk", "player", "player_age", "performance", "fitted")


def league_performance_box(spark: SparkSession, folder: str) -> DataFrame:
    """Box-plot statistics of forward performance per league."""
    return league_box(load_seasons(spark, folder))


def league_performance_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Each forward's performance within their league, flagged beyond the 1.5 IQR fences."""
    players = load_seasons(spark, folder)
    values = with_performance(forwards(players))
    flagged = flag_outliers(values, box_stats(values, "comp", "performance"), "comp", "performance")
    return flagged.select("comp", "rk", "player", "performance", "is_outlier")


def performance_trend_by_league(spark: SparkSession, folder: str) -> DataFrame:
    """The age trend line fitted separately within every league."""
    fits = linear_fit(trend_points(load_seasons(spark, folder)), "player_age", "performance", group=["comp"])
    return fits.select("comp", "slope", "intercept", "n")


def forward_performance_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Whether age and league affect a forward's performance, each with the other held constant."""
    points = trend_points(load_seasons(spark, folder)).withColumn("age", F.col("player_age"))
    return additive_fit(points, "age", "performance", "comp")


def player_season_merged(spark: SparkSession, folder: str) -> DataFrame:
    """One season line per (player, born), adding up the rows of players who changed squads."""
    rows = load_seasons(spark, folder)
    merged = rows.groupBy("player", "born").agg(
        F.count(F.lit(1)).alias("squads"),
        *[F.sum(c).cast("bigint").alias(c) for c in ("minutes_played", "goals", "shots", "sot")],
        F.sum("sho_pk").alias("sho_pk"),
        F.sum("assists").alias("assists"),
        F.array_sort(F.collect_set("comp")).alias("comps"),
    )
    sot_pct = F.when(F.col("shots") != 0, 100 * F.col("sot") / F.col("shots"))
    return merged.select(
        "player", "born", "squads", "minutes_played", "goals", "shots", "sot",
        sot_pct.alias("sot_pct"), "sho_pk", "assists", "comps",
    )


def top_finishers_by_league(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """The three most effective forwards with more than 1200 minutes in each league."""
    scored = with_performance(forwards(load_seasons(spark, folder), TOP_MINUTES))
    ranked = top_k_per_group(scored, ["comp"], performance_order(), k)
    return ranked.select("comp", "rank", "rk", "player", "squad", "performance")


def approx_league_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quartiles of forward performance per league, from mergeable sketches."""
    values = with_performance(forwards(load_seasons(spark, folder)))
    return approx_quartiles(values, "comp", "performance")


def forward_replacements_job(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """For every forward the five whose way of playing is most alike, in any league: candidates to replace them."""
    players = load_seasons(spark, folder)
    found = nearest_others(playing_profiles(players), k)
    others = players.select(F.col("rk").alias("similar_rk"), F.col("player").alias("similar_player"), "squad", "comp")
    return found.withColumnsRenamed({"id": "rk", "other_id": "similar_rk"}).join(others, "similar_rk").join(
        players.select("rk", "player"), "rk").select(
        "rk", "player", "rank", "similar_rk", "similar_player", "squad", "comp", "distance")

"""Battle-royale match statistics: per-player leaderboards, scores, summaries and row checks.

The match table holds one row per player per match. Player names compare exactly (case, spaces and
Unicode matter), a null name is one group of its own, and repeated rows count unless a query says
they collapse. Every grouping here combines partially on the map side, so the shared guest name,
however many rows it holds, never reaches one task whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyho.functions.scoring import MATCH_SCORE_SQL_BODY, match_score
from tallyho.functions.timecols import utc_day
from tallyho.operators.aggregates import (
    approx_distinct_count,
    at_least,
    exact_distinct_count,
    last_value_per_key,
    mean_and_count,
)
from tallyho.operators.ranking import top_k, top_k_lists, top_k_per_group
from tallyho.operators.ratings import team_order_ratings
from tallyho.operators.stats import histogram_quantiles
from tallyho.sources.tables import read_table

MATCH_COLUMNS = [
    "date", "game_size", "match_id", "match_mode", "party_size", "player_assists", "player_dbno",
    "player_dist_ride", "player_dist_walk", "player_dmg", "player_kills", "player_name",
    "player_survive_time", "team_id", "team_placement",
]
MIN_GAMES = 4
TOP_K = 10


def load_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The match table: one row per player per match."""
    return read_table(spark, folder, "match_stats")


# ---------------------------------------------------------------- DataFrame-level building blocks

def with_score(matches: DataFrame) -> DataFrame:
    """Every match row plus its ``score`` (null when an input is null)."""
    return matches.withColumn(
        "score", match_score("player_assists", "player_dmg", "player_kills", "team_placement")
    )


def placement_averages(matches: DataFrame) -> DataFrame:
    """Mean placement and number of placed games per player name."""
    return mean_and_count(matches, ["player_name"], "team_placement", "average_position")


def placement_board(matches: DataFrame, k: int = TOP_K, minimum: int = MIN_GAMES,
                    named_only: bool = True) -> DataFrame:
    """The ``k`` best mean placements among players with at least ``minimum`` placed games.

    With ``named_only`` the null name is removed before grouping (the filter reaches the scan);
    otherwise it competes like any player and sorts after equal averages.
    """
    rows = matches.filter(F.col("player_name").isNotNull()) if named_only else matches
    qualified = at_least(placement_averages(rows), "number_of_games", minimum)
    board = top_k(qualified, [F.col("average_position").asc(), F.col("player_name").asc_nulls_last()], k)
    return board.select("rank", "player_name", "average_position", "number_of_games")


def kills_board(matches: DataFrame, k: int = TOP_K, minimum: int = MIN_GAMES) -> DataFrame:
    """The ``k`` highest mean kills among named players with at least ``minimum`` games."""
    named = matches.filter(F.col("player_name").isNotNull())
    per_player = at_least(
        mean_and_count(named, ["player_name"], "player_kills", "average_kills"), "number_of_games", minimum
    )
    board = top_k(per_player, [F.col("average_kills").desc_nulls_last(), F.col("player_name").asc()], k)
    return board.select("rank", "player_name", "average_kills", "number_of_games")


def score_board(matches: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` highest mean scores per player name, null name included, no minimum of games."""
    per_player = mean_and_count(with_score(matches), ["player_name"], "score", "average_score")
    board = top_k(per_player, [F.col("average_score").desc_nulls_last(), F.col("player_name").asc_nulls_last()], k)
    return board.select("rank", "player_name", "average_score", "number_of_games")


def distinct_rows(matches: DataFrame) -> DataFrame:
    """Exact repeats collapse to one row (nulls compare equal)."""
    return matches.dropDuplicates()


def quarantine_reason(matches: DataFrame) -> DataFrame:
    """Every match row plus ``reason``: the first rule it breaks, or null when it can be ranked."""
    stats = ["player_kills", "player_assists", "player_dbno", "player_dmg",
             "player_dist_ride", "player_dist_walk", "player_survive_time"]
    bad_stat = None
    for c in stats:
        dtype = dict(matches.dtypes)[c]
        cond = F.col(c) < 0
        if dtype in ("double", "float"):
            cond = cond | F.isnan(c)
        bad_stat = cond if bad_stat is None else bad_stat | cond
    reason = (
        F.when(F.col("player_name").isNull(), "null_name")
        .when(F.col("team_placement").isNull(), "null_placement")
        .when((F.col("team_placement") < 1) | (F.col("team_placement") > F.col("game_size")),
              "placement_out_of_range")
        .when(F.coalesce(bad_stat, F.lit(False)), "negative_stat")
    )
    return matches.withColumn("reason", reason)


def split_rankable(matches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows that can be ranked, unchanged; rows set aside with their ``reason``)."""
    flagged = quarantine_reason(matches)
    return flagged.filter(F.col("reason").isNull()).drop("reason"), flagged.filter(F.col("reason").isNotNull())


# ---------------------------------------------------------------- queries over a table folder

def match_name_placement(spark: SparkSession, folder: str) -> DataFrame:
    """Every match row reduced to the player's name and the team's placement."""
    return load_matches(spark, folder).select("player_name", "team_placement")


def last_placement_per_player(spark: SparkSession, folder: str) -> DataFrame:
    """One placement per player: the one from the player's last row by date, match, team, placement."""
    return last_value_per_key(
        load_matches(spark, folder), "player_name", "team_placement",
        ["date", "match_id", "team_id", "team_placement"], "placement",
    )


def avg_placement_per_player(spark: SparkSession, folder: str) -> DataFrame:
    """Mean team placement and number of placed games for every player, null name included."""
    return placement_averages(load_matches(spark, folder))


def distinct_players(spark: SparkSession, folder: str) -> DataFrame:
    """Exact number of distinct player names; null counts as one more."""
    return exact_distinct_count(load_matches(spark, folder), "player_name", "distinct_players")


def approx_distinct_players(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog estimate of the distinct player count (null counted as one), within about 1%."""
    return approx_distinct_count(load_matches(spark, folder), "player_name", "approx_distinct_players")


def top_placement_rows(spark: SparkSession, folder: str, k: int = TOP_K) -> DataFrame:
    """The ``k`` rows with the lowest placement (nulls first), ties by date, match, team and name."""
    order = [F.col(c).asc_nulls_first() for c in ("team_placement", "date", "match_id", "team_id", "player_name")]
    return top_k(load_matches(spark, folder), order, k, rank_col=None).select("player_name", "team_placement")


def players_min_games(spark: SparkSession, folder: str, minimum: int = MIN_GAMES) -> DataFrame:
    """Players (null name included) with at least ``minimum`` placed games, with their mean placement."""
    return at_least(placement_averages(load_matches(spark, folder)), "number_of_games", minimum)


def placement_leaderboard_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Ten best mean placements among players with four games, the nameless group competing."""
    return placement_board(load_matches(spark, folder), named_only=False)


def placement_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Ten best mean placements among named players with at least four placed games."""
    return placement_board(load_matches(spark, folder))


def kills_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Ten highest mean kills among named players with at least four games."""
    return kills_board(load_matches(spark, folder))


def score_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Ten highest mean match scores per player, nameless group kept, no minimum of games."""
    return score_board(load_matches(spark, folder))


def match_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every match row with its score."""
    return with_score(load_matches(spark, folder))


SCORE_FUNCTION_DDL = (
    "CREATE OR REPLACE TEMPORARY FUNCTION calculate_score("
    "assists BIGINT, damage BIGINT, kills BIGINT, placement BIGINT) "
    f"RETURNS BIGINT RETURN {MATCH_SCORE_SQL_BODY}"
)


def register_score_function(spark: SparkSession) -> None:
    """Make ``calculate_score(assists, damage, kills, placement)`` callable from SQL in this session.

    It is a SQL function, so Spark inlines it into the plan: no Python runs per row.
    """
    spark.sql(SCORE_FUNCTION_DDL)


def sql_match_score(spark: SparkSession, folder: str, view: str = "match_stats") -> DataFrame:
    """Score the match rows through the registered SQL function, in a SQL query."""
    register_score_function(spark)
    load_matches(spark, folder).createOrReplaceTempView(view)
    return spark.sql(
        "SELECT match_id, player_name, team_id, team_placement, "
        "calculate_score(player_assists, player_dmg, player_kills, team_placement) AS score "
        f"FROM {view}"
    )


def leaderboard_overlap(spark: SparkSession, folder: str, k: int = TOP_K, minimum: int = MIN_GAMES) -> DataFrame:
    """Players on both the placement and the kills leaderboard, both cut from one pass over the match rows."""
    named = load_matches(spark, folder).filter(F.col("player_name").isNotNull())
    per_player = named.groupBy("player_name").agg(
        F.avg("team_placement").alias("average_position"), F.count("team_placement").alias("placed"),
        F.avg("player_kills").alias("average_kills"), F.count("player_kills").alias("killed"),
    )
    boards = top_k_lists(per_player, {
        "placement": (F.col("placed") >= minimum, F.col("average_position")),
        "kills": (F.col("killed") >= minimum, -F.col("average_kills")),
    }, [F.col("player_name").asc()], k)
    return boards.groupBy("player_name").agg(F.count(F.lit(1)).alias("boards")).filter("boards = 2").select("player_name")


def placement_leaderboard_by_mode(spark: SparkSession, folder: str, k: int = TOP_K,
                                  minimum: int = MIN_GAMES) -> DataFrame:
    """The placement leaderboard within every (match_mode, party_size)."""
    named = load_matches(spark, folder).filter(F.col("player_name").isNotNull())
    per_player = at_least(
        mean_and_count(named, ["match_mode", "party_size", "player_name"], "team_placement", "average_position"),
        "number_of_games", minimum,
    )
    ranked = top_k_per_group(
        per_player, ["match_mode", "party_size"],
        [F.col("average_position").asc(), F.col("player_name").asc()], k,
    )
    return ranked.select("match_mode", "party_size", "rank", "player_name", "average_position", "number_of_games")


def player_career_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Career profile per named player over distinct rows: matches, wins, top tens and means.

    One shuffle by (player, match) serves both the de-duplication and a per-match pre-aggregate (a subset
    of the grouping keys already satisfies both), and a second, map-side-combined aggregation folds the
    matches into careers. A busy name such as the guest placeholder is spread over its matches.
    """
    named = load_matches(spark, folder).filter(F.col("player_name").isNotNull())
    rows = distinct_rows(named.repartition("player_name", "match_id"))
    placed = F.col("team_placement")
    per_match = rows.groupBy("player_name", "match_id").agg(
        F.max((placed == 1).cast("int")).alias("won"),
        F.max(placed.between(1, 10).cast("int")).alias("top"),
        F.sum("player_kills").alias("kills"), F.count("player_kills").alias("n_kills"),
        F.sum("player_dmg").alias("dmg"), F.count("player_dmg").alias("n_dmg"),
        F.sum("player_survive_time").alias("survive"), F.count("player_survive_time").alias("n_survive"),
    )
    careers = per_match.groupBy("player_name").agg(
        F.count(F.lit(1)).alias("matches"),
        F.coalesce(F.sum("won"), F.lit(0)).cast("bigint").alias("wins"),
        F.coalesce(F.sum("top"), F.lit(0)).cast("bigint").alias("top10"),
        (F.sum("kills") / F.sum("n_kills")).alias("avg_kills"),
        (F.sum("dmg") / F.sum("n_dmg")).alias("avg_damage"),
        (F.sum("survive") / F.sum("n_survive")).alias("avg_survive_time"),
    )
    return careers.select(
        "player_name", "matches", "wins", "top10",
        (F.col("wins") / F.col("matches")).alias("win_rate"),
        "avg_kills", "avg_damage", "avg_survive_time",
    )


def _rows_by_match(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct match rows, hash-partitioned by match so per-match and per-team work needs no more shuffles."""
    return distinct_rows(load_matches(spark, folder).repartition("match_id"))


def match_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One row per match over distinct rows: start, players, teams, kills, damage and winning team."""
    rows = _rows_by_match(spark, folder)
    return rows.groupBy("match_id").agg(
        F.min("date").alias("started"),
        F.count(F.lit(1)).alias("players"),
        F.count_distinct("team_id").alias("teams"),
        F.sum("player_kills").cast("bigint").alias("total_kills"),
        F.sum("player_dmg").cast("bigint").alias("total_damage"),
        F.max("player_kills").alias("top_kills"),
        F.min(F.when(F.col("team_placement") == 1, F.col("team_id"))).alias("winner_team_id"),
    )


def team_match_results(spark: SparkSession, folder: str) -> DataFrame:
    """Per team per match over distinct rows: placement, members, kills and damage."""
    rows = _rows_by_match(spark, folder)
    return rows.groupBy("match_id", "team_id").agg(
        F.min("team_placement").alias("placement"),
        F.count(F.lit(1)).alias("members"),
        F.sum("player_kills").cast("bigint").alias("kills"),
        F.sum("player_dmg").cast("bigint").alias("damage"),
    )


GUEST_NAME = "guest_player"


def teammate_pairs(rows: DataFrame, unnamed: str = GUEST_NAME) -> DataFrame:
    """Every pair of players who shared a team, per team size: how often, and how they place together and apart.

    A team is small (one match, one party), so its members are paired inside its own row. The mean of the teams with only
    one of the two follows from each player's totals minus twice the pair's, without listing those teams.
    """
    teams = rows.groupBy("match_id", "party_size", "team_id").agg(
        F.min("team_placement").alias("position"),
        F.array_sort(F.collect_set(F.when(F.col("player_name") != unnamed, F.col("player_name")))).alias("members"))
    totals = [F.sum("position").alias("total"), F.count("position").alias("placed")]
    players = teams.select("party_size", "position", F.explode("members").alias("player")).groupBy(
        "party_size", "player").agg(*totals)
    pairs = teams.select("party_size", "position", "members", F.posexplode("members").alias("at", "player_a")).select(
        "party_size", "position", "player_a", F.explode(F.slice("members", F.col("at") + 2, F.size("members"))).alias("player_b"))
    together = pairs.groupBy("party_size", "player_a", "player_b").agg(
        F.count(F.lit(1)).alias("games"), F.count_if(F.col("position") == 1).alias("wins"), *totals)
    for player in ("player_a", "player_b"):
        own = players.select("party_size", F.col("player").alias(player), F.struct("total", "placed").alias(f"all_{player}"))
        together = together.join(own, ["party_size", player])
    apart = lambda c: F.coalesce(f"all_player_a.{c}", F.lit(0)) + F.coalesce(f"all_player_b.{c}", F.lit(0)) \
        - 2 * F.coalesce(c, F.lit(0))
    return together.select(
        "player_a", "player_b", "party_size", "games", "wins", F.try_divide("total", "placed").alias("average_position"),
        F.try_divide(apart("total"), apart("placed")).alias("average_apart"))


def teammate_synergy_job(spark: SparkSession, folder: str) -> DataFrame:
    """Whether players who have shared a team place better together than apart."""
    return teammate_pairs(load_matches(spark, folder))


def canonical_name(name: str = "player_name"):
    """A player's account key: the name lower-cased, trimmed and with inner runs of spaces collapsed."""
    return F.lower(F.trim(F.regexp_replace(F.col(name), r"\s+", " ")))


def load_guest_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """The device log: one row per match that a device played without a name of its own."""
    return read_table(spark, folder, "guest_sessions")


def with_accounts(matches_df: DataFrame, sessions: DataFrame) -> DataFrame:
    """Every match row with the ``account`` that it belongs to and the ``rule`` that decided it.

    Names that differ only in case or spacing share one account (rule ``case_space``; ``exact`` when the
    delivered name already is the account key). Rows with the shared guest name or none belong to the device that
    played them (``guest_device``), so a guest keeps one account across matches. The device log tells it by match, team and
    survival time. Where these tie, rows and devices are paired one to one in order, and exact repeats of a row share a
    device. A row that no session is left for gets no account (``no_session``).
    """
    rows = matches_df.withColumn("_key", canonical_name())
    nameless = F.col("_key").isNull() | (F.col("_key") == GUEST_NAME)
    place = ["match_id", "team_id", "player_survive_time"]
    slots = Window.partitionBy(*place)
    devices = sessions.select("match_id", "team_id", F.col("survive_time").alias("player_survive_time"), "device_id").distinct()
    devices = devices.withColumn("_slot", F.row_number().over(slots.orderBy("device_id")))
    others = sorted(set(matches_df.columns) - set(place))
    guests = rows.filter(nameless).withColumn("_slot", F.dense_rank().over(slots.orderBy(*others))).join(
        devices, [*place, "_slot"], "left")
    guests = guests.withColumns({
        "account": F.concat(F.lit("device:"), F.col("device_id").cast("string")),
        "rule": F.when(F.col("device_id").isNull(), F.lit("no_session")).otherwise(F.lit("guest_device"))})
    named = rows.filter(~nameless).withColumns({
        "account": F.col("_key"),
        "rule": F.when(F.col("player_name") == F.col("_key"), F.lit("exact")).otherwise(F.lit("case_space"))})
    columns = [*matches_df.columns, "account", "rule"]
    return named.select(*columns).unionByName(guests.select(*columns))


def player_identity_resolution(spark: SparkSession, folder: str) -> DataFrame:
    """Each match row's account: spelling variants of a name merged, guests told apart by their devices."""
    return with_accounts(load_matches(spark, folder), load_guest_sessions(spark, folder)).select(
        "match_id", "team_id", "player_name", "account", "rule")


def weekly_retention(accounts: DataFrame) -> DataFrame:
    """How many of each week's new accounts play again in the weeks after, from ``account`` and ``date`` of each game.

    Weeks start on Monday, UTC. There is a row for every week up to the last one in which anybody plays, also if
    nobody of the cohort does. Games are reduced to one row per account and week first.
    """
    weeks = accounts.filter("account is not null and date is not null").select(
        "account", F.trunc(utc_day("date"), "week").alias("week")).distinct()
    first = weeks.groupBy("account").agg(F.min("week").alias("cohort"))
    active = weeks.join(first, "account").groupBy("cohort", "week").agg(F.count(F.lit(1)).alias("active"))
    # From here on there is one row per pair of weeks at most.
    last = F.max("week").over(Window.partitionBy(F.lit(0)))
    cohorts = active.withColumn("last", last).filter("cohort = week").select(
        "cohort", F.col("active").alias("players"), F.explode(F.sequence("cohort", "last", F.expr("interval 7 days"))).alias("week"))
    came = F.coalesce("active", F.lit(0).cast("bigint"))
    return cohorts.join(active, ["cohort", "week"], "left").select(
        "cohort", "week", "players", came.alias("active"), (came / F.col("players")).alias("retention"))


def player_retention_job(spark: SparkSession, folder: str) -> DataFrame:
    """How many players come back in the weeks after their first match, for each week's newcomers."""
    return weekly_retention(with_accounts(load_matches(spark, folder), load_guest_sessions(spark, folder)))


def kill_count_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Match rows whose kill count lies above the upper 1.5 IQR fence of kill counts in their match mode and
    party size: unusually strong (or suspicious) performances to review.

    Kill counts take few distinct values, so the quartiles come from a per-value histogram; the fences are
    one row per (mode, party size), two modes by three sizes, and are broadcast to the match rows.
    """
    rows = load_matches(spark, folder)
    groups = ["match_mode", "party_size"]
    quartiles = histogram_quantiles(rows, groups, "player_kills")
    fences = quartiles.select(*groups, (F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))).alias("upper_fence"))
    return rows.join(F.broadcast(fences), groups).filter(F.col("player_kills") > F.col("upper_fence")).select(
        "match_id", "team_id", "player_name", "match_mode", "party_size", "player_kills", "upper_fence")


def skill_ratings(rows: DataFrame, unnamed: str = GUEST_NAME) -> DataFrame:
    """Skill of every named player from the placements of their teams: ``player_name``, ``games`` and ``rating``.

    Takes into account how strong team mates and the teams met were. A team without a placement or a named member counts
    for nobody; repeated rows count once.
    """
    teams = Window.partitionBy("match_id", "team_id")
    members = rows.groupBy("match_id", "team_id", "player_name").agg(F.min("team_placement").alias("placement")).withColumn(
        "position", F.min("placement").over(teams)).where(
        F.col("position").isNotNull() & (F.col("player_name") != unnamed))
    return team_order_ratings(members.select(
        F.col("match_id").alias("match"), F.col("team_id").alias("team"), F.col("player_name").alias("player"), "position",
    )).withColumnRenamed("player", "player_name")


def player_skill_ratings_job(spark: SparkSession, folder: str) -> DataFrame:
    """Skill ratings of all named players of the match table."""
    return skill_ratings(load_matches(spark, folder))

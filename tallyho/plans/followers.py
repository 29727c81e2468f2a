"""Follower network: accounts as vertices, follows as edges ``src -> dst`` (read "src is followed by dst").

The vertex table is made consistent with the edges first: one vertex per id, ids seen only on follows
included with null attributes, and for a renamed account the row whose name sorts least.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyho.operators.graph import (
    aggregate_messages,
    consistent_vertices,
    contact_triangles,
    edge_triplets,
    influence,
    link_suggestions,
    walk_depth,
)
from tallyho.sources.graph_lines import DEFAULT_NICKNAME, id_column
from tallyho.sources.tables import read_table

NAMED_ACCOUNTS = ("northwind_radio", "quiet_harbor")
ROUNDS = 2
MORE_ROUNDS = 6


def load_users(spark: SparkSession, folder: str) -> DataFrame:
    """The account table: id, handle and display name."""
    return read_table(spark, folder, "social_users")


def load_follows(spark: SparkSession, folder: str) -> DataFrame:
    """The follow table: one edge src -> dst per row."""
    return read_table(spark, folder, "social_follows")


# ---------------------------------------------------------------- DataFrame-level building blocks

def vertices_of(users: DataFrame, follows: DataFrame) -> DataFrame:
    """One vertex per id in the accounts or on a follow, with its chosen name and nickname."""
    return consistent_vertices(users, follows, ["name", "nickname"])


def named_triplets(users: DataFrame, follows: DataFrame) -> DataFrame:
    """Every follow with the chosen names of both accounts (null for ids with no account)."""
    triplets = edge_triplets(follows.select("src", "dst"), vertices_of(users, follows).select("id", "name"), ["name"])
    return triplets.select("src", "src_name", "dst", "dst_name")


def followers_of(users: DataFrame, follows: DataFrame, names: tuple[str, ...] = NAMED_ACCOUNTS) -> DataFrame:
    """Edges leaving the accounts called ``names`` (as chosen in the vertex table), as name pairs.

    The chosen accounts are filtered first, so only their edges meet the second name lookup.
    """
    vertices = vertices_of(users, follows).select("id", "name")
    sources = vertices.filter(F.col("name").isin(list(names))).select(
        F.col("id").alias("src"), F.col("name").alias("src_name"))
    leaving = follows.select("src", "dst").join(sources, "src")
    dst = vertices.select(F.col("id").alias("dst"), F.col("name").alias("dst_name"))
    return leaving.join(dst, "dst", "left").select("src_name", "dst_name")


def out_degree_messages(follows: DataFrame) -> DataFrame:
    """Out-degree by sending 1 along every edge to its source and summing."""
    return aggregate_messages(follows, "src", F.lit(1).cast("bigint"), F.sum, "out_degree")


def depth_table(users: DataFrame, follows: DataFrame, rounds: int) -> DataFrame:
    """Every vertex with its walk depth after ``rounds`` rounds."""
    return walk_depth(vertices_of(users, follows), follows, rounds)


def display_nickname(name_col: str = "name", nickname_col: str = "nickname") -> Column:
    """The nickname for display: the default for an account without one, null for an id without an account."""
    return F.when(F.col(name_col).isNotNull(), F.coalesce(nickname_col, F.lit(DEFAULT_NICKNAME)))


def follower_report(users: DataFrame, follows: DataFrame, rounds: int = ROUNDS, blank_is_missing: bool = True) -> DataFrame:
    """Per account: display name and nickname, number of accounts it follows and walk depth.

    An empty nickname counts as none, unless ``blank_is_missing`` is false.
    """
    nickname = F.nullif("nickname", F.lit("")) if blank_is_missing else F.col("nickname")
    users = users.select(id_column(users, "id").alias("id"), "name", nickname.alias("nickname"))
    follows = follows.select(id_column(follows, "src").alias("src"), id_column(follows, "dst").alias("dst"))
    depths = depth_table(users, follows, rounds)
    out_deg = out_degree_messages(follows)
    return depths.join(out_deg, "id", "left").select(
        "id", "name", display_nickname().alias("nickname"),
        F.coalesce(F.col("out_degree"), F.lit(0).cast("bigint")).alias("out_degree"),
        "distance",
    )


# ---------------------------------------------------------------- queries over a table folder

def follower_graph_vertices(spark: SparkSession, folder: str) -> DataFrame:
    """One vertex per id in the accounts or on either end of a follow."""
    return vertices_of(load_users(spark, folder), load_follows(spark, folder))


def follower_triplets(spark: SparkSession, folder: str) -> DataFrame:
    """Every follow edge with the names of both accounts."""
    return named_triplets(load_users(spark, folder), load_follows(spark, folder))


def followers_of_named(spark: SparkSession, folder: str) -> DataFrame:
    """The edges leaving northwind_radio and quiet_harbor, as name pairs."""
    return followers_of(load_users(spark, folder), load_follows(spark, folder))


def follower_out_degrees(spark: SparkSession, folder: str) -> DataFrame:
    """Edges leaving each account, by message passing to the source."""
    return out_degree_messages(load_follows(spark, folder))


def follower_in_degrees(spark: SparkSession, folder: str) -> DataFrame:
    """Edges arriving at each account, deleted accounts included."""
    return aggregate_messages(load_follows(spark, folder), "dst", F.lit(1).cast("bigint"), F.sum, "in_degree")


def follower_walk_depth(spark: SparkSession, folder: str) -> DataFrame:
    """Depth reached by two rounds of forward propagation along follows."""
    return depth_table(load_users(spark, folder), load_follows(spark, folder), ROUNDS)


def follower_walk_depth_rounds(spark: SparkSession, folder: str, rounds: int = MORE_ROUNDS) -> DataFrame:
    """The same propagation for a caller-chosen number of rounds (six by default)."""
    return depth_table(load_users(spark, folder), load_follows(spark, folder), rounds)


def follower_influence_job(spark: SparkSession, folder: str) -> DataFrame:
    """Influence of every account, where a link from an influential account counts for more."""
    follows = load_follows(spark, folder)
    vertices = vertices_of(load_users(spark, folder), follows).select("id", "name")
    links = follows.filter(F.col("src") != F.col("dst")).select("src", "dst").distinct()
    followers = aggregate_messages(links, "dst", F.lit(1).cast("bigint"), F.sum, "followers")
    return vertices.join(influence(vertices, follows), "id").join(followers, "id", "left").select(
        "id", "name", F.coalesce("followers", F.lit(0).cast("bigint")).alias("followers"), "influence")


def follower_circles(spark: SparkSession, folder: str) -> DataFrame:
    """How many of each account's contacts know each other: close-knit circles against broadcast accounts."""
    follows = load_follows(spark, folder)
    vertices = vertices_of(load_users(spark, folder), follows).select("id", "name")
    none = F.lit(0).cast("bigint")
    counted = vertices.join(contact_triangles(follows), "id", "left").select(
        "id", "name", F.coalesce("contacts", none).alias("contacts"), F.coalesce("triangles", none).alias("triangles"))
    pairs = F.col("contacts") * (F.col("contacts") - 1) / 2
    return counted.withColumn("clustering", F.when(F.col("contacts") > 1, F.try_divide("triangles", pairs)))


def follow_suggestions_job(spark: SparkSession, folder: str) -> DataFrame:
    """Up to ten accounts for every account to follow: those that most of the accounts it follows already follow."""
    users, follows = load_users(spark, folder), load_follows(spark, folder)
    names = vertices_of(users, follows).select(F.col("id").alias("suggested_id"), F.col("name").alias("suggested_name"))
    return link_suggestions(users, follows).join(names, "suggested_id").select(
        "id", "rank", "suggested_id", "suggested_name", "common")

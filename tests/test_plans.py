"""Plan shape: no Python per row, top-k lists as bounded merges, filters and columns pushed into the scan."""

import pytest
from pyspark.sql import functions as F

from tallyho.operators.ranking import rank_all
from tallyho.plans import bikes, followers, football, matches

TOP_LISTS = [
    (matches, "placement_leaderboard"), (matches, "kills_leaderboard"), (matches, "score_leaderboard"),
    (football, "top_finishers"), (football, "top_scorers"), (bikes, "top_arrival_stations"),
]
ALL = [(m, n) for m in (matches, football, bikes, followers) for n in dir(m)
       if not n.startswith("_") and n not in {"load_matches", "load_seasons", "load_trips", "load_trip_lines",
                                               "load_users", "load_follows", "read_table", "top_k",
                                               "top_k_per_group", "rank_all", "duckdb_statement"}
       and callable(getattr(m, n)) and getattr(getattr(m, n), "__module__", "") == m.__name__
       and getattr(m, n).__code__.co_varnames[:2] == ("spark", "folder")]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("module,name", ALL, ids=[n for _, n in ALL])
def test_no_python_evaluation(spark, data_dir, module, name):
    plan = _plan(getattr(module, name)(spark, f"{data_dir}/sf0.001"))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


@pytest.mark.parametrize("module,name", TOP_LISTS, ids=[n for _, n in TOP_LISTS])
def test_top_lists_are_bounded_merges(spark, data_dir, module, name):
    assert "TakeOrderedAndProject" in _plan(getattr(module, name)(spark, f"{data_dir}/sf0.001"))


def test_period_filter_reaches_the_scan(spark, data_dir):
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    try:
        plan = _plan(bikes.trips_in_period(spark, f"{data_dir}/sf0.001"))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "GreaterThanOrEqual(started_at" in plan and "LessThanOrEqual(ended_at" in plan


def test_projection_reaches_the_scan(spark, data_dir):
    plan = _plan(matches.match_name_placement(spark, f"{data_dir}/sf0.001"))
    assert "ReadSchema: struct<player_name:string,team_placement:int>" in plan


def test_rank_all_matches_a_sort_with_many_partitions(spark):
    df = spark.range(0, 5000, numPartitions=7).select(
        (F.col("id") * 7919 % 5000).alias("k"), (F.col("id") % 13).alias("g"))
    ranked = rank_all(df, [F.col("g").desc(), F.col("k").asc()]).collect()
    expected = sorted(((r.g, r.k) for r in df.collect()), key=lambda t: (-t[0], t[1]))
    assert [(r.g, r.k) for r in sorted(ranked, key=lambda r: r["rank"])] == expected
    assert sorted(r["rank"] for r in ranked) == list(range(1, 5001))


def test_approximate_answers_stay_within_bounds(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    exact = matches.distinct_players(spark, folder).first().distinct_players
    approx = matches.approx_distinct_players(spark, folder).first().approx_distinct_players
    assert abs(approx - exact) <= 0.05 * exact
    values = football.with_performance(football.forwards(football.load_seasons(spark, folder)))
    approx_q = {r.comp: r for r in football.approx_league_quartiles(spark, folder).collect()}
    for comp, rows in values.filter(F.col("performance").isNotNull()).toPandas().groupby("comp"):
        vals = sorted(rows["performance"])
        n = len(vals)
        for p, got in ((0.25, approx_q[comp].q1), (0.5, approx_q[comp].median), (0.75, approx_q[comp].q3)):
            target = max(1, -(-int(p * n * 1000000) // 1000000))
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)


def test_approximate_median_duration_within_rank_bound(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    got = {r.start_station_name: r for r in bikes.approx_station_duration_median(spark, folder).collect()}
    trips = bikes.unique_trips(bikes.load_trips(spark, folder)).filter(F.col("start_station_name").isNotNull())
    pdf = trips.select("start_station_name", (F.unix_seconds("ended_at") - F.unix_seconds("started_at")).alias("d")
                       ).toPandas()
    for name, rows in pdf.groupby("start_station_name"):
        vals = sorted(rows["d"])
        n = len(vals)
        assert got[name].trips == n
        target = -(-n // 2)
        ranks = [i + 1 for i, v in enumerate(vals) if v == got[name].median_seconds]
        assert ranks and min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)


@pytest.mark.parametrize("module,name", [(matches, "placement_leaderboard_by_mode"), (football, "top_finishers_by_league")])
def test_per_group_top_lists_limit_before_the_shuffle(spark, data_dir, module, name):
    df = getattr(module, name)(spark, f"{data_dir}/sf0.001")
    df.collect()
    assert "WindowGroupLimit" in _plan(df)


@pytest.mark.parametrize("name,shuffles", [("match_summary", 1), ("team_match_results", 1), ("player_career_stats", 2)])
def test_match_aggregates_reuse_one_partitioning(spark, data_dir, name, shuffles):
    import re
    df = getattr(matches, name)(spark, f"{data_dir}/sf0.001")
    df.collect()
    final = _plan(df).split("== Initial Plan ==")[0]
    assert len(re.findall(r"Exchange hashpartitioning", final)) == shuffles


def test_flagship_reads_two_columns_and_pushes_the_name_filter(spark, data_dir):
    plan = _plan(matches.placement_leaderboard(spark, f"{data_dir}/sf0.001"))
    assert "ReadSchema: struct<player_name:string,team_placement:int>" in plan
    assert "PushedFilters: [IsNotNull(player_name)]" in plan
    assert "TakeOrderedAndProject" in plan


def test_station_names_come_from_one_scan(spark, data_dir):
    df = bikes.station_name_ids(spark, f"{data_dir}/sf0.001")
    df.collect()
    assert _plan(df).split("== Initial Plan ==")[0].count("Scan parquet") == 1

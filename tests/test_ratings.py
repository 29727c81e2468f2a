"""Skill ratings: the slope of the objective, summed in plain Python, bounds how far they are from the solution."""

from collections import Counter, defaultdict
from math import exp, log, sqrt
from pathlib import Path

import pytest

from tallyho.plans import matches
from tallyho.session import shared_folder


def _distance_bound(teams, ratings):
    """Length of the slope: the objective bends by at least 1 everywhere, so no logarithm is off by more."""
    slope = {player: -log(r) for player, r in ratings.items()}
    by_match = defaultdict(list)
    for (match, _), (position, players) in teams.items():
        by_match[match].append((position, players, exp(sum(log(ratings[p]) for p in players) / len(players))))
    for rivals in by_match.values():
        for position, players, _ in rivals:
            field = [(others, strength) for p, others, strength in rivals if p >= position]
            total = sum(strength for _, strength in field)
            for p in players:
                slope[p] += 1 / len(players)
            for others, strength in field:
                for p in others:
                    slope[p] -= strength / total / len(others)
    return sqrt(sum(s * s for s in slope.values()))


def _teams(rows):
    found = defaultdict(lambda: [None, set()])
    for r in rows:
        team = found[r.match_id, r.team_id]
        if r.team_placement is not None:
            team[0] = min(r.team_placement, team[0] or r.team_placement)
        if r.player_name not in (None, "guest_player"):
            team[1].add(r.player_name)
    return {key: (position, players) for key, (position, players) in found.items() if position is not None and players}


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_ratings_are_the_solution(spark, data_dir, folder_name):
    teams = _teams(matches.load_matches(spark, f"{data_dir}/{folder_name}").collect())
    got = matches.player_skill_ratings_job(spark, f"{data_dir}/{folder_name}").collect()
    games = Counter(p for _, players in teams.values() for p in players)
    assert {r.player_name: r.games for r in got} == games and len(got) == len(games)
    assert _distance_bound(teams, {r.player_name: r.rating for r in got}) < 0.006


def test_small_matches(spark):
    rows = [("m", 1, "a", 1), ("m", 2, "b", 2), ("m", 2, "b", 2), ("m", 3, "guest_player", 3), ("m", 4, None, 4), ("m", 5, "c", None),
            ("n", 1, "a", None), ("n", 1, "d", 1), ("n", 2, "b", 1)]
    table = spark.createDataFrame(rows, "match_id string, team_id int, player_name string, team_placement int")
    got = {r.player_name: r.rating for r in matches.skill_ratings(table).collect()}
    assert set(got) == {"a", "b", "d"} and got["a"] > 1 > got["b"]
    assert _distance_bound(_teams(table.collect()), got) < 0.006
    assert matches.skill_ratings(table.limit(0)).count() == 0


def test_keeps_one_table_of_all_rounds(spark):
    rows = [(f"m{i}", team, f"p{(i * team) % 7}", team) for i in range(20) for team in (1, 2, 3)]
    table = spark.createDataFrame(rows, "match_id string, team_id int, player_name string, team_placement int")
    files = lambda: {f.parent for f in Path(shared_folder(spark).removeprefix("file:")).rglob("part-*")}
    before = files()
    assert matches.skill_ratings(table).count() == 7
    assert len(files() - before) == 2  # the teams' members and the last round

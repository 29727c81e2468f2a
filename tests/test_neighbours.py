"""Nearest rows against a search of all pairs, with many rows at one position and owners of many rows."""

import numpy as np
import pytest

from tallyho.operators.neighbours import nearest_others
from tallyho.plans import football


def _all_pairs(rows, k):
    at = np.array([r[2] for r in rows], float)
    want = {}
    for i, (row, owner, _) in enumerate(rows):
        away = np.sqrt(((at - at[i]) ** 2).sum(axis=1)).round(6)
        near = sorted((d, other) for d, (other, theirs, _) in zip(away, rows) if theirs != owner)[:k]
        want.update({(row, n): (other, d) for n, (d, other) in enumerate(near, 1)})
    return want


def _found(df):
    return {(r.id, r.rank): (r.other_id, r.distance) for r in df.collect()}


def test_equals_all_pairs_in_many_boxes(spark):
    rng = np.random.default_rng(3)
    spots = [rng.integers(0, 6, 3) / 2 if i % 3 else np.zeros(3) for i in range(200)] + [rng.normal(0, 3, 3) for _ in range(200)]
    rows = [(i, int(rng.integers(0, 5 if i % 4 == 0 else 300)), [float(x) for x in at]) for i, at in enumerate(spots)]
    df = spark.createDataFrame(rows, "id long, owner long, at array<double>")
    assert _found(nearest_others(df, 4, box_points=20)) == _all_pairs(rows, 4)
    assert _found(nearest_others(df.where("id < 3"), 4)) == _all_pairs(rows[:3], 4)
    assert nearest_others(df.limit(0), 4).count() == 0


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_replacements_of_forwards(spark, data_dir, folder_name):
    folder = f"{data_dir}/{folder_name}"
    players = football.load_seasons(spark, folder).toPandas()
    some = players[players["pos"].str.contains("FW", na=False) & (players["minutes_played"] > 500)].dropna(
        subset=["goals", "sot_pct", "sho_pk", "assists"])
    profile = np.column_stack([some["goals"] * 90 / some["minutes_played"], some["sot_pct"],
                               some["sho_pk"] * 90 / some["minutes_played"], some["assists"] * 90 / some["minutes_played"]]).astype(float)
    spread = profile.std(axis=0)
    profile = np.where(spread > 0, (profile - profile.mean(axis=0)) / np.where(spread > 0, spread, 1), 0)
    people = [(p, None if b != b else b) for p, b in zip(some["player"], some["born"])]
    want = _all_pairs(list(zip(some["rk"], people, profile)), 5)
    got = football.forward_replacements_job(spark, folder).collect()
    assert len(got) == len(want)
    for r in got:
        other, distance = want[r.rk, r.rank]
        assert r.similar_rk == other and abs(r.distance - distance) < 2e-6
    names = players.set_index("rk")
    assert all((r.similar_player, r.squad) == tuple(names.loc[r.similar_rk, ["player", "squad"]]) for r in got)

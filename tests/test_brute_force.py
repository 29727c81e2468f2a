"""Queries without a DuckDB statement, checked row by row against plain Python over whole tables."""

import csv
import datetime as dt
import re
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from tallyho.plans import bikes, matches

TS = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$")
NUM = re.compile(r"^-?[0-9]+(\.[0-9]+)?$")


def _python_quoted_parse(value: str):
    line = value[:-1] if value.endswith("\r") else value
    fields = next(csv.reader([line])) if line else [""]
    if len(fields) < 12:
        return None
    stamps = []
    for f in fields[2:4]:
        if not TS.match(f):
            return None
        try:
            stamps.append(dt.datetime.strptime(f, "%Y-%m-%d %H:%M:%S"))
        except ValueError:
            return None
    if not all(NUM.match(f) for f in fields[8:12]):
        return None
    seconds = (stamps[1] - stamps[0]).total_seconds()
    minutes = int(seconds / 60)
    return (fields[0], fields[4], fields[6], stamps[0], stamps[1], *[float(f) for f in fields[8:12]], minutes)


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_quoted_parse_matches_python_csv(spark, data_dir, folder_name):
    folder = f"{data_dir}/{folder_name}"
    lines = pq.read_table(f"{folder}/trip_lines.parquet").to_pylist()
    expected = {}
    for row in lines:
        parsed = _python_quoted_parse(row["value"])
        if parsed is not None:
            expected[(row["source_file"], row["line_no"])] = parsed
    got = {(r.source_file, r.line_no): (r.ride_id, r.start_station, r.end_station, r.started_at, r.ended_at,
                                         r.start_lat, r.start_lng, r.end_lat, r.end_lng, r.duration_min)
           for r in bikes.trip_lines_quoted_parse(spark, folder).collect()}
    assert got == expected


def test_identity_resolution_matches_python(spark, data_dir):
    folder = f"{data_dir}/odd"
    rows = pq.read_table(f"{folder}/match_stats.parquet").to_pylist()
    place = ["match_id", "team_id", "player_survive_time"]
    others = sorted(set(rows[0]) - set(place))
    key = lambda r: None if r["player_name"] is None else " ".join(r["player_name"].split()).lower()
    content = lambda r: tuple((r[c] is not None, r[c]) for c in others)
    guests, devices = defaultdict(set), defaultdict(set)
    for r in rows:
        if key(r) in (None, "guest_player"):
            guests[tuple(r[c] for c in place)].add(content(r))
    for s in pq.read_table(f"{folder}/guest_sessions.parquet").to_pylist():
        devices[s["match_id"], s["team_id"], s["survive_time"]].add(s["device_id"])
    owner = {(spot, row): device for spot, held in guests.items() for row, device in zip(sorted(held), sorted(devices[spot]))}
    want = []
    for r in rows:
        if key(r) in (None, "guest_player"):
            device = owner.get((tuple(r[c] for c in place), content(r)))
            found = (None, "no_session") if device is None else (f"device:{device}", "guest_device")
        else:
            found = key(r), "exact" if key(r) == r["player_name"] else "case_space"
        want.append((r["match_id"], r["team_id"], r["player_name"], *found))
    got = [tuple(x) for x in matches.player_identity_resolution(spark, folder).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert sum(w[4] == "guest_device" for w in want) > 5 * sum(w[4] == "no_session" for w in want)

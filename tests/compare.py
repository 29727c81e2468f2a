"""Helpers shared by the tests: DuckDB over the same Parquet tables, and order-insensitive frame comparison."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = ["match_stats", "player_season_stats", "bike_trips", "trip_lines", "social_users", "social_follows",
          "guest_sessions"]


def duckdb_frame(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).df()


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v + 0.0
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return tuple(_norm_value(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm_value(x) for x in v)
    if hasattr(v, "item"):
        return _norm_value(v.item())
    if hasattr(v, "isoformat"):
        return pd.Timestamp(v).isoformat()
    return v


def normalized_rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    rows = []
    for rec in df[columns].astype(object).itertuples(index=False, name=None):
        rows.append(tuple(_norm_value(None if (not isinstance(x, (list, tuple)) and not hasattr(x, "tolist")
                                                and pd.isna(x)) else x) for x in rec))
    return sorted(rows, key=_sort_key)


def _sort_key(row: tuple) -> str:
    return repr(tuple(round(x, 4) if isinstance(x, float) else x for x in row))


def _close(x, y) -> bool:
    if isinstance(x, float) and isinstance(y, (float, int)) or isinstance(y, float) and isinstance(x, (float, int)):
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(a, b) for a, b in zip(x, y))
    return x == y


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame) -> None:
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    a = normalized_rows(actual, list(actual.columns))
    e = normalized_rows(expected, list(expected.columns))
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    diffs = [(x, y) for x, y in zip(a, e) if not _close(x, y)]
    assert not diffs, f"{len(diffs)} rows differ, first: {diffs[:3]}"

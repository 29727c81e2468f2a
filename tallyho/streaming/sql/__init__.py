"""DuckDB statements stating the final result of each streaming job, as a batch query over its input.

Each ``<query>.sql`` reads the tables as views named after them (``match_stats``, ``bike_trips`` ...).
"""

from __future__ import annotations

from importlib import resources


def duckdb_statement(name: str) -> str:
    """The statement for query ``name``."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def statement_names() -> list[str]:
    """Every query with a statement."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))

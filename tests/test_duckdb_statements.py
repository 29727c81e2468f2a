"""Every query with a DuckDB statement returns the same rows as that statement, on clean and odd tables."""

import pytest

from tallyho.plans import bikes, followers, football, jobs, matches
from tallyho.plans.sql import duckdb_statement, statement_names
from tallyho.streaming import match_streams, trip_streams
from tallyho.streaming.sql import duckdb_statement as stream_statement
from tallyho.streaming.sql import statement_names as stream_statement_names
from tests.compare import assert_same_rows, duckdb_frame

MODULES = [matches, football, bikes, followers, jobs, match_streams, trip_streams]
CASES = [(n, duckdb_statement) for n in statement_names()] + [(n, stream_statement) for n in stream_statement_names()]


def _query(name):
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise LookupError(name)


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,statement", CASES, ids=[n for n, _ in CASES])
def test_query_matches_statement(spark, data_dir, name, statement, folder_name):
    folder = f"{data_dir}/{folder_name}"
    actual = _query(name)(spark, folder).toPandas()
    expected = duckdb_frame(folder, statement(name))
    assert_same_rows(actual, expected)

"""Each query with a SQL statement of its result matches it at sf0.01."""

from __future__ import annotations

import pytest

from martwright import queries

from tests.compare import assert_same_rows

ORACLES = queries.expected_result_sql()


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_query_matches_sql(spark, sf001, name):
    result = getattr(queries, name)(spark, sf001)
    assert_same_rows(result, sf001, ORACLES[name])


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_query_matches_sql_on_dirty_tables(spark, odd_dir, name):
    """The same tables with NULL keys, repeated rows and repeated keys."""
    result = getattr(queries, name)(spark, odd_dir)
    assert_same_rows(result, odd_dir, ORACLES[name])

"""Test that queries match their reference SQL and handle empty tables."""

import pytest

from rookery.queries.catalog import QUERIES, get_reference_sql
from tests.comparison import assert_matches_sql


@pytest.mark.parametrize("query", [name for name in QUERIES if get_reference_sql(name)])
@pytest.mark.parametrize("table_set", ["sample", "odd"])
def test_query_matches_reference_sql(query, result, tables):
    assert len(result) > 0
    assert_matches_sql(result, get_reference_sql(query), tables)


@pytest.mark.parametrize("query", QUERIES)
@pytest.mark.parametrize("table_set", ["empty"])
def test_query_handles_empty_tables(query, result):
    lists_every_outcome = query == "sampled_result_share"
    assert len(result) == (3 if lists_every_outcome else 0)

"""Check that each built-in query with reference SQL returns the same rows as that SQL does in DuckDB."""

import pytest

from lakewright.catalogs import queries as catalogs
from lakewright.evaluation import queries as evaluation
from lakewright.flights import queries as flights
from lakewright.parity import queries as parity
from lakewright.policy import queries as policy
from lakewright.ridership import queries as ridership
from lakewright.spend import queries as spend
from lakewright.taps import queries as taps
from lakewright.upgrade import queries as upgrade
from tests.support import assert_matches_sql, find_queries_with_sql

QUERIES = find_queries_with_sql(
    catalogs, evaluation, flights, parity, policy, ridership, spend, taps, upgrade
)
JOIN_QUERIES = [
    *find_queries_with_sql(catalogs, upgrade),
    ridership.ridership_line_day_stats,
    spend.spend_notebook_breakdown,
]


@pytest.mark.parametrize("query", QUERIES)
def test_query_matches_sql(spark, any_data_dir, query):
    assert_matches_sql(spark, query, any_data_dir)


@pytest.mark.parametrize("query", JOIN_QUERIES)
def test_query_matches_sql_with_broadcast_disabled(
    spark, data_dir, no_broadcast, query
):
    assert_matches_sql(spark, query, data_dir)

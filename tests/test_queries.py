"""Tests for each named query against its reference SQL on typical, edge-case and empty tables."""

from __future__ import annotations

import pytest

from footprint_mart.catalog import all_queries, get_expected_sql
from tests.comparing import assert_matches_sql

QUERIES = all_queries()

# These queries are tested separately against hand-computed or brute-force results.
QUERIES_WITHOUT_SQL = {
    "check_column_rules",
    "co2_outlook",
    "energy_note_themes",
    "waste_site_product_effects",
}


@pytest.mark.query_check
@pytest.mark.parametrize("tables", ["ordinary", "odd", "empty"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(failure_of, name, tables):
    if failure := failure_of(name, tables):
        pytest.fail(failure, pytrace=False)


@pytest.mark.parametrize(
    "change",
    [
        "SELECT * REPLACE ((revenue + 0.01)::DECIMAL(22, 2) AS revenue) FROM ({})",
        "SELECT * REPLACE (revenue::DOUBLE AS revenue) FROM ({})",
        "SELECT * FROM ({}) ORDER BY ALL OFFSET 1",
    ],
)
def test_sql_comparison_detects_value_type_and_row_mismatches(spark, data_root, change):
    query = QUERIES["revenue_by_warehouse"]
    folder = str(data_root / "sf0.001")
    with pytest.raises(AssertionError):
        assert_matches_sql(
            query(spark, folder), change.format(get_expected_sql(query)), folder
        )

"""Check that every query with a reference SQL statement returns the same rows as that statement."""

from __future__ import annotations

import pytest

from geovalue.registry import QUERIES
from tests.support.compare import STATEMENTS, assert_tables_equal, sql_result
from tests.support.plans import assert_scalable, executed_plan

QUERIES_WITH_SQL = [name for name in QUERIES if name in STATEMENTS]
# One query for each join or ranking that uses a different strategy on large data.
SCALE_SENSITIVE_QUERIES = [
    "sales_append_keys",
    "sale_updates_merge",
    "sale_version_history",
]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_cases(spark, odd_dir, written_plans, name):
    expected = sql_result(name, odd_dir)
    result = QUERIES[name](spark, odd_dir)
    assert expected.num_rows > 0
    assert_tables_equal(result.toArrow(), expected)
    assert_scalable([*written_plans, executed_plan(result)])


@pytest.mark.parametrize("name", SCALE_SENSITIVE_QUERIES)
def test_matches_sql_on_sample_with_large_data_plans(
    spark, sample_dir, cluster_limits, written_plans, name
):
    result = QUERIES[name](spark, sample_dir)
    assert_tables_equal(result.toArrow(), sql_result(name, sample_dir))
    assert_scalable([*written_plans, executed_plan(result)], "Broadcast", "Python")

"""Tests that every named query with reference SQL matches DuckDB's result and avoids Cartesian products."""

import re

import pytest

from stayframe.registry import named_queries, get_reference_sql
from tests.helpers import assert_matches_sql, physical_plan

QUERIES_WITH_SQL = {
    name: query for name, query in named_queries().items() if get_reference_sql(query)
}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, data_dir, name):
    result = QUERIES_WITH_SQL[name](spark, data_dir)
    assert_matches_sql(result, get_reference_sql(QUERIES_WITH_SQL[name]), data_dir)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", physical_plan(result)
    )

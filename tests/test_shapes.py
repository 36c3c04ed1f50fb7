"""Logged-query shapes under the row filter, each compared with its reference SQL."""

from __future__ import annotations

import pytest

from tests.helpers import diff, duck, rows_of_spark, rows_of_sql
from veil.operators import shapes

CASES = {
    "q_group_count": (shapes.q_group_count, shapes.Q_GROUP_COUNT_SQL, True),
    "q_scalar_subquery": (shapes.q_scalar_subquery, shapes.Q_SCALAR_SUBQUERY_SQL, False),
    "q_distinct_in_subquery": (shapes.q_distinct_in_subquery, shapes.Q_DISTINCT_IN_SUBQUERY_SQL, False),
    "q_cte_join": (shapes.q_cte_join, shapes.Q_CTE_JOIN_SQL, False),
    "q_upper_in": (shapes.q_upper_in, shapes.Q_UPPER_IN_SQL, False),
    "q_limit_zero": (shapes.q_limit_zero, shapes.Q_LIMIT_ZERO_SQL, False),
    "q_map_and_array": (shapes.q_map_and_array, shapes.Q_MAP_AND_ARRAY_SQL, False),
    "q_count_wrapper": (shapes.q_count_wrapper, shapes.Q_COUNT_WRAPPER_SQL, False),
    "q_two_fact_join": (shapes.q_two_fact_join, shapes.Q_TWO_FACT_JOIN_SQL, False),
    "q_union_all_seed": (shapes.q_union_all_seed, shapes.Q_UNION_ALL_SEED_SQL, False),
    "conditional_count": (shapes.conditional_count, shapes.CONDITIONAL_COUNT_SQL, False),
}


@pytest.fixture(scope="module", params=["small", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, folder, name):
    job, sql, ordered = CASES[name]
    problem = diff(rows_of_spark(job(spark, folder)), rows_of_sql(duck(folder), sql), ordered)
    assert problem is None, problem


def test_limit_zero_keeps_the_schema(spark, small):
    df = shapes.q_limit_zero(spark, small)
    assert df.columns == ["entity_id", "object_type", "org_id", "name", "status"]
    assert df.count() == 0

"""Reports over several to-many relations, on rows made for the test."""

from __future__ import annotations

import pytest

from veil.functions.filters import AllOf, AnyOf, Condition
from veil.operators.links import Relation, report_over_relations


@pytest.fixture(scope="module")
def tables(spark):
    records = spark.createDataFrame([("a",), ("b",), ("c",), ("d",)], "entity_id string")
    risks = spark.createDataFrame(
        [("a", "r1", 5), ("a", "r2", 50), ("b", "r3", 60), ("c", "r4", 1), ("a", "r1", 5)], "entity_id string, risk string, score int"
    )
    tasks = spark.createDataFrame([("a", "t1"), ("a", "t2"), ("a", "t3"), ("b", "t1"), ("d", "t9")], "entity_id string, task string")
    return records, risks, tasks


def test_relations_dont_multiply_each_other(tables):
    records, risks, tasks = tables
    collapsed = report_over_relations(records, [Relation("risks", risks), Relation("tasks", tasks)]).orderBy("entity_id").collect()
    assert [(r.entity_id, [x.risk for x in r.risks], [x.task for x in r.tasks]) for r in collapsed] == [
        ("a", ["r1", "r2"], ["t1", "t2", "t3"]), ("b", ["r3"], ["t1"]), ("c", ["r4"], []), ("d", [], ["t9"])
    ]
    relations = [Relation("risks", risks), Relation("tasks", tasks)]
    expanded = report_over_relations(records, relations, expanded="tasks").orderBy("entity_id", "task").collect()
    assert [(r.entity_id, r.task, len(r.risks)) for r in expanded] == [
        ("a", "t1", 2), ("a", "t2", 2), ("a", "t3", 2), ("b", "t1", 1), ("d", "t9", 0)
    ]


def test_conditions_meet_within_a_row_and_across_relations(tables):
    records, risks, tasks = tables

    def kept(risk_filter, task_filter):
        relations = [Relation("risks", risks, risk_filter), Relation("tasks", tasks, task_filter)]
        return [r.entity_id for r in report_over_relations(records, relations).orderBy("entity_id").collect()]

    high, first = Condition("score", "GE", ("50",)), Condition("risk", "EQ", ("r1",))
    assert kept(high, None) == ["a", "b"]
    assert kept(AnyOf((first, Condition("score", "LT", ("2",)))), None) == ["a", "c"]
    assert kept(AllOf((high, first)), None) == []  # no single risk is both
    assert kept(high, Condition("task", "EQ", ("t3",))) == ["a"]
    assert kept(high, Condition("task", "EQ", ("t9",))) == []


def test_relations_need_their_own_names(tables):
    records, risks, tasks = tables
    with pytest.raises(ValueError):
        report_over_relations(records, [Relation("x", risks), Relation("x", tasks)])
    with pytest.raises(ValueError):
        report_over_relations(records, [Relation("x", risks)], expanded="y")

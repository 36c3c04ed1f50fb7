"""Report filters on rows made for the test: NULL values, NULL and empty lists, NULL elements, bad filters."""

from __future__ import annotations

import datetime as dt

import pytest

from veil.functions.filters import AllOf, AnyOf, Condition, predicate
from veil.operators.saved_reports import Report, Sort, run_report

SCHEMA = (
    "id int, name string, score double, n bigint, at timestamp_ntz, day date, users array<string>, "
    "answers array<struct<value:string,value_key:string>>"
)


@pytest.fixture(scope="module")
def rows(spark):
    at, day = dt.datetime(2025, 1, 1), dt.date(2025, 1, 1)
    return spark.createDataFrame(
        [
            (1, "Data", 10.0, 5, at, day, ["a", None], [("Maybe", "high"), None]),
            (2, "data", 20.0, 6, at - dt.timedelta(microseconds=1), None, [], []),
            (3, None, None, None, at, day, None, None),
            (4, "My Data", 20.5, -1, at, day, [None], [(None, "low"), ("No", None)]),
        ],
        SCHEMA,
    )


CASES = [
    (Condition("name", "EQ", ("Data", "data")), [1, 2]),
    (Condition("name", "NE", ("Data", "x")), [2, 4]),
    (Condition("name", "RE", ("^Data",)), [1]),
    (Condition("name", "RE", ("Data",)), [1, 4]),
    (Condition("name", "EMPTY"), [3]),
    (Condition("score", "BW", ("10", "20")), [1, 2]),
    (Condition("score", "GT", ("20",)), [4]),
    (Condition("n", "LE", ("5",)), [1, 4]),
    (Condition("n", "GE", ("6",)), [2]),
    (Condition("at", "LT", ("2025-01-01T00:00:00Z",)), [2]),
    (Condition("at", "LT", ("2025-01-01T02:00:00+02:00",)), [2]),
    (Condition("day", "EQ", ("2025-01-01",)), [1, 3, 4]),
    (Condition("users", "EQ", ("a",)), [1]),
    (Condition("users", "NE", ("a",)), [2, 4]),
    (Condition("users", "EMPTY"), [2]),
    (Condition("answers", "RE", ("^M",)), [1]),
    (Condition("answers", "EQ", keys=("low",)), [4]),
    (Condition("answers", "NE", keys=("high",)), [2, 4]),
    (AllOf((Condition("n", "GT", ("0",)), AnyOf((Condition("day", "EMPTY"), Condition("name", "EQ", ("Data",)))))), [1, 2]),
]


@pytest.mark.parametrize("spec, kept", CASES, ids=str)
def test_filter_keeps(rows, spec, kept):
    assert sorted(r.id for r in rows.filter(predicate(spec, rows.schema)).collect()) == kept


@pytest.mark.parametrize(
    "spec",
    [
        Condition("nothing", "EQ", ("a",)),
        Condition("name", "LIKE", ("a",)),
        Condition("score", "GE", ("many",)),
        Condition("score", "BW", ("1",)),
        Condition("name", "EQ"),
        Condition("users", "EQ", keys=("a",)),
        AllOf(()),
    ],
    ids=str,
)
def test_bad_filters_are_refused(rows, spec):
    with pytest.raises(ValueError):
        predicate(spec, rows.schema)


def test_report_shows_unknown_columns_as_null_but_refuses_to_sort_by_them(rows):
    shown = run_report(rows, Report(("name", "reviewer"), sort=(Sort("n", descending=True, nulls_last=True),)))
    assert [tuple(r) for r in shown.collect()] == [("data", None), ("Data", None), ("My Data", None), (None, None)]
    with pytest.raises(ValueError):
        run_report(rows, Report(("name", "reviewer"), sort=(Sort("reviewer"),)))
    with pytest.raises(ValueError):
        run_report(rows, Report(("name",), sort=(Sort("n"),), distinct=True))


def test_days_ignored_case_and_null_elements(spark):
    schema = "id int, made timestamp_ntz, due date, kind string, keys array<string>"
    rows = [(1, dt.datetime(2026, 6, 30, 23), dt.date(2026, 7, 1), "RISK", ["low", None]), (2, dt.datetime(2026, 7, 2), None, "Risks", ["low"]),
            (3, dt.datetime(2026, 6, 28), dt.date(2026, 6, 28), None, None), (4, None, dt.date(2026, 7, 2), "risk", ["high"])]
    df = spark.createDataFrame(rows, schema)

    def kept(column, operator, *texts):
        return {r.id for r in df.filter(predicate(Condition(column, operator, texts), df.schema)).collect()}

    assert kept("made", "DAYS", "2", "2026-07-01T12:00:00", "UTC") == {1}
    assert kept("made", "DAYS", "0", "2026-07-01T12:00:00", "UTC") == set()
    assert kept("made", "DAYS", "-1", "2026-07-01T12:00:00", "UTC") == {2}
    assert kept("due", "DAYS", "3", "2026-07-01T12:00:00", "UTC") == {1, 3}
    assert kept("kind", "SAME", "risk") == {1, 4}
    assert kept("kind", "OUT", "risk", "RISK") == {2, 3}
    assert kept("keys", "OUT", "low") == {1, 4}

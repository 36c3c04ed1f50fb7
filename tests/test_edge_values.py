"""Values that are easily lost or misread: text after a claim, empty partition values, skipped hours, quotes in literals."""

from __future__ import annotations

import datetime as dt

import pytest

from veil.functions.claims import claim_problem, parse_claim
from veil.operators.querylog import predicates_of
from veil.operators.report import grant_activity_by_grain
from veil.sources.store import new_run_dir, write_and_reread

# Claims made up for the test: (text, user, permissions, whether it is quarantined).
CLAIMS = [
    ('{"user":"u","permissions":["Risk",null]}', "u", ["Risk", None], False),
    (' {"user":"u","permissions":[]} ', "u", [], False),
    ('{"user":"u"} trailing', None, None, True),
    ('{"user":"u"}] x', None, None, True),
    ('{"user":"u"}} x', None, None, True),
    ('{"user":"u"},{"user":"v"}', None, None, True),
    ('{"user":"u","permissions":[1,"Risk"]}', "u", None, False),
    ('{"user":"u","permissions":[1]}', "u", None, False),
    ('{"user":', None, None, True),
]


@pytest.mark.parametrize("claim, user, permissions, quarantined", CLAIMS)
def test_claims(spark, claim, user, permissions, quarantined):
    df = spark.createDataFrame([(claim,)], "claim string")
    row = df.select(parse_claim(df.claim).alias("c"), claim_problem(df.claim).alias("problem")).first()
    assert (row.c.user, row.c.permissions, row.problem is not None) == (user, permissions, quarantined)


def test_partitioned_tables_keep_empty_text_and_null(spark):
    rows = [(1, ""), (2, None), (3, "Risk"), (4, "a/b=c")]
    df = spark.createDataFrame(rows, "id int, object_type string")
    back = write_and_reread(df, f"{new_run_dir(spark, 'partitioned')}/t", ["object_type"])
    assert back.schema == df.schema
    assert sorted(tuple(r) for r in back.collect()) == rows


@pytest.mark.parametrize("grain, bucket", [("hour", dt.datetime(2025, 3, 9, 2)), ("day", dt.datetime(2025, 3, 9))])
def test_hours_that_the_session_zone_skips_stay(spark, grain, bucket):
    folder = new_run_dir(spark, "skipped_hour")
    feed = spark.createDataFrame(
        [(dt.datetime(2025, 3, 9, 2, 30), "Risk", False, "s")],
        "event_time timestamp_ntz, object_type string, is_deleted boolean, subject_id string",
    )
    feed.write.parquet(f"{folder}/subject_grants.parquet")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert [r.bucket for r in grant_activity_by_grain(spark, folder, grain).collect()] == [bucket]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize(
    "where, found",
    [
        ("status NOT IN ('Closed')", []),
        ("status IN ('a', 'O''Neil')", [("status", "O'Neil"), ("status", "a")]),
        ("name = 'O''Neil'", [("name", "O'Neil")]),
        ("id IN (SELECT id FROM u WHERE kind = 'x')", [("kind", "x")]),
        ("upper(status) IN ('A')", [("status", "A")]),
    ],
)
def test_predicates(spark, where, found):
    log = spark.createDataFrame([("q", f"SELECT * FROM t WHERE {where}")], "query_alias string, query_text string")
    assert sorted((r.column_name, r.literal) for r in predicates_of(log).collect()) == found

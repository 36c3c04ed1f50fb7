"""Quality gates and the column profile: reference SQL, plus a brute-force drift check."""

from __future__ import annotations

import pytest

from tests.helpers import diff, duck, rows_of_spark, rows_of_sql
from veil.operators import quality

CASES = {
    "referential_integrity": (quality.referential_integrity, quality.REFERENTIAL_INTEGRITY_SQL, False),
    "type_consistency": (quality.type_consistency, quality.TYPE_CONSISTENCY_SQL, False),
    "profile_load": (quality.profile_load, quality.PROFILE_LOAD_SQL, False),
    "row_count_check": (quality.row_count_check, quality.ROW_COUNT_CHECK_SQL, False),
    "column_distinct_values": (quality.column_distinct_values, quality.COLUMN_DISTINCT_VALUES_SQL, True),
}


@pytest.fixture(scope="module", params=["small", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, folder, name):
    job, sql, ordered = CASES[name]
    problem = diff(rows_of_spark(job(spark, folder)), rows_of_sql(duck(folder), sql), ordered)
    assert problem is None, problem


def test_profile_drift_brute_force(spark, folder):
    got = sorted(rows_of_spark(quality.profile_drift(spark, folder)), key=repr)
    con = duck(folder)
    scalar = [
        r[0]
        for r in con.execute("DESCRIBE SELECT * FROM engagements").fetchall()
        if "[" not in r[1] and "STRUCT" not in r[1] and "MAP" not in r[1]
    ]
    prof = rows_of_sql(con, f"SELECT DISTINCT column_name, ndv, null_rate FROM ({quality.PROFILE_LOAD_SQL}) "
                            "WHERE table_name = 'engagements'")
    want = []
    for column, ndv, rate in prof:
        if column not in scalar:
            continue
        n, d, nulls = con.execute(
            f'SELECT count(*), count(DISTINCT "{column}"), count(*) - count("{column}") FROM engagements'
        ).fetchone()
        want.append((column, ndv, d, rate, round(nulls / n, 6) if n else None))
    assert got == sorted(want, key=repr)


def test_enforced_gate_fails_the_job(spark):
    ok = spark.createDataFrame([(1, True), (2, True)], "k int, passed boolean")
    assert quality.enforce(ok, "passed", "gate").count() == 2
    bad = spark.createDataFrame([(1, True), (2, False)], "k int, passed boolean")
    with pytest.raises(Exception) as err:
        quality.enforce(bad, "passed", "gate below threshold").select("k").collect()
    assert "gate below threshold" in str(err.value)


def test_referential_integrity_enforced_matches_report(spark, small):
    report = quality.referential_integrity(spark, small).first()
    if report.passed:
        assert quality.referential_integrity(spark, small, enforce_gate=True).first().passed
    else:
        with pytest.raises(Exception):
            quality.referential_integrity(spark, small, enforce_gate=True).collect()

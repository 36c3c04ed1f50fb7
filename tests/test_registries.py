"""Registries, ingest and derived permissions: reference SQL where the result is exact,
brute-force checks where it is approximate or open (sketches, row indexes)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.helpers import diff, duck
from veil.operators import registry


@pytest.fixture(scope="module", params=["small", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_zip_index_is_contiguous_and_stable(spark, request, which):
    folder = request.getfixturevalue(which)
    first = registry.zip_index(spark, folder)
    rows = first.collect()
    n = duck(folder).execute("SELECT count(*) FROM engagements").fetchone()[0]
    assert sorted(r.idx for r in rows) == list(range(n))
    again = {r.entity_id: r.idx for r in registry.zip_index(spark, folder).collect()}
    assert again == {r.entity_id: r.idx for r in rows}


def test_zip_index_over_many_partitions(spark):
    df = spark.range(0, 1000, 1, 7).select(F.col("id").cast("string").alias("entity_id"))
    idx = sorted(r.idx for r in registry.zip_index_of(df).collect())
    assert idx == list(range(1000))


def test_approx_entities_within_five_percent(spark, small):
    got = {r.subject_id: r.entities for r in registry.approx_entities_per_subject(spark, small).collect()}
    exact = dict(
        duck(small).execute("SELECT subject_id, count(DISTINCT entity_id) FROM subject_grants GROUP BY 1").fetchall()
    )
    assert set(got) == set(exact)
    for subject, n in exact.items():
        assert abs(got[subject] - n) <= 0.05 * n, (subject, got[subject], n)


def test_approx_quantiles_rank_error(spark, small):
    con = duck(small)
    per_type: dict = {}
    for t, x in con.execute("SELECT object_type, count(*) FROM subject_grants GROUP BY object_type, entity_id").fetchall():
        per_type.setdefault(t, []).append(x)
    got = {r.object_type: r for r in registry.approx_grant_quantiles(spark, small).collect()}
    assert set(got) == set(per_type)
    for t, xs in per_type.items():
        xs.sort()
        n = len(xs)
        slack = max(1, int(0.01 * n))
        for q, value in ((0.5, got[t].p50), (0.9, got[t].p90), (0.99, got[t].p99)):
            target = int(q * n)
            lo, hi = max(0, target - slack - 1), min(n - 1, target + slack)
            assert xs[lo] <= value <= xs[hi], (t, q, value, xs[lo], xs[hi])

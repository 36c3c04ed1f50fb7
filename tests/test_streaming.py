"""Streaming feeds: the final state equals the batch result, whatever the file order,
batching, replay or restart."""

from __future__ import annotations

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.helpers import diff, duck, rows_of_spark, rows_of_sql
from veil.streaming import feeds

CASES = {
    "grant_change_stream": (feeds.grant_change_stream, feeds.GRANT_CHANGE_STREAM_SQL),
    "live_grant_counts_stream": (feeds.live_grant_counts_stream, feeds.LIVE_GRANT_COUNTS_STREAM_SQL),
    "membership_change_stream": (feeds.membership_change_stream, feeds.MEMBERSHIP_CHANGE_STREAM_SQL),
}


@pytest.fixture(scope="module", params=["small", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("name", sorted(CASES))
def test_final_state_matches_reference_sql(spark, folder, name):
    job, sql = CASES[name]
    problem = diff(rows_of_spark(job(spark, folder)), rows_of_sql(duck(folder), sql))
    assert problem is None, problem


def _split_feed(spark, feed, target: str, parts: int, seed: int) -> list[str]:
    """Write ``feed`` as ``parts`` files, rows spread and ordered at random; return the folders."""
    scored = feed.withColumn("__r", F.rand(seed))
    paths = []
    for i in range(parts):
        piece = scored.filter((F.col("__r") >= i / parts) & (F.col("__r") < (i + 1) / parts))
        out = os.path.join(target, f"part{i}")
        piece.orderBy("__r").drop("__r").coalesce(1).write.parquet(out)
        paths.append(out)
    return paths


def test_late_rows_do_not_overwrite_newer(spark):
    work = tempfile.mkdtemp(prefix="feed-")
    stream_dir = os.path.join(work, "in")
    schema = (
        "grant_id bigint, policy_id bigint, entity_id string, entity_org_id string, subject_id string, "
        "subject_type string, object_type string, update_dt timestamp_ntz, event_time timestamp_ntz, "
        "rec_modified_time timestamp_ntz, is_deleted boolean, tenant_hash string"
    )
    import datetime as dt

    t = dt.datetime(2025, 1, 1)
    newer = (1, None, "e1", None, "u1", "USER_ID", "Risk", t, t, t + dt.timedelta(hours=2), True, "th")
    older = (1, None, "e1", None, "u1", "USER_ID", "Risk", t, t, t + dt.timedelta(hours=1), False, "th")
    spark.createDataFrame([newer], schema).coalesce(1).write.parquet(os.path.join(stream_dir, "b0"))
    feeds.grant_change_stream_at(spark, f"{stream_dir}/*", run_id="late", files_per_batch=1)
    spark.createDataFrame([older], schema).coalesce(1).write.parquet(os.path.join(stream_dir, "b1"))
    got = feeds.grant_change_stream_at(spark, f"{stream_dir}/*", run_id="late", files_per_batch=1).collect()
    assert [(r.is_deleted, r.rec_modified_time) for r in got] == [(True, newer[9])]


def _stage_source(odd: str, parts: list[str], into: str, start: int = 0) -> None:
    """A source folder whose grant feed is a directory of the given parts, beside the role grants."""
    feed_dir = os.path.join(into, "subject_grants.parquet")
    os.makedirs(feed_dir, exist_ok=True)
    if not os.path.exists(os.path.join(into, "role_grants.parquet")):
        shutil.copyfile(os.path.join(odd, "role_grants.parquet"), os.path.join(into, "role_grants.parquet"))
    for i, p in enumerate(parts, start):
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                shutil.copyfile(os.path.join(p, f), os.path.join(feed_dir, f"{i:02d}-{f}"))


def _expected_counts(odd: str):
    return sorted(rows_of_sql(duck(odd), feeds.LIVE_GRANT_COUNTS_STREAM_SQL), key=repr)


def test_live_counts_over_many_batches_with_a_replay(spark, odd):
    feed = spark.read.parquet(f"{odd}/subject_grants.parquet")
    work = tempfile.mkdtemp(prefix="counts-")
    parts = _split_feed(spark, feed, os.path.join(work, "parts"), 4, seed=5)
    src = os.path.join(work, "src")
    _stage_source(odd, parts + [parts[1]], src)
    got = feeds.live_grant_counts_stream(spark, src, files_per_batch=1)
    assert sorted(rows_of_spark(got), key=repr) == _expected_counts(odd)


def test_live_counts_resume_after_stop(spark, odd):
    feed = spark.read.parquet(f"{odd}/subject_grants.parquet")
    work = tempfile.mkdtemp(prefix="counts-")
    parts = _split_feed(spark, feed, os.path.join(work, "parts"), 4, seed=13)
    src = os.path.join(work, "src")
    _stage_source(odd, parts[:2], src)
    feeds.live_grant_counts_stream(spark, src, run_id="resume", files_per_batch=1)
    _stage_source(odd, parts[2:], src, start=2)
    got = feeds.live_grant_counts_stream(spark, src, run_id="resume", files_per_batch=1)
    assert sorted(rows_of_spark(got), key=repr) == _expected_counts(odd)


def _shuffles(result) -> bool:
    return "Exchange" in result._jdf.queryExecution().executedPlan().toString()


def test_current_state_of_one_batch_is_read_without_a_shuffle(spark, small):
    assert not _shuffles(feeds.grant_change_stream(spark, small))


def test_changes_of_one_batch_are_read_without_a_copy_of_the_state(spark, small):
    files = feeds.grant_state_changes(spark, small).inputFiles()
    assert files and all("/versions/" in f for f in files)

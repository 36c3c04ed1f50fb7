"""Laws that hold between the jobs for all principals, and access changes on made-up rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from veil.operators import policy, visibility
from veil.operators.org import closure_of
from veil.streaming import feeds

EARLY, LATE = dt.datetime(2025, 6, 1), dt.datetime(2026, 5, 1)


def test_state_changes_of_rows_in_any_order(spark, tmp_path):
    # Made-up versions of grants: (entity, modified, deleted), each key with one change.
    rows = [("added", LATE, False), ("deleted", EARLY, False), ("deleted", LATE, True), ("restored", EARLY, True),
            ("restored", LATE, None), ("updated", EARLY, False), ("updated", LATE, False), ("same", EARLY, False),
            ("later", dt.datetime(2027, 1, 1), False)]
    schema = ("grant_id long, policy_id long, entity_id string, subject_id string, subject_type string, object_type string, "
              "event_time timestamp_ntz, rec_modified_time timestamp_ntz, is_deleted boolean")
    feed = tmp_path / "subject_grants.parquet"
    for part in (rows[::-1], rows[:4]):  # redelivered in part
        values = [(1, None, entity, "u", "USER_ID", "Risk", EARLY, when, deleted) for entity, when, deleted in part]
        spark.createDataFrame(values, schema).repartition(3).write.mode("append").parquet(str(feed))
    got = feeds.grant_state_changes(spark, str(tmp_path), dt.datetime(2026, 1, 1), dt.datetime(2026, 6, 1), "changes", 2)
    assert {r.entity_id: r.change for r in got.collect()} == {e: e for e in ("added", "deleted", "restored", "updated")}
    before = spark.read.parquet(f"{feeds.new_run_dir(spark, 'grant_state_changes', 'changes')}/before")
    assert {r.entity_id for r in before.collect()} == {"deleted", "restored", "updated", "same"}


def test_no_change_changes_no_policy(spark, small):
    registry = policy.PolicyRegistry(spark, small)
    changes = registry.source.table("policy_changes").limit(0)
    same = policy.with_changes(registry.policies, changes, ["policy_id"])
    assert same.exceptAll(registry.policies).isEmpty() and same.count() == registry.policies.count()
    simulated = policy.policy_simulation(spark, small)
    assert {r.changed for r in simulated.select("changed").distinct().collect()} == {True, False}


def test_a_record_reached_in_several_ways_counts_once(spark):
    # Made-up records, grants (each twice) and members.
    records = [("a", "Risk", "top"), ("b", "Risk", "low"), ("c", "Risk", "low"), ("d", "Risk", None), ("e", "Risk", "low"), ("f", "Asset", "low")]
    granted = {"staff": "abc", "audit": "bcd", "legal": "d", "ann": "aef", "bob": "d"}
    grants = [(1, e, "Asset" if e == "f" else "Risk", "USER_ID" if s in ("ann", "bob") else "USER_GROUP", s, False)
              for s, entities in granted.items() for e in entities * 2]
    members = [(g, "ann", False) for g in ("staff", "audit", "legal")] + [("legal", "bob", False), ("staff", "bob", True)]
    meta = visibility.AccessData(
        spark.createDataFrame(grants, "grant_id long, entity_id string, object_type string, subject_type string, subject_id string, is_deleted boolean"),
        spark.createDataFrame([(1, True, False)], "grant_id long, is_active boolean, is_deleted boolean"),
        spark.createDataFrame(members, "group_id string, member_id string, is_deleted boolean"),
        spark.createDataFrame([("low", "top", False), ("top", "top", False)], "org_id string, parent_org_id string, is_deleted boolean"),
    )
    readers = [("ann", "Risk", "low"), ("ann", "Risk", "top"), ("ann", "Risk", None), ("ann", "Asset", "top"), ("bob", "Risk", "top")]
    found = visibility.granted_counts(
        spark.createDataFrame(readers, "user string, root string, org string"),
        spark.createDataFrame(records, "entity_id string, object_type string, org_id string"),
        meta,
        closure_of(meta.org_units),
    )
    assert {(r.user, r.root, r.org): (r.by_grant, r.overlap or 0) for r in found.collect()} == {
        ("ann", "Risk", "low"): (5, 3), ("ann", "Risk", "top"): (5, 4), ("ann", "Risk", None): (5, 0),
        ("ann", "Asset", "top"): (1, 1), ("bob", "Risk", "top"): (1, 0),
    }

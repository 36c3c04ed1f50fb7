"""Joins in which one key holds most rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from veil.operators.grants import user_reach


def test_what_members_of_a_large_group_reach_is_stored_in_few_bytes(spark, tmp_path):
    # Made-up grants: one group with 200 members holds 20,000 entities, two of its members hold some themselves.
    row = "1L AS grant_id, sha1(string(id)) AS entity_id, 'Risk' AS object_type, {} AS subject_type, {} AS subject_id, false AS is_deleted"
    group = spark.range(20_000).selectExpr(*row.format("'USER_GROUP'", "'staff'").split(", "))
    own = spark.range(19_990, 20_010).selectExpr(*row.format("'USER_ID'", "sha1(string(id % 2))").split(", "))
    members = spark.range(200).selectExpr("'staff' AS group_id", "sha1(string(id)) AS member_id", "false AS is_deleted")
    roles = spark.createDataFrame([(1, True, False)], "grant_id long, is_active boolean, is_deleted boolean")
    user_reach(group.unionByName(own), roles, members).write.parquet(str(tmp_path / "reach"))
    counts = {r.via: r["count"] for r in spark.read.parquet(str(tmp_path / "reach")).groupBy("via").count().collect()}
    assert counts == {"group": 200 * 20_000 - 10, "both": 10, "user": 10}
    assert sum(f.stat().st_size for f in (tmp_path / "reach").glob("*.parquet")) < 1.5 * 200 * 20_000

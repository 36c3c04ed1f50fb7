"""Live grants, memberships and permissions derived from the raw access metadata."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veil.functions.types import satisfied_names
from veil.operators.access_sql import with_access
from veil.plans.skew import block_join
from veil.sources.store import new_run_dir, write_and_reread
from veil.sources.tables import Source

USER = "USER_ID"
GROUP = "USER_GROUP"


def live_role_grants(role_grants: DataFrame) -> DataFrame:
    """Grant ids whose role grant is active and not deleted (NULL flags fail)."""
    return role_grants.filter((F.col("is_active") == F.lit(True)) & (F.col("is_deleted") == F.lit(False))).select(
        "grant_id"
    )


def live_grant_rows(subject_grants: DataFrame, role_grants: DataFrame) -> DataFrame:
    """Entity-grant rows that are not deleted and whose role grant is live (each raw row on its own flag)."""
    return subject_grants.filter(F.col("is_deleted") == F.lit(False)).join(
        live_role_grants(role_grants), "grant_id", "left_semi"
    )


def live_memberships(group_members: DataFrame) -> DataFrame:
    """Distinct (group_id, member_id) with a membership row whose flag is exactly false."""
    return group_members.filter(F.col("is_deleted") == F.lit(False)).select("group_id", "member_id").distinct()


def live_grant_subjects_of(subject_grants: DataFrame, role_grants: DataFrame) -> DataFrame:
    return (
        live_grant_rows(subject_grants, role_grants)
        .groupBy("entity_id", "object_type", "subject_type", "subject_id")
        .agg(F.count_distinct("grant_id").alias("grants"))
    )


def permission_expand_of(grant_perms: DataFrame) -> DataFrame:
    """(grant_id, satisfied_name) for each live permission: itself and, for advanced, the basic name."""
    return (
        grant_perms.filter(F.col("is_deleted") == F.lit(False))
        .select("grant_id", F.explode(satisfied_names(F.col("perm_name"))).alias("satisfied_name"))
        .distinct()
    )


#: Stands for a missing user id where ids are compared.
NO_ID = "\u0000"


#: For a row of ``by_group`` joined with a member whose groups are ``team``: no larger group gives the member the same entity.
FIRST_SHARED = "place = 0 OR NOT arrays_overlap(larger, team)"
#: For an entity and a user: no group gives the user the entity.
NONE_SHARED = "team IS NULL OR NOT arrays_overlap(groups, team)"


def holders_of(live: DataFrame, members: DataFrame) -> DataFrame:
    """(object_type, entity_id, groups, users): who holds live grants on each entity, groups with most ``members`` first.

    Groups without members are left out.
    """
    sizes = members.groupBy(F.col("group_id").alias("subject_id")).agg((-F.count(F.lit(1))).alias("size"))
    return (
        live.filter(F.col("subject_type").isin(USER, GROUP))
        .select("object_type", "entity_id", "subject_type", "subject_id")
        .distinct()
        .join(sizes.withColumn("subject_type", F.lit(GROUP)), ["subject_type", "subject_id"], "left")
        .groupBy("object_type", "entity_id")
        .agg(
            F.sort_array(F.collect_set(F.when(F.col("size").isNotNull(), F.struct("size", "subject_id")))).alias("groups"),
            F.collect_set(F.when(F.col("subject_type") == USER, F.coalesce("subject_id", F.lit(NO_ID)))).alias("users"),
        )
        .withColumn("groups", F.col("groups.subject_id"))
    )


def by_group(entities: DataFrame) -> DataFrame:
    """A row for each group of an entity, with its place among them and the larger groups before it."""
    rows = entities.select("*", F.posexplode("groups").alias("place", "group_id"))
    return rows.withColumn("larger", F.slice("groups", F.lit(1), F.col("place"))).drop("groups")


def user_reach(subject_grants: DataFrame, role_grants: DataFrame, group_members: DataFrame) -> DataFrame:
    """(user_id, object_type, entity_id, via) for every user reaching an entity through a live grant.

    Each entity lists the groups and users that it is granted to, larger groups first. A user who shares several groups with
    an entity gets it at the first of them, so every pair is formed once, where groups and members are joined, and the pairs
    are never brought together to remove repeats.
    """
    run = new_run_dir(subject_grants.sparkSession, "user_reach")
    members = live_memberships(group_members).select("group_id", F.coalesce("member_id", F.lit(NO_ID)).alias("user_id"))
    teams = write_and_reread(members.groupBy("user_id").agg(F.collect_set("group_id").alias("team")), f"{run}/teams")
    members = teams.select("user_id", "team", F.explode("team").alias("group_id"))
    entities = write_and_reread(holders_of(live_grant_rows(subject_grants, role_grants), members), f"{run}/entities")

    via_group = (
        block_join(members, by_group(entities), ["group_id"], ["user_id"], ["object_type", "entity_id"])
        .filter(FIRST_SHARED)
        .withColumn("via", F.when(F.array_contains("users", F.col("user_id")), "both").otherwise("group"))
    )
    direct = entities.withColumn("user_id", F.explode("users")).join(teams, "user_id", "left").filter(NONE_SHARED)
    columns = [F.nullif("user_id", F.lit(NO_ID)).alias("user_id"), "object_type", "entity_id", "via"]
    return via_group.select(*columns).unionByName(direct.withColumn("via", F.lit("user")).select(*columns))


def orphan_reasons(subject_grants: DataFrame, role_grants: DataFrame, group_members: DataFrame) -> DataFrame:
    """Classify each distinct entity-grant row by the first reason it gives no access, or 'live'."""
    keys = ["grant_id", "entity_id", "subject_id", "subject_type", "object_type", "is_deleted"]
    rows = subject_grants.select(*keys).distinct()
    grants = role_grants.groupBy("grant_id").agg(
        # grant_id is unique in role_grants; the aggregate only guards against repeats
        F.max(F.coalesce(F.col("is_deleted") == F.lit(False), F.lit(False))).alias("g_not_deleted"),
        F.max(F.coalesce(F.col("is_active") == F.lit(True), F.lit(False))).alias("g_active"),
        F.lit(True).alias("g_exists"),
    )
    groups_with_member = live_memberships(group_members).select(F.col("group_id").alias("subject_id")).distinct()
    flagged = rows.join(grants, "grant_id", "left").join(
        groups_with_member.withColumn("has_member", F.lit(True)), "subject_id", "left"
    )
    reason = (
        F.when(~F.coalesce(F.col("is_deleted") == F.lit(False), F.lit(False)), "deleted_entity_grant")
        .when(F.col("g_exists").isNull(), "missing_grant")
        .when(~F.col("g_not_deleted"), "deleted_grant")
        .when(~F.col("g_active"), "inactive_grant")
        .when((F.col("subject_type") == GROUP) & F.col("has_member").isNull(), "no_live_member")
        .when(~F.coalesce(F.col("subject_type").isin(USER, GROUP), F.lit(False)), "bad_subject_type")
        .otherwise("live")
    )
    return flagged.select(*keys, reason.alias("reason"))


# ---- jobs over a table folder -------------------------------------------------------------


def live_grant_subjects(spark: SparkSession, source: str) -> DataFrame:
    """Distinct live grants of entities to subjects, with the number of distinct grants."""
    s = Source(spark, source)
    return live_grant_subjects_of(s.table("subject_grants"), s.table("role_grants"))


def group_membership_live(spark: SparkSession, source: str) -> DataFrame:
    """Live memberships of users in groups."""
    return live_memberships(Source(spark, source).table("group_members"))


def permission_expand(spark: SparkSession, source: str) -> DataFrame:
    """Permission names each live grant permission satisfies."""
    return permission_expand_of(Source(spark, source).table("grant_perms"))


def orphan_grants_audit(spark: SparkSession, source: str) -> DataFrame:
    """Every distinct entity grant with the first reason it gives no access, or 'live'."""
    s = Source(spark, source)
    return orphan_reasons(s.table("subject_grants"), s.table("role_grants"), s.table("group_members"))


def visible_entities_all_users(spark: SparkSession, source: str, run_id: str | None = None) -> DataFrame:
    """For every user, the distinct entities reachable through live direct or group grants.

    Written partitioned by object_type and read back.
    """
    s = Source(spark, source)
    reach = user_reach(s.table("subject_grants"), s.table("role_grants"), s.table("group_members"))
    out = f"{new_run_dir(spark, 'visible_entities_all_users', run_id)}/visible_entities"
    return write_and_reread(reach, out, partition_by=["object_type"])


# Reference SQL for the grant jobs.
LIVE_GRANT_SUBJECTS_SQL = with_access(
    "SELECT entity_id, object_type, subject_type, subject_id, count(DISTINCT grant_id) AS grants "
    "FROM live_rows GROUP BY ALL"
)
GROUP_MEMBERSHIP_LIVE_SQL = "SELECT DISTINCT group_id, member_id FROM group_members WHERE is_deleted = false"
PERMISSION_EXPAND_SQL = """
SELECT DISTINCT grant_id, satisfied_name FROM (
  SELECT grant_id, perm_name AS satisfied_name FROM grant_perms WHERE is_deleted = false
  UNION ALL
  SELECT grant_id, replace(perm_name, '.advanced.', '.basic.') FROM grant_perms
  WHERE is_deleted = false AND strpos(perm_name, '.advanced.') > 0)
"""
ORPHAN_GRANTS_AUDIT_SQL = """
WITH rows AS (SELECT DISTINCT grant_id, entity_id, subject_id, subject_type, object_type, is_deleted FROM subject_grants),
m AS (SELECT DISTINCT group_id FROM group_members WHERE is_deleted = false)
SELECT r.*, CASE
  WHEN r.is_deleted IS DISTINCT FROM false THEN 'deleted_entity_grant'
  WHEN NOT EXISTS (SELECT 1 FROM role_grants g WHERE g.grant_id = r.grant_id) THEN 'missing_grant'
  WHEN NOT EXISTS (SELECT 1 FROM role_grants g WHERE g.grant_id = r.grant_id AND g.is_deleted = false) THEN 'deleted_grant'
  WHEN NOT EXISTS (SELECT 1 FROM role_grants g WHERE g.grant_id = r.grant_id AND g.is_active = true) THEN 'inactive_grant'
  WHEN r.subject_type = 'USER_GROUP' AND r.subject_id NOT IN (SELECT group_id FROM m) THEN 'no_live_member'
  WHEN r.subject_type IS NULL OR r.subject_type NOT IN ('USER_ID', 'USER_GROUP') THEN 'bad_subject_type'
  ELSE 'live' END AS reason
FROM rows r
"""
VISIBLE_ENTITIES_ALL_USERS_SQL = with_access(
    """
SELECT user_id, object_type, entity_id,
  CASE WHEN bool_or(d) AND bool_or(NOT d) THEN 'both' WHEN bool_or(d) THEN 'user' ELSE 'group' END AS via
FROM (
  SELECT subject_id AS user_id, object_type, entity_id, true AS d FROM live_rows WHERE subject_type = 'USER_ID'
  UNION ALL
  SELECT m.member_id, g.object_type, g.entity_id, false FROM live_rows g JOIN members m
    ON g.subject_type = 'USER_GROUP' AND m.group_id = g.subject_id)
GROUP BY ALL
"""
)

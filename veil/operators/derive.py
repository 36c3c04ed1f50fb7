"""Access modes and related-type permissions derived from the live grant metadata.

A user holds the satisfied names of the live permissions of every live grant
that reaches them, directly or through a live group membership, on any entity.
Only a dozen-odd names matter here (the field and view names of the six
types), so permissions are cut to those names first; group grants are then
reduced to distinct (group, name) before meeting the memberships, which keeps
the join small even when one group holds most of the users.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veil.functions.types import ADVANCED_VIEW, BASIC_VIEW, OBJECT_TYPES, plural_lower
from veil.operators.access_sql import with_access
from veil.operators.contexts import contexts_of
from veil.operators.grants import GROUP, USER, live_grant_rows, live_memberships, permission_expand_of
from veil.operators.policy import OK, validate_tags
from veil.plans.skew import salted_join
from veil.sources.tables import Source

# Names whose holding decides a mode or a related-type permission.
FIELD_NAMES = [plural_lower(t) + s for t in OBJECT_TYPES for s in (BASIC_VIEW, ADVANCED_VIEW)]
VIEW_NAMES = [plural_lower(t) + ".view" for t in OBJECT_TYPES]


def held_names(s: Source, names: list[str] | DataFrame) -> DataFrame:
    """Distinct (principal, name) for the given names held by each principal with a claim.

    ``names`` is a list, or a table with the names in its column ``satisfied_name``.
    """
    perms = permission_expand_of(s.table("grant_perms"))
    if isinstance(names, DataFrame):
        perms = perms.join(names, "satisfied_name", "left_semi")
    else:
        perms = perms.filter(F.col("satisfied_name").isin(names))
    live = live_grant_rows(s.table("subject_grants"), s.table("role_grants"))
    live = live.select("grant_id", "subject_type", "subject_id").distinct()  # a subject holds a grant on many entities
    granted = live.join(perms, "grant_id").select("subject_type", "subject_id", F.col("satisfied_name").alias("name")).distinct()
    direct = granted.filter(F.col("subject_type") == USER).select(F.col("subject_id").alias("principal"), "name")
    groups = granted.filter(F.col("subject_type") == GROUP).select(F.col("subject_id").alias("group_id"), "name")
    via_group = salted_join(groups, live_memberships(s.table("group_members")), ["group_id"], ["name"]).select(
        F.col("member_id").alias("principal"), "name"
    )
    principals = s.table("user_claims").select("principal").distinct()
    return direct.unionByName(via_group).distinct().join(principals, "principal", "left_semi")


def _principal_roots(s: Source) -> DataFrame:
    """Every principal with a claim, once per root type (six rows each)."""
    roots = F.array(*[F.lit(t) for t in OBJECT_TYPES])
    return s.table("user_claims").select("principal").distinct().select("principal", F.explode(roots).alias("root"))


def derive_mode(spark: SparkSession, source: str) -> DataFrame:
    """Per principal and root type: RBAC_ABAC when a field permission of that type is held, else ABAC."""
    s = Source(spark, source)
    held = held_names(s, FIELD_NAMES)
    # the prefix of a field name is its type's plural lower-case form
    prefix = F.element_at(F.split(F.col("name"), r"\."), 1)
    roots_held = held.select("principal", prefix.alias("prefix")).distinct().withColumn("has", F.lit(True))
    grid = _principal_roots(s).withColumn("prefix", F.concat(F.lower(F.col("root")), F.lit("s")))
    return grid.join(roots_held, ["principal", "prefix"], "left").select(
        "principal",
        "root",
        F.when(F.col("has"), F.lit("RBAC_ABAC")).otherwise(F.lit("ABAC")).alias("mode"),
    )


def derive_permissions(spark: SparkSession, source: str) -> DataFrame:
    """Per principal and root type: sorted distinct other types whose '.view' permission is held."""
    s = Source(spark, source)
    view_type = F.element_at(F.split(F.col("name"), r"\."), 1)
    by_prefix = F.create_map(*[x for t in OBJECT_TYPES for x in (F.lit(plural_lower(t)), F.lit(t))])
    viewed = (
        held_names(s, VIEW_NAMES)
        .select("principal", F.element_at(by_prefix, view_type).alias("t"))
        .groupBy("principal")
        .agg(F.collect_set("t").alias("viewed"))
    )
    empty = F.array().cast("array<string>")
    return _principal_roots(s).join(viewed, "principal", "left").select(
        "principal",
        "root",
        F.array_sort(F.array_except(F.coalesce(F.col("viewed"), empty), F.array(F.col("root")))).alias("permissions"),
    )


def columns_to_mask(spark: SparkSession, source: str, table: str = "engagements", tag: str = "sensitivity") -> DataFrame:
    """Per principal with a context and column of ``table`` that carries a valid ``tag``: the field permission its value
    asks for, and whether the column must be masked because the principal doesn't hold it on any record."""
    s = Source(spark, source)
    tagged = validate_tags(s.table("column_tags"), s.table("tag_keys")).filter(
        (F.col("table_name") == table) & (F.col("tag_key") == tag) & (F.col("status") == OK)
    )
    # One row, as long as the table has tagged columns.
    columns = tagged.agg(F.collect_set(F.struct("column_name", "tag_value")).alias("tagged")).first()["tagged"]
    if not columns:
        columns = F.array().cast("array<struct<column_name:string,tag_value:string>>")
    else:
        columns = F.array(*[F.struct(F.lit(c).cast("string").alias("column_name"), F.lit(v).cast("string").alias("tag_value"))
                            for c, v in columns])
    asked = (
        contexts_of(s.table("user_claims"))
        .select("principal", "root", "mode", F.explode(columns).alias("tagged"))
        .select("principal", "root", "mode", "tagged.*")
        .withColumn("permission", F.concat(F.lower("root"), F.lit("s.fields."), "tag_value", F.lit(".view")))
    )
    names = asked.select(F.col("permission").alias("satisfied_name")).distinct()
    held = held_names(s, names).select("principal", F.col("name").alias("permission"), F.lit(True).alias("held"))
    open_to_all = F.col("root").isNull() | F.coalesce(F.col("mode") == "DISABLE", F.lit(False))
    return asked.join(held, ["principal", "permission"], "left").select(
        "principal", "column_name", "tag_value", "permission", (~open_to_all & F.col("held").isNull()).alias("masked")
    )


_HELD_SQL = """
WITH live AS (
  SELECT s.grant_id, s.subject_type, s.subject_id FROM subject_grants s
  WHERE s.is_deleted = false
    AND s.grant_id IN (SELECT grant_id FROM role_grants WHERE is_active = true AND is_deleted = false)),
perm AS (
  SELECT grant_id, perm_name AS name FROM grant_perms WHERE is_deleted = false
  UNION SELECT grant_id, replace(perm_name, '.advanced.', '.basic.') FROM grant_perms WHERE is_deleted = false),
mem AS (SELECT DISTINCT group_id, member_id FROM group_members WHERE is_deleted = false),
held AS (
  SELECT l.subject_id AS principal, p.name FROM live l JOIN perm p USING (grant_id) WHERE l.subject_type = 'USER_ID'
  UNION
  SELECT m.member_id, p.name FROM live l JOIN perm p USING (grant_id) JOIN mem m ON m.group_id = l.subject_id
  WHERE l.subject_type = 'USER_GROUP'),
roots AS (SELECT unnest(['Engagement', 'Contract', 'Assessment', 'Asset', 'Risk', 'Incident']) AS root),
grid AS (SELECT DISTINCT u.principal, r.root FROM user_claims u, roots r)
"""

DERIVE_MODE_SQL = _HELD_SQL + """
SELECT g.principal, g.root,
  CASE WHEN EXISTS (SELECT 1 FROM held h WHERE h.principal = g.principal
                    AND h.name IN (lower(g.root) || 's.fields.basic.view', lower(g.root) || 's.fields.advanced.view'))
       THEN 'RBAC_ABAC' ELSE 'ABAC' END AS mode
FROM grid g
"""

DERIVE_PERMISSIONS_SQL = _HELD_SQL + """
SELECT g.principal, g.root,
  coalesce((SELECT list_sort(list(DISTINCT r.root)) FROM held h JOIN roots r ON h.name = lower(r.root) || 's.view'
            WHERE h.principal = g.principal AND r.root <> g.root), []) AS permissions
FROM grid g
"""

COLUMNS_TO_MASK_SQL = with_access(
    """
SELECT c.principal, t.column_name, t.tag_value, lower(c.root) || 's.fields.' || t.tag_value || '.view' AS permission,
  c.root IS NOT NULL AND coalesce(c.mode, '') <> 'DISABLE' AND NOT EXISTS (
    SELECT 1 FROM held h WHERE h.principal = c.principal
      AND h.name = lower(c.root) || 's.fields.' || t.tag_value || '.view') AS masked
FROM contexts c, (
  SELECT DISTINCT column_name, tag_value FROM column_tags JOIN tag_keys USING (tag_key)
  WHERE table_name = 'engagements' AND tag_key = 'sensitivity'
    AND (allowed_values IS NULL OR list_contains(allowed_values, tag_value))) t
""",
    _HELD_SQL.strip().removeprefix("WITH ").replace("live AS", "live_held AS").replace("FROM live l", "FROM live_held l"),
)

"""The query shapes seen in the logged workload, run under the row filter.

Each job reads the records as one principal may see them (``Governed``) and
then applies one shape: a grouped count, a scalar subquery, IN over a
DISTINCT subquery, a CTE joined to the org table, a case-insensitive IN, a
schema-only LIMIT 0, a map lookup with an array test, a count wrapper, a
join of two governed facts on a common entity, and a union of one-row picks.
Hidden rows never reach any of these operators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veil.functions.types import OBJECT_TYPES
from veil.operators.access_sql import with_access
from veil.operators.grants import live_grant_rows, live_memberships
from veil.operators.visibility import Governed, flag_branches


def _visible(spark: SparkSession, source: str, principal: str | None) -> tuple[Governed, DataFrame]:
    g = Governed(spark, source, principal)
    return g, g.visible()


def q_group_count(spark: SparkSession, source: str, principal: str | None = None) -> DataFrame:
    """Visible records counted per status, most frequent first (ties by status)."""
    _, vis = _visible(spark, source, principal)
    return (
        vis.groupBy("status")
        .agg(F.count(F.lit(1)).alias("records"))
        .orderBy(F.col("records").desc(), F.col("status").asc_nulls_first())
    )


def q_scalar_subquery(spark: SparkSession, source: str, principal: str | None = None) -> DataFrame:
    """Visible records in the unit of the riskiest visible record (ties to the smallest id).

    The subquery yields one row (a top-1 pick), so the join's other side is
    a single row.
    """
    _, vis = _visible(spark, source, principal)
    top = (
        vis.filter(F.col("org_id").isNotNull())
        .orderBy(F.col("risk_score").desc_nulls_last(), F.col("entity_id").asc())
        .limit(1)
        .select(F.col("org_id").alias("top_org"))
    )
    return vis.join(F.broadcast(top), vis["org_id"] == top["top_org"]).select("entity_id", "org_id")


def q_distinct_in_subquery(spark: SparkSession, source: str, principal: str | None = None) -> DataFrame:
    """Visible records whose owner is IN (SELECT DISTINCT member of a live membership)."""
    g, vis = _visible(spark, source, principal)
    members = live_memberships(g.source.table("group_members")).select(F.col("member_id").alias("owner_id")).distinct()
    return vis.join(members, "owner_id", "left_semi").select("entity_id", "owner_id")


def q_cte_join(spark: SparkSession, source: str, principal: str | None = None) -> DataFrame:
    """A CTE of visible Assessment records joined to the names of their org units."""
    g, vis = _visible(spark, source, principal)
    assessed = vis.filter(F.col("object_type") == "Assessment").select("entity_id", "org_id")
    units = g.source.table("org_units").select("org_id", "org_name").distinct()
    return assessed.join(units, "org_id").select("entity_id", "org_id", "org_name")


# Statuses matched without regard to case by the case-insensitive IN shape.
UPPER_IN_VALUES = ("OPEN", "IN PROGRESS")


def q_upper_in(spark: SparkSession, source: str, principal: str | None = None) -> DataFrame:
    """Visible records with upper(status) IN the listed values."""
    _, vis = _visible(spark, source, principal)
    return vis.filter(F.upper(F.col("status")).isin(list(UPPER_IN_VALUES))).select("entity_id", "status")


def q_limit_zero(spark: SparkSession, source: str, principal: str | None = None) -> DataFrame:
    """The governed read's columns with no rows: a client asking for the schema only."""
    _, vis = _visible(spark, source, principal)
    return vis.select("entity_id", "object_type", "org_id", "name", "status").limit(0)


# Attribute key read by the map lookup shape.
MAP_KEY = "region"


def q_map_and_array(spark: SparkSession, source: str, principal: str | None = None) -> DataFrame:
    """Visible records whose owner is among their assigned users, with one attribute looked up."""
    _, vis = _visible(spark, source, principal)
    return vis.filter(F.array_contains(F.col("assigned_users"), F.col("owner_id"))).select(
        "entity_id", F.try_element_at(F.col("attributes"), F.lit(MAP_KEY)).alias(MAP_KEY)
    )


def q_count_wrapper(spark: SparkSession, source: str, principal: str | None = None) -> DataFrame:
    """count(*) over the governed read used as a derived table."""
    _, vis = _visible(spark, source, principal)
    return vis.agg(F.count(F.lit(1)).alias("rows"))


def q_two_fact_join(spark: SparkSession, source: str, principal: str | None = None) -> DataFrame:
    """The smallest entity present both among visible records and in the live grant feed, joined to its grant rows."""
    g, vis = _visible(spark, source, principal)
    live = live_grant_rows(g.source.table("subject_grants"), g.source.table("role_grants"))
    common = (
        vis.select("entity_id", "object_type")
        .join(live.select("entity_id", "object_type").distinct(), ["entity_id", "object_type"])
        .agg(F.min(F.struct("entity_id", "object_type")).alias("e"))
        .select("e.entity_id", "e.object_type")
        .filter(F.col("entity_id").isNotNull())
    )
    return common.join(live, ["entity_id", "object_type"]).select(
        "entity_id", "object_type", "subject_type", "subject_id"
    ).distinct()


def q_union_all_seed(spark: SparkSession, source: str, principal: str | None = None) -> DataFrame:
    """For each of the six types, the first visible entity by id: the union of one-row picks, as one aggregate."""
    _, vis = _visible(spark, source, principal)
    return (
        vis.filter(F.col("object_type").isin(list(OBJECT_TYPES)))
        .groupBy("object_type")
        .agg(F.min("entity_id").alias("entity_id"))
    )


def conditional_count(spark: SparkSession, source: str, principal: str | None = None) -> DataFrame:
    """All records and, in the same pass, those visible to the principal."""
    g = Governed(spark, source, principal)
    if g.ctx is None:
        flagged = g.records.withColumn("visible", F.lit(False))
    else:
        flagged = flag_branches(g.records, g.ctx, g.meta)
    return flagged.agg(F.count(F.lit(1)).alias("records"), F.count_if(F.col("visible")).alias("visible"))


# Reference SQL (DuckDB) for the shapes, over the access CTEs of the default principal.
Q_GROUP_COUNT_SQL = with_access(
    "SELECT status, count(*) AS records FROM visible GROUP BY status ORDER BY records DESC, status NULLS FIRST"
)
Q_SCALAR_SUBQUERY_SQL = with_access(
    "SELECT entity_id, org_id FROM visible WHERE org_id = (SELECT org_id FROM visible WHERE org_id IS NOT NULL "
    "ORDER BY risk_score DESC NULLS LAST, entity_id LIMIT 1)"
)
Q_DISTINCT_IN_SUBQUERY_SQL = with_access(
    "SELECT entity_id, owner_id FROM visible WHERE owner_id IN (SELECT DISTINCT member_id FROM members)"
)
Q_CTE_JOIN_SQL = with_access(
    "SELECT a.entity_id, a.org_id, u.org_name FROM assessed a JOIN (SELECT DISTINCT org_id, org_name FROM org_units) u "
    "USING (org_id)",
    "assessed AS (SELECT entity_id, org_id FROM visible WHERE object_type = 'Assessment')",
)
Q_UPPER_IN_SQL = with_access("SELECT entity_id, status FROM visible WHERE upper(status) IN ('OPEN', 'IN PROGRESS')")
Q_LIMIT_ZERO_SQL = with_access("SELECT entity_id, object_type, org_id, name, status FROM visible LIMIT 0")
Q_MAP_AND_ARRAY_SQL = with_access(
    "SELECT entity_id, attributes['region'] AS region FROM visible WHERE list_contains(assigned_users, owner_id)"
)
Q_COUNT_WRAPPER_SQL = with_access("SELECT count(*) AS rows FROM (SELECT * FROM visible)")
Q_TWO_FACT_JOIN_SQL = with_access(
    """
SELECT DISTINCT g.entity_id, g.object_type, g.subject_type, g.subject_id
FROM live_rows g JOIN (
  SELECT v.entity_id, v.object_type FROM visible v
  WHERE EXISTS (SELECT 1 FROM live_rows l WHERE l.entity_id = v.entity_id AND l.object_type = v.object_type)
  ORDER BY v.entity_id, v.object_type LIMIT 1) c
ON g.entity_id = c.entity_id AND g.object_type = c.object_type
"""
)
Q_UNION_ALL_SEED_SQL = with_access(
    " UNION ALL ".join(
        f"(SELECT object_type, entity_id FROM visible WHERE object_type = '{t}' ORDER BY entity_id LIMIT 1)"
        for t in OBJECT_TYPES
    )
)
CONDITIONAL_COUNT_SQL = with_access(
    "SELECT (SELECT count(*) FROM recs) AS records, (SELECT count(*) FROM visible) AS visible"
)

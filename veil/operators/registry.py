"""Registries and profiles of the access metadata: types, entities, subjects, skew and sketches.

All of these are aggregates with map-side partial combination (``groupBy``,
``max``, ``min``, sketches), so a key holding a large share of the rows is
reduced inside each task before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veil.functions.types import OBJECT_TYPES, object_type, permission_prefix
from veil.operators.grants import GROUP, USER, live_grant_rows
from veil.sources.tables import Source

# The rank error allowed for grant-count quantiles is 1 % of the entities of a type;
# an accuracy of 1000 bounds the relative rank error of percentile_approx at 1/1000.
QUANTILE_ACCURACY = 1000
# Relative standard deviation of the distinct-entity sketch.  At 0.01 a 5 % error
# is five standard deviations away; small cardinalities are counted almost exactly.
DISTINCT_RSD = 0.01


def mapped_records(engagements: DataFrame) -> DataFrame:
    """Records with their mapped ``object_type`` next to the raw ``entity_type``."""
    return engagements.withColumn("object_type", object_type(F.col("entity_type")))


def entity_type_mapping(spark: SparkSession, source: str) -> DataFrame:
    """Each distinct raw record type (NULL included), its object type and its number of records."""
    rec = Source(spark, source).table("engagements")
    return (
        rec.groupBy(F.col("entity_type").alias("raw_type"))
        .agg(F.count(F.lit(1)).alias("records"))
        .select("raw_type", object_type(F.col("raw_type")).alias("object_type"), "records")
    )


def type_to_permission(spark: SparkSession, source: str) -> DataFrame:
    """Each non-NULL mapped type of the records with the prefix of its permission names."""
    types = (
        mapped_records(Source(spark, source).table("engagements"))
        .select("object_type")
        .filter(F.col("object_type").isNotNull())
        .distinct()
    )
    return types.select("object_type", permission_prefix(F.col("object_type")).alias("prefix"))


def entity_registry(spark: SparkSession, source: str) -> DataFrame:
    """Every distinct (entity_id, object_type) of the records and the grant feed, with where it occurs."""
    s = Source(spark, source)
    records = mapped_records(s.table("engagements")).select(
        "entity_id", "object_type", F.lit(True).alias("in_records"), F.lit(False).alias("in_grants")
    )
    grants = s.table("subject_grants").select(
        "entity_id", "object_type", F.lit(False).alias("in_records"), F.lit(True).alias("in_grants")
    )
    return (
        records.unionByName(grants)
        .groupBy("entity_id", "object_type")
        .agg(F.max("in_records").alias("in_records"), F.max("in_grants").alias("in_grants"))
    )


def subject_registry(spark: SparkSession, source: str) -> DataFrame:
    """Every known user and group id, one row per (subject_id, kind)."""
    s = Source(spark, source)
    members = s.table("group_members")
    feed = s.table("subject_grants")
    users = (
        s.table("user_claims").select(F.col("principal").alias("subject_id"))
        .unionByName(members.select(F.col("member_id").alias("subject_id")))
        .unionByName(feed.filter(F.col("subject_type") == USER).select("subject_id"))
        .withColumn("kind", F.lit("user"))
    )
    groups = (
        members.select(F.col("group_id").alias("subject_id"))
        .unionByName(feed.filter(F.col("subject_type") == GROUP).select("subject_id"))
        .withColumn("kind", F.lit("group"))
    )
    return users.unionByName(groups).distinct()


def unknown_members_audit(spark: SparkSession, source: str) -> DataFrame:
    """Member and user-grant subject ids that no claim knows, with their number of raw rows."""
    s = Source(spark, source)
    known = s.table("user_claims").select(F.col("principal").alias("subject_id")).distinct()
    named = s.table("group_members").select(F.lit("membership").alias("source"), F.col("member_id").alias("subject_id"))
    granted = (
        s.table("subject_grants")
        .filter(F.col("subject_type") == USER)
        .select(F.lit("grant").alias("source"), "subject_id")
    )
    counted = named.unionByName(granted).groupBy("source", "subject_id").agg(F.count(F.lit(1)).alias("rows"))
    return counted.join(known, "subject_id", "left_anti").select("source", "subject_id", "rows")


def seed_principals(spark: SparkSession, source: str) -> DataFrame:
    """The smallest entity id (byte order) of each of the six object types among the records."""
    rec = mapped_records(Source(spark, source).table("engagements"))
    return (
        rec.filter(F.col("object_type").isin(list(OBJECT_TYPES)))
        .groupBy("object_type")
        .agg(F.min("entity_id").alias("entity_id"))
    )


def zip_index_of(df: DataFrame, name: str = "idx") -> DataFrame:
    """Add ``name`` = 0..n-1, each once, without sorting or moving rows.

    Every row gets (scan partition, position in partition); one small aggregate
    counts rows per scan partition and a running sum over those counts gives each
    partition's offset.  The offset table has one row per scan partition, a size
    fixed by the input splits rather than by the row count, so broadcasting it
    is bounded.  The same files give the same splits and row order, so a rerun
    (or a retried task) assigns the same indexes.
    """
    from pyspark.sql import Window

    pos = df.select("*", F.spark_partition_id().alias("__p"), F.monotonically_increasing_id().alias("__m"))
    # monotonically_increasing_id puts the partition index in the upper 31 bits and the position in the lower 33
    pos = pos.withColumn("__i", F.col("__m") - F.shiftleft(F.col("__p").cast("bigint"), 33))
    counts = pos.groupBy("__p").agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select(
        "__p", (F.sum("__n").over(Window.orderBy("__p")) - F.col("__n")).alias("__o")
    )
    return (
        pos.join(F.broadcast(offsets), "__p")
        .withColumn(name, F.col("__o") + F.col("__i"))
        .drop("__p", "__m", "__i", "__o")
    )


def zip_index(spark: SparkSession, source: str) -> DataFrame:
    """Every record's entity id with a contiguous index 0..n-1."""
    rec = Source(spark, source).table("engagements").select("entity_id")
    return zip_index_of(rec).select("entity_id", "idx")


def hot_subjects(spark: SparkSession, source: str, k: int = 20) -> DataFrame:
    """The ``k`` subjects holding the most live grant rows, with their share of all live rows."""
    s = Source(spark, source)
    live = live_grant_rows(s.table("subject_grants"), s.table("role_grants"))
    total = live.agg(F.count(F.lit(1))).scalar()
    per = live.groupBy("subject_id").agg(F.count(F.lit(1)).alias("rows"))
    top = per.orderBy(F.col("rows").desc(), F.col("subject_id").asc()).limit(k)
    from pyspark.sql import Window

    # the window runs over at most k rows
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.col("rows").desc(), F.col("subject_id").asc())))
    return ranked.select(
        F.col("rank").cast("int").alias("rank"), "subject_id", "rows", (F.col("rows") / total).alias("share")
    )


def approx_grant_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Per object type, approximate p50 / p90 / p99 of the number of grant rows per entity."""
    feed = Source(spark, source).table("subject_grants")
    per_entity = feed.groupBy("object_type", "entity_id").agg(F.count(F.lit(1)).alias("x"))
    q = F.percentile_approx("x", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return per_entity.groupBy("object_type").agg(q.alias("q")).select(
        "object_type",
        F.col("q")[0].cast("bigint").alias("p50"),
        F.col("q")[1].cast("bigint").alias("p90"),
        F.col("q")[2].cast("bigint").alias("p99"),
    )


def approx_entities_per_subject(spark: SparkSession, source: str) -> DataFrame:
    """Per subject, a sketch estimate of the distinct entities it holds grant rows on."""
    feed = Source(spark, source).table("subject_grants")
    return feed.groupBy("subject_id").agg(
        F.approx_count_distinct("entity_id", DISTINCT_RSD).cast("bigint").alias("entities")
    )


# Reference SQL for the registry jobs.
_OBJECT_TYPE_SQL = """CASE lower(trim({c}))
  WHEN 'engagement' THEN 'Engagement' WHEN 'contract' THEN 'Contract' WHEN 'assessment' THEN 'Assessment'
  WHEN 'asset' THEN 'Asset' WHEN 'risk' THEN 'Risk' WHEN 'incident' THEN 'Incident'
  WHEN 'assessment_v2' THEN 'Assessment' ELSE {c} END"""

ENTITY_TYPE_MAPPING_SQL = f"""
SELECT entity_type AS raw_type, {_OBJECT_TYPE_SQL.format(c="entity_type")} AS object_type, count(*) AS records
FROM engagements GROUP BY entity_type
"""
TYPE_TO_PERMISSION_SQL = f"""
SELECT DISTINCT t AS object_type, lower(t) || 's' AS prefix
FROM (SELECT {_OBJECT_TYPE_SQL.format(c="entity_type")} AS t FROM engagements) WHERE t IS NOT NULL
"""
ENTITY_REGISTRY_SQL = f"""
SELECT entity_id, object_type, bool_or(r) AS in_records, bool_or(NOT r) AS in_grants FROM (
  SELECT entity_id, {_OBJECT_TYPE_SQL.format(c="entity_type")} AS object_type, true AS r FROM engagements
  UNION ALL SELECT entity_id, object_type, false FROM subject_grants)
GROUP BY entity_id, object_type
"""
SUBJECT_REGISTRY_SQL = """
SELECT principal AS subject_id, 'user' AS kind FROM user_claims
UNION SELECT member_id, 'user' FROM group_members
UNION SELECT subject_id, 'user' FROM subject_grants WHERE subject_type = 'USER_ID'
UNION SELECT group_id, 'group' FROM group_members
UNION SELECT subject_id, 'group' FROM subject_grants WHERE subject_type = 'USER_GROUP'
"""
UNKNOWN_MEMBERS_AUDIT_SQL = """
SELECT source, subject_id, count(*) AS rows FROM (
  SELECT 'membership' AS source, member_id AS subject_id FROM group_members
  UNION ALL SELECT 'grant', subject_id FROM subject_grants WHERE subject_type = 'USER_ID')
WHERE subject_id NOT IN (SELECT principal FROM user_claims)
GROUP BY source, subject_id
"""
SEED_PRINCIPALS_SQL = f"""
SELECT object_type, min(entity_id) AS entity_id FROM (
  SELECT entity_id, {_OBJECT_TYPE_SQL.format(c="entity_type")} AS object_type FROM engagements)
WHERE object_type IN ('Engagement', 'Contract', 'Assessment', 'Asset', 'Risk', 'Incident')
GROUP BY object_type
"""
HOT_SUBJECTS_SQL = """
WITH live AS (
  SELECT s.subject_id FROM subject_grants s
  WHERE s.is_deleted = false
    AND s.grant_id IN (SELECT grant_id FROM role_grants WHERE is_active = true AND is_deleted = false)),
per AS (SELECT subject_id, count(*) AS rows FROM live GROUP BY subject_id)
SELECT CAST(row_number() OVER (ORDER BY rows DESC, subject_id) AS INT) AS rank, subject_id, rows,
       rows / (SELECT count(*) FROM live) AS share
FROM per ORDER BY rows DESC, subject_id LIMIT 20
"""

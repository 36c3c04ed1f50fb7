"""Data-quality gates over the access metadata and the records, and the column profile.

Checks are written as aggregates over pre-aggregated keys: the entity-grant
feed is first reduced to one row per key with its row count (a map-side
combined aggregate, so a key holding a third of the feed costs one row per
task), and only those reduced rows meet the lookup tables.  Shares weigh each
key by its count, which is the same as counting every raw row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

from veil.operators.grants import GROUP, USER
from veil.sources.tables import Source

GATE = 0.99
# Tables whose row counts the profile check can compare.
COUNTED_TABLES = ("engagements", "subject_grants", "role_grants", "group_members", "org_units")


def _share(matched: Column, rows: Column) -> Column:
    """matched / rows, 1.0 for an empty input."""
    return F.when(rows == 0, F.lit(1.0)).otherwise(matched / rows)


def tagged_counts(counts: DataFrame, keys: DataFrame, on: list[str], kind: str) -> DataFrame:
    """(kind, n, matched) for each key of ``counts``; ``matched`` when the key occurs in ``keys``."""
    found = keys.select(*on).distinct().withColumn("matched", F.lit(True))
    return counts.join(found, on, "left").select(
        F.lit(kind).alias("kind"), "n", F.coalesce(F.col("matched"), F.lit(False)).alias("matched")
    )


def enforce(df: DataFrame, condition: str, message: str) -> DataFrame:
    """``df`` unchanged, except that computing it fails when ``condition`` (a boolean column) is false on a row.

    The check is evaluated by the executors as part of the job that uses the
    result, so a gate stops a pipeline without collecting anything.
    """
    # assert_true is NULL when the condition holds and raises otherwise; as a filter
    # it keeps every row and, unlike an unused column, is never pruned away
    return df.filter(F.assert_true(F.col(condition), F.lit(message)).isNull())


def referential_integrity(spark: SparkSession, source: str, enforce_gate: bool = False) -> DataFrame:
    """One row: raw rows and the shares whose entity, grant and subject exist, gated at 0.99.

    With ``enforce_gate`` the job fails instead of reporting ``passed = false``.
    """
    s = Source(spark, source)
    feed = s.table("subject_grants")
    by_entity = feed.groupBy("entity_id").agg(F.count(F.lit(1)).alias("n"))
    by_grant = feed.groupBy("grant_id").agg(F.count(F.lit(1)).alias("n"))
    by_subject = feed.groupBy("subject_type", "subject_id").agg(F.count(F.lit(1)).alias("n"))
    users = s.table("user_claims").select(F.lit(USER).alias("subject_type"), F.col("principal").alias("subject_id"))
    groups = s.table("group_members").select(F.lit(GROUP).alias("subject_type"), F.col("group_id").alias("subject_id"))
    tagged = (
        tagged_counts(by_entity, s.table("engagements"), ["entity_id"], "entity")
        .unionByName(tagged_counts(by_grant, s.table("role_grants"), ["grant_id"], "grant"))
        .unionByName(tagged_counts(by_subject, users.unionByName(groups), ["subject_type", "subject_id"], "subject"))
    )

    def total(kind: str, matched_only: bool) -> Column:
        cond = (F.col("kind") == kind) & (F.col("matched") if matched_only else F.lit(True))
        return F.coalesce(F.sum(F.when(cond, F.col("n"))), F.lit(0))

    rows = total("entity", False)
    out = tagged.agg(
        rows.alias("rows"),
        _share(total("entity", True), rows).alias("entity_share"),
        _share(total("grant", True), rows).alias("grant_share"),
        _share(total("subject", True), rows).alias("subject_share"),
    )
    out = out.withColumn(
        "passed", (F.col("entity_share") > GATE) & (F.col("grant_share") > GATE) & (F.col("subject_share") > GATE)
    )
    if enforce_gate:
        return enforce(out, "passed", f"referential integrity below {GATE}")
    return out


def type_consistency(spark: SparkSession, source: str) -> DataFrame:
    """Mismatched (grant type, entity type) pairs with their rows and the overall consistent share."""
    s = Source(spark, source)
    feed = s.table("subject_grants").groupBy("grant_id", F.col("object_type").alias("entity_type")).agg(
        F.count(F.lit(1)).alias("n")
    )
    grants = s.table("role_grants").select("grant_id", F.col("object_type").alias("grant_type"))
    pairs = (
        feed.join(grants, "grant_id")
        .groupBy("grant_type", "entity_type")
        .agg(F.sum("n").alias("rows"))
        .withColumn("same", F.coalesce(F.col("grant_type") == F.col("entity_type"), F.lit(False)))
    )
    # one scalar for all rows: the share over every joined row
    t = pairs.agg(F.sum("rows").alias("joined"), F.sum(F.when(F.col("same"), F.col("rows"))).alias("ok")).first()
    share = (t.ok or 0) / t.joined if t.joined else None
    return pairs.filter(~F.col("same")).select(
        "grant_type",
        "entity_type",
        F.col("rows").cast("bigint").alias("rows"),
        F.lit(share).cast("double").alias("consistent_share"),
    )


def _strip_nul(c: Column) -> Column:
    return F.regexp_replace(c, "\u0000", "")


def profile_of(profile: DataFrame) -> DataFrame:
    """The column profile as typed rows: NUL characters removed, ndv as a number, null rate."""
    ndv_text = F.trim(_strip_nul(F.col("ndv")))
    return profile.select(
        _strip_nul(F.col("table_name")).alias("table_name"),
        _strip_nul(F.col("column_name")).alias("column_name"),
        _strip_nul(F.col("data_type")).alias("data_type"),
        F.col("row_count"),
        F.when(F.coalesce(ndv_text, F.lit("")) == "", F.lit(0).cast("bigint"))
        .otherwise(F.expr("try_cast(trim(regexp_replace(ndv, '\\u0000', '')) AS BIGINT)"))
        .alias("ndv"),
        F.when(F.col("row_count") != 0, F.col("null_count") / F.col("row_count")).alias("null_rate"),
        _strip_nul(F.col("min_val")).alias("min_val"),
        _strip_nul(F.col("max_val")).alias("max_val"),
        _strip_nul(F.col("error")).alias("error"),
    )


def profile_load(spark: SparkSession, source: str) -> DataFrame:
    return profile_of(Source(spark, source).table("column_profile"))


def _scalar_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if not isinstance(f.dataType, (ArrayType, MapType, StructType))]


def profile_drift(spark: SparkSession, source: str, table: str = "engagements") -> DataFrame:
    """Per profiled scalar column of ``table``: profiled vs actual distinct count and null rate.

    All columns are measured in one pass over the table; Spark evaluates the
    several exact distinct counts with one expand-and-aggregate, deduplicating
    inside each task before the shuffle.
    """
    s = Source(spark, source)
    records = s.table(table)
    cols = _scalar_columns(records)
    measured = records.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_distinct(F.col(c)).alias(f"d_{c}") for c in cols],
        *[F.sum(F.when(F.col(c).isNull(), 1).otherwise(0)).alias(f"n_{c}") for c in cols],
    )
    long = measured.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.col(f"d_{c}").alias("actual_ndv"),
                        F.when(F.col("__rows") > 0, F.col(f"n_{c}") / F.col("__rows")).alias("actual_null_rate"),
                    )
                    for c in cols
                ]
            )
        ).alias("m")
    ).select("m.*")
    prof = (
        profile_of(s.table("column_profile"))
        .filter(F.col("table_name") == table)
        .select("column_name", F.col("ndv").alias("profiled_ndv"), F.col("null_rate").alias("profiled_null_rate"))
        .distinct()
    )
    return prof.join(long, "column_name").select(
        "column_name", "profiled_ndv", "actual_ndv", "profiled_null_rate", "actual_null_rate"
    )


def row_count_check(spark: SparkSession, source: str, factor: float = 1.0, tolerance: float = 0.05) -> DataFrame:
    """Each profiled table's expected row count at ``factor`` against its actual count."""
    s = Source(spark, source)
    targets = (
        s.table("column_profile")
        .groupBy("table_name")
        .agg(F.round(F.max("row_count") * F.lit(float(factor))).cast("bigint").alias("target"))
    )
    actual = None
    for name in COUNTED_TABLES:
        one = s.table(name).agg(F.count(F.lit(1)).alias("actual")).select(F.lit(name).alias("table_name"), "actual")
        actual = one if actual is None else actual.unionByName(one)
    t, a = F.col("target"), F.col("actual")
    status = (
        F.when(a.isNull(), F.lit("missing"))
        .when(((t == 0) & (a == 0)) | (F.abs(a - t) <= F.lit(float(tolerance)) * t), F.lit("ok"))
        .otherwise(F.lit("fail"))
    )
    return targets.join(actual, "table_name", "left").select("table_name", "target", "actual", status.alias("status"))


def column_distinct_values(spark: SparkSession, source: str, column: str = "status") -> DataFrame:
    """Distinct non-NULL, non-empty values of ``column``, ascending in byte order."""
    rec = Source(spark, source).table("engagements")
    v = F.col(column).cast("string")
    return rec.select(v.alias("value")).filter(v.isNotNull() & (v != "")).distinct().orderBy("value")


# Reference SQL (DuckDB) for the quality jobs.
REFERENTIAL_INTEGRITY_SQL = """
WITH f AS (
  SELECT entity_id IN (SELECT entity_id FROM engagements) AS e,
         grant_id IN (SELECT grant_id FROM role_grants) AS g,
         CASE subject_type WHEN 'USER_ID' THEN subject_id IN (SELECT principal FROM user_claims)
                           WHEN 'USER_GROUP' THEN subject_id IN (SELECT group_id FROM group_members)
                           ELSE false END AS u
  FROM subject_grants),
s AS (
  SELECT count(*) AS rows,
         CASE WHEN count(*) = 0 THEN 1.0 ELSE count(*) FILTER (WHERE e) / count(*) END AS entity_share,
         CASE WHEN count(*) = 0 THEN 1.0 ELSE count(*) FILTER (WHERE g) / count(*) END AS grant_share,
         CASE WHEN count(*) = 0 THEN 1.0 ELSE count(*) FILTER (WHERE u) / count(*) END AS subject_share
  FROM f)
SELECT *, entity_share > 0.99 AND grant_share > 0.99 AND subject_share > 0.99 AS passed FROM s
"""

TYPE_CONSISTENCY_SQL = """
WITH j AS (
  SELECT r.object_type AS grant_type, s.object_type AS entity_type,
         coalesce(r.object_type = s.object_type, false) AS same
  FROM subject_grants s JOIN role_grants r USING (grant_id))
SELECT grant_type, entity_type, count(*) AS rows,
       (SELECT count(*) FILTER (WHERE same) / count(*) FROM j) AS consistent_share
FROM j WHERE NOT same GROUP BY grant_type, entity_type
"""

PROFILE_LOAD_SQL = """
SELECT replace(table_name, chr(0), '') AS table_name, replace(column_name, chr(0), '') AS column_name,
       replace(data_type, chr(0), '') AS data_type, row_count,
       CASE WHEN coalesce(trim(replace(ndv, chr(0), '')), '') = '' THEN 0
            ELSE try_cast(trim(replace(ndv, chr(0), '')) AS BIGINT) END AS ndv,
       CASE WHEN row_count <> 0 THEN null_count / row_count END AS null_rate,
       replace(min_val, chr(0), '') AS min_val, replace(max_val, chr(0), '') AS max_val,
       replace(error, chr(0), '') AS error
FROM column_profile
"""

ROW_COUNT_CHECK_SQL = """
WITH t AS (SELECT table_name, CAST(round(max(row_count) * 1.0) AS BIGINT) AS target FROM column_profile GROUP BY 1),
a AS (
  SELECT 'engagements' AS table_name, count(*) AS actual FROM engagements
  UNION ALL SELECT 'subject_grants', count(*) FROM subject_grants
  UNION ALL SELECT 'role_grants', count(*) FROM role_grants
  UNION ALL SELECT 'group_members', count(*) FROM group_members
  UNION ALL SELECT 'org_units', count(*) FROM org_units)
SELECT t.table_name, t.target, a.actual,
       CASE WHEN a.actual IS NULL THEN 'missing'
            WHEN (t.target = 0 AND a.actual = 0) OR abs(a.actual - t.target) <= 0.05 * t.target THEN 'ok'
            ELSE 'fail' END AS status
FROM t LEFT JOIN a USING (table_name)
"""

COLUMN_DISTINCT_VALUES_SQL = """
SELECT DISTINCT status AS value FROM engagements WHERE status IS NOT NULL AND status <> '' ORDER BY value
"""

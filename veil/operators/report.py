"""Report queries over governed records: nested columns, masked cells, filters, sort and paging."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veil.functions.arrays import count_matching, map_value, sorted_distinct_non_null
from veil.functions.timewin import last_n_days_bounds
from veil.operators.access_sql import with_access
from veil.operators.mask import MASK_CTES, masked_projection_of
from veil.operators.visibility import Governed
from veil.sources.store import new_run_dir, write_and_reread
from veil.sources.tables import Source

# Attribute-map keys turned into columns by the pivot report.
PIVOT_KEYS = ("region", "business_unit", "tier", "cost_center", "source")

# Defaults of the parameterised reports.
DEFAULT_STATUSES = ("Open", "In Progress", "Under Review")
DEFAULT_PAGE_SIZE = 25
DEFAULT_OFFSET = 5
DEFAULT_RESPONSE_KEYS = ("high", "critical")
DEFAULT_AS_OF = dt.datetime(2026, 6, 15, 12, 0, 0)
DEFAULT_DAYS = 30


def assignees_of(engagements: DataFrame) -> DataFrame:
    return engagements.select(
        "entity_id", sorted_distinct_non_null(F.col("assigned_users")).alias("assignees")
    ).withColumn("n_assignees", F.size("assignees").cast("int"))


def governed_report(
    spark: SparkSession,
    source: str,
    principal: str | None = None,
    statuses: tuple = DEFAULT_STATUSES,
    page_size: int = DEFAULT_PAGE_SIZE,
    offset: int = DEFAULT_OFFSET,
) -> DataFrame:
    """Visible records, masked cells, coalesced assignees, status filter, sort by risk, one page.

    The filter reads the masked value (a masked cell counts as NULL), so masking
    never leaks through it.  The filtered records are stored once; the page, a
    top-k (offset + limit over a sort), and ``total``, their count before
    paging, both read them from there.
    """
    g = Governed(spark, source, principal)
    proj = masked_projection_of(g, g.source.table("grant_perms"))
    filtered = proj.filter(F.col("status").isin(list(statuses)) & F.col("risk_value").isNotNull()).select(
        "entity_id", "shown_name", "risk_value", "assigned_users"
    )
    filtered = write_and_reread(filtered, f"{new_run_dir(spark, 'governed_report')}/filtered")
    total = filtered.count()
    page = (
        filtered.select("entity_id", "shown_name", "risk_value", sorted_distinct_non_null(F.col("assigned_users")).alias("assignees"))
        .orderBy(F.col("risk_value").desc(), F.col("entity_id").asc())
        .offset(offset)
        .limit(page_size)
    )
    return page.withColumn("total", F.lit(total).cast("bigint"))


def coalesce_assignees(spark: SparkSession, source: str) -> DataFrame:
    """Each record's assigned users as one sorted distinct array without NULLs."""
    return assignees_of(Source(spark, source).table("engagements"))


def pivot_attribute(spark: SparkSession, source: str, keys: tuple = PIVOT_KEYS) -> DataFrame:
    """Chosen keys of each record's attribute map as columns."""
    e = Source(spark, source).table("engagements")
    return e.select("entity_id", *[map_value(F.col("attributes"), k).alias(k) for k in keys])


def response_filter(spark: SparkSession, source: str, keys: tuple = DEFAULT_RESPONSE_KEYS) -> DataFrame:
    """Records with at least one response whose key is in ``keys`` and whose value is not NULL."""
    e = Source(spark, source).table("engagements")
    wanted = list(keys)
    matches = count_matching(F.col("responses"), lambda x: x["value_key"].isin(wanted) & x["value"].isNotNull())
    return e.select("entity_id", matches.cast("int").alias("matches")).filter(F.col("matches") > 0)


def last_n_days_filter(
    spark: SparkSession, source: str, as_of: dt.datetime = DEFAULT_AS_OF, n: int = DEFAULT_DAYS, zone: str = "UTC"
) -> DataFrame:
    """Records created in the last ``n`` local days of ``zone`` up to ``as_of`` (half-open window)."""
    lo, hi = last_n_days_bounds(as_of, n, zone)
    e = Source(spark, source).table("engagements")
    ts = F.col("created_at")
    return e.filter((ts >= F.lit(lo).cast("timestamp_ntz")) & (ts < F.lit(hi).cast("timestamp_ntz"))).select(
        "entity_id", "created_at"
    )


def grant_activity_by_grain(spark: SparkSession, source: str, grain: str = "day") -> DataFrame:
    """Grant changes per object type per day or hour of event time."""
    if grain not in ("day", "hour"):
        raise ValueError("grain must be 'day' or 'hour'")
    sg = Source(spark, source).table("subject_grants")
    # Built from its parts: truncating would pass through the session's time zone and move times that it skips.
    t = F.col("event_time")
    hour = F.hour(t) if grain == "hour" else F.lit(0)
    bucket = F.make_timestamp_ntz(F.year(t), F.month(t), F.day(t), hour, F.lit(0), F.lit(0))
    return sg.groupBy("object_type", bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("changes"),
        F.count_if(F.col("is_deleted") == F.lit(True)).alias("deletes"),
        F.count_distinct("subject_id").alias("subjects"),
    )


# ---- reference SQL ---------------------------------------------------------------------------

GOVERNED_REPORT_SQL = with_access(
    """
SELECT entity_id, shown_name, risk_value,
  coalesce(list_sort(list_distinct(list_filter(assigned_users, lambda x: x IS NOT NULL))), []) AS assignees,
  (SELECT count(*) FROM shown WHERE status IN ('Open', 'In Progress', 'Under Review') AND risk_value IS NOT NULL) AS total
FROM shown WHERE status IN ('Open', 'In Progress', 'Under Review') AND risk_value IS NOT NULL
ORDER BY risk_value DESC, entity_id ASC LIMIT 25 OFFSET 5
""",
    MASK_CTES,
)
COALESCE_ASSIGNEES_SQL = """
SELECT entity_id, a AS assignees, CAST(len(a) AS INTEGER) AS n_assignees FROM (
  SELECT entity_id, coalesce(list_sort(list_distinct(list_filter(assigned_users, lambda x: x IS NOT NULL))), []) AS a
  FROM engagements)
"""
PIVOT_ATTRIBUTE_SQL = """
SELECT entity_id, attributes['region'] AS region, attributes['business_unit'] AS business_unit,
  attributes['tier'] AS tier, attributes['cost_center'] AS cost_center, attributes['source'] AS source
FROM engagements
"""
RESPONSE_FILTER_SQL = """
SELECT entity_id, m AS matches FROM (
  SELECT entity_id, CAST(len(list_filter(responses, lambda x: x.value_key IN ('high', 'critical') AND x.value IS NOT NULL)) AS INTEGER) AS m
  FROM engagements) WHERE m > 0
"""
LAST_N_DAYS_FILTER_SQL = """
SELECT entity_id, created_at FROM engagements
WHERE created_at >= date_trunc('day', TIMESTAMP '2026-06-15 12:00:00') - INTERVAL 30 DAY
  AND created_at < date_trunc('day', TIMESTAMP '2026-06-15 12:00:00') + INTERVAL 1 DAY
"""
GRANT_ACTIVITY_BY_GRAIN_SQL = """
SELECT object_type, date_trunc('day', event_time) AS bucket, count(*) AS changes,
  count(*) FILTER (WHERE is_deleted) AS deletes, count(DISTINCT subject_id) AS subjects
FROM subject_grants GROUP BY ALL
"""

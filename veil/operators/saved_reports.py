"""Reports that their authors compose: chosen columns, filters, sorting, and to-many values beside each record.

Masked cells are NULL before any filter, sort, sum or distinct reads them, so a report can't reveal them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from veil.functions.arrays import sorted_distinct_non_null
from veil.functions.filters import AllOf, AnyOf, Condition, Filter, predicate
from veil.operators.access_sql import with_access
from veil.operators.contexts import contexts_of
from veil.operators.mask import MASK_CTES, masked_projection_of
from veil.operators.visibility import Governed
from veil.sources.tables import Source

EXAMPLE_FILTERS: dict[int, Filter] = {
    1: Condition("status", "NE", ("Closed", "CLOSED")),
    2: AllOf((Condition("risk_score", "BW", ("10", "20")), Condition("name", "RE", ("^Data",)))),
    3: AnyOf(
        (
            Condition("due_date", "EMPTY"),
            AllOf((Condition("quantity", "GE", ("100",)), Condition("created_at", "LT", ("2025-01-01T00:00:00Z",)))),
        )
    ),
    4: AllOf(
        (
            Condition("status", "EQ", ("Open", "open")),
            Condition("quantity", "LE", ("5",)),
            Condition("risk_score", "GT", ("30",)),
        )
    ),
    5: Condition("assigned_users", "EMPTY"),
    6: Condition("responses", "NE", keys=("high", "critical")),
    7: Condition("responses", "RE", ("^M",)),
}


@dataclass(frozen=True)
class Sort:
    column: str
    descending: bool = False
    nulls_last: bool = False


@dataclass(frozen=True)
class Report:
    """What the author of a report chose. A chosen column that the records lack shows NULL."""

    columns: tuple[str, ...]
    where: Filter | None = None
    sort: tuple[Sort, ...] = ()
    distinct: bool = False


RISKY_STATUSES = Report(
    columns=("object_type", "status", "reviewer"),
    where=Condition("risk_score", "GE", ("10",)),
    sort=(Sort("status", descending=True, nulls_last=True), Sort("object_type")),
    distinct=True,
)


def run_report(records: DataFrame, report: Report) -> DataFrame:
    """The report over ``records``. A filter or sort on an unknown column raises ValueError, as does sorting a distinct
    report by a column that it doesn't show."""
    sortable = report.columns if report.distinct else records.columns
    for sort in report.sort:
        if sort.column not in sortable or sort.column not in records.columns:
            raise ValueError(f"the report can't be sorted by {sort.column!r}")
    if report.where is not None:
        records = records.filter(predicate(report.where, records.schema))
    shown = [
        F.col(f"`{c}`") if c in records.columns else F.lit(None).cast("string").alias(c) for c in report.columns
    ]
    order = []
    for sort in report.sort:
        column = F.col(f"`{sort.column}`")
        if sort.descending:
            order.append(column.desc_nulls_last() if sort.nulls_last else column.desc_nulls_first())
        else:
            order.append(column.asc_nulls_last() if sort.nulls_last else column.asc_nulls_first())
    if report.distinct:
        records = records.select(*shown).distinct()
        return records.orderBy(*order) if order else records
    return (records.orderBy(*order) if order else records).select(*shown)


def masked_records(spark: SparkSession, source: str, principal: str | None) -> DataFrame:
    """Visible records of a principal with the columns that masking adds. Without a name, the first principal in byte
    order that reads by organisation and grants."""
    if principal is None:
        contexts = contexts_of(Source(spark, source).table("user_claims"))
        principal = contexts.filter("mode = 'RBAC_ABAC'").agg(F.min("principal")).first()[0]
    governed = Governed(spark, source, principal)
    return masked_projection_of(governed, governed.source.table("grant_perms"))


# ---- jobs over a table folder -------------------------------------------------------------


def report_filters(spark: SparkSession, source: str, filters: dict[int, Filter] | None = None) -> DataFrame:
    """The records that each of several filters keeps, found in one scan: (filter_no, entity_id)."""
    records = Source(spark, source).table("engagements")
    kept = [F.when(predicate(f, records.schema), F.lit(n)) for n, f in (filters or EXAMPLE_FILTERS).items()]
    return records.select(F.explode(F.array_compact(F.array(*kept))).alias("filter_no"), "entity_id")


def saved_report(
    spark: SparkSession, source: str, principal: str | None = None, report: Report = RISKY_STATUSES
) -> DataFrame:
    """A saved report over the records that a principal may see, masked cells as NULL."""
    records = masked_records(spark, source, principal)
    columns = [*Source(spark, source).table("engagements").columns, "object_type"]
    unmasked = {"name": F.col("name_value").alias("name"), "risk_score": F.col("risk_value").alias("risk_score")}
    return run_report(records.select(*[unmasked.get(c, F.col(c)) for c in columns]), report)


def org_unit_report(
    spark: SparkSession, source: str, principal: str | None = None, least_records: int = 2
) -> DataFrame:
    """Visible records of each organisation unit as ordered cells, their shown names and their summed risk."""
    record = F.struct("created_at", "entity_id", "name_value", "name_masked", "shown_name")
    units = (
        masked_records(spark, source, principal)
        .groupBy("org_id")
        .agg(F.sort_array(F.collect_list(record)).alias("rows"), F.sum("risk_value").alias("risk_total"))
        .filter(F.size("rows") >= least_records)
    )

    def cell(record: Column) -> Column:
        return F.struct(record.entity_id.alias("id"), record.name_value.alias("value"), record.name_masked.alias("masked"))

    return units.select(
        "org_id",
        F.size("rows").cast("bigint").alias("records"),
        F.transform("rows", cell).alias("cells"),
        F.transform("rows", lambda r: r.shown_name).alias("names"),
        "risk_total",
    ).orderBy(F.col("risk_total").desc_nulls_last(), F.col("org_id").asc_nulls_first())


def response_report(spark: SparkSession, source: str, principal: str | None = None) -> DataFrame:
    """A row per visible record and response, the record's assignees collapsed beside it. A record without responses
    keeps one row, at position 0."""
    records = masked_records(spark, source, principal)
    assignees = sorted_distinct_non_null(F.col("assigned_users")).alias("assignees")
    return (
        records.select("entity_id", "shown_name", assignees, F.posexplode_outer("responses").alias("place", "answer"))
        .select(
            "entity_id",
            F.coalesce(F.col("place") + 1, F.lit(0)).alias("position"),
            F.col("answer.value").alias("response"),
            F.col("answer.value_key").alias("response_key"),
            "shown_name",
            "assignees",
        )
        .orderBy("entity_id", "position")
    )


def answered_responses(responses: Column) -> Column:
    """The responses that have a value, by key, then value; an empty list for none."""
    answered = F.filter(responses, lambda r: r.value.isNotNull())
    by_key = F.sort_array(F.transform(answered, lambda r: F.struct(r.value_key.alias("value_key"), r.value.alias("value"))))
    answers = F.transform(by_key, lambda r: F.struct(r.value.alias("value"), r.value_key.alias("value_key")))
    return F.coalesce(answers, F.array().cast("array<struct<value:string,value_key:string>>"))


def response_sheet(spark: SparkSession, source: str) -> DataFrame:
    """Each record's answered responses by key, then value, with their values and keys as separate lists."""
    return (
        Source(spark, source)
        .table("engagements")
        .select("entity_id", answered_responses(F.col("responses")).alias("answers"))
        .select(
            "entity_id",
            "answers",
            F.transform("answers", lambda r: r.value).alias("answer_values"),
            F.transform("answers", lambda r: r.value_key).alias("answer_keys"),
        )
    )


# ---- reference SQL ---------------------------------------------------------------------------

REPORT_FILTERS_SQL = """
SELECT 1 AS filter_no, entity_id FROM engagements WHERE status NOT IN ('Closed', 'CLOSED')
UNION ALL SELECT 2, entity_id FROM engagements WHERE risk_score BETWEEN 10 AND 20 AND name LIKE 'Data%'
UNION ALL SELECT 3, entity_id FROM engagements
  WHERE due_date IS NULL OR (quantity >= 100 AND created_at < TIMESTAMP '2025-01-01')
UNION ALL SELECT 4, entity_id FROM engagements WHERE status IN ('Open', 'open') AND quantity <= 5 AND risk_score > 30
UNION ALL SELECT 5, entity_id FROM engagements WHERE len(assigned_users) = 0
UNION ALL SELECT 6, entity_id FROM engagements
  WHERE len(list_filter(responses, lambda x: coalesce(x.value_key IN ('high', 'critical'), false))) = 0
UNION ALL SELECT 7, entity_id FROM engagements
  WHERE len(list_filter(responses, lambda x: coalesce(starts_with(x.value, 'M'), false))) > 0
"""

_FIRST_SCOPED = "SELECT min(principal) AS principal FROM contexts WHERE mode = 'RBAC_ABAC'"

SAVED_REPORT_SQL = with_access(
    """
SELECT DISTINCT object_type, status, CAST(NULL AS VARCHAR) AS reviewer FROM shown WHERE risk_value >= 10
ORDER BY status DESC NULLS LAST, object_type ASC NULLS FIRST
""",
    MASK_CTES,
    _FIRST_SCOPED,
)
ORG_UNIT_REPORT_SQL = with_access(
    """
SELECT org_id, count(*) AS records,
  list({'id': entity_id, 'value': name_value, 'masked': name_masked} ORDER BY created_at, entity_id) AS cells,
  list(shown_name ORDER BY created_at, entity_id) AS names, sum(risk_value) AS risk_total
FROM shown GROUP BY org_id HAVING count(*) >= 2
ORDER BY risk_total DESC NULLS LAST, org_id ASC NULLS FIRST
""",
    MASK_CTES,
    _FIRST_SCOPED,
)
RESPONSE_REPORT_SQL = with_access(
    """
SELECT entity_id, CAST(p AS INTEGER) AS position, responses[p].value AS response, responses[p].value_key AS response_key,
  shown_name, coalesce(list_sort(list_distinct(list_filter(assigned_users, lambda x: x IS NOT NULL))), []) AS assignees
FROM (SELECT *, unnest(CASE WHEN len(responses) > 0 THEN range(1, len(responses) + 1) ELSE [0] END) AS p FROM shown)
ORDER BY entity_id, position
""",
    MASK_CTES,
    _FIRST_SCOPED,
)
RESPONSE_SHEET_SQL = """
WITH answers AS (
  SELECT entity_id, coalesce((
    SELECT list(r ORDER BY r.value_key NULLS FIRST, r.value) FROM (SELECT unnest(responses) AS r) WHERE r.value IS NOT NULL
  ), []) AS answers FROM engagements)
SELECT entity_id, answers, list_transform(answers, lambda r: r.value) AS answer_values,
  list_transform(answers, lambda r: r.value_key) AS answer_keys
FROM answers
"""

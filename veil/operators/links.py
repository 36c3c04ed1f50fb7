"""Links between records: the entities they name, the risks they tie to records, and reports that follow them."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from veil.functions.arrays import sorted_distinct_non_null
from veil.functions.filters import AllOf, AnyOf, Condition, Filter, predicate
from veil.functions.types import object_type
from veil.operators.access_sql import with_access
from veil.operators.contexts import contexts_of, first_scoped_principal
from veil.operators.mask import MASK_CTES
from veil.operators.org import closure_of
from veil.operators.saved_reports import answered_responses, masked_records
from veil.operators.visibility import typed_records
from veil.sources.store import new_run_dir, write_and_reread
from veil.sources.tables import Source

RISK = "Risk"


def live_links(entity_links: DataFrame) -> DataFrame:
    """Links whose delete flag is exactly false."""
    return entity_links.filter(F.col("is_deleted") == F.lit(False))


def both_ways(entity_links: DataFrame) -> DataFrame:
    """Every distinct pair of records that a link names, as (entity_id, other_id), from either end."""
    ends = F.array(
        F.struct(F.col("entity_id1").alias("entity_id"), F.col("entity_id2").alias("other_id")),
        F.struct(F.col("entity_id2").alias("entity_id"), F.col("entity_id1").alias("other_id")),
    )
    return entity_links.select(F.explode(ends).alias("end")).select("end.*").filter("entity_id <> other_id").distinct()


def linked_risks(records: DataFrame, entity_links: DataFrame) -> DataFrame:
    """Distinct (entity_id, risk_id, risk_score): the risks that belong to each record through a live link."""
    risks = records.filter(F.col("object_type") == RISK).select(F.col("entity_id").alias("other_id"), "risk_score")
    return both_ways(live_links(entity_links)).join(risks, "other_id").withColumnRenamed("other_id", "risk_id")


# ---- reports over several to-many relations --------------------------------------------------


@dataclass(frozen=True)
class Relation:
    """Rows related to records, many to one. They carry the record's ``entity_id`` and what a report shows of them.

    ``where`` keeps a record only if one of its rows passes, and shows only rows that do. So conditions on one relation meet
    in the same row, and conditions on several relations must each be met.
    """

    name: str
    rows: DataFrame
    where: Filter | None = None


def report_over_relations(records: DataFrame, relations: list[Relation], expanded: str | None = None) -> DataFrame:
    """``records`` with the rows of each relation beside them, so that no two relations multiply each other's rows.

    The relation named ``expanded`` gives a row per related row; a record without one has none. Every other relation
    becomes one list per record, named for the relation: its distinct rows, ordered by their columns, empty if it has none
    and no condition.
    """
    if len({r.name for r in relations}) < len(relations) or expanded not in {None, *[r.name for r in relations]}:
        raise ValueError("relations need distinct names, and the expanded one must be among them")
    for relation in relations:
        rows = relation.rows if relation.where is None else relation.rows.filter(predicate(relation.where, relation.rows.schema))
        if relation.name == expanded:
            records = records.join(rows, "entity_id")
            continue
        row = F.struct(*[c for c in rows.columns if c != "entity_id"])
        lists = rows.groupBy("entity_id").agg(F.sort_array(F.collect_set(row)).alias(relation.name))
        records = records.join(lists, "entity_id", "left" if relation.where is None else "inner")
        empty = F.array().cast(lists.schema[relation.name].dataType)
        records = records.withColumn(relation.name, F.coalesce(relation.name, empty))
    return records


@dataclass(frozen=True)
class RelatedColumn:
    """A report column of linked records: those of one object type, case ignored, tied by one type of link ('' = any)."""

    link_type: str
    object_type: str

    def condition(self) -> Filter:
        fits = Condition("linked_type", "SAME", (self.object_type,))
        return AllOf((Condition("link_type", "EQ", (self.link_type,)), fits)) if self.link_type else fits


EXAMPLE_COLUMNS = (RelatedColumn("affects", "risk"), RelatedColumn("", "incident"))


def stored_masked_records(spark: SparkSession, source: str, principal: str | None) -> DataFrame:
    """The masked records of a principal, stored because a report with links reads them at both ends."""
    if principal is None:
        principal = first_scoped_principal(contexts_of(Source(spark, source).table("user_claims")), RISK)
    records = masked_records(spark, source, principal)
    return write_and_reread(records, f"{new_run_dir(spark, 'masked_records')}/records")


def linked_report(
    spark: SparkSession,
    source: str,
    principal: str | None = None,
    columns: tuple[RelatedColumn, ...] = EXAMPLE_COLUMNS,
    keys: tuple[str, ...] = ("low", "medium"),
) -> DataFrame:
    """A row per visible record and visible record that it links to, its assignees and answers collapsed beside it.

    A link shows if it fits one of ``columns``. The linking record must have a response whose key is none of ``keys``.
    """
    records = stored_masked_records(spark, source, principal)
    target = records.select(
        F.col("entity_id").alias("linked_id"), F.col("object_type").alias("linked_type"), F.col("shown_name").alias("linked_name")
    )
    ends = F.col("entity_id1").alias("entity_id"), F.col("entity_id2").alias("linked_id")
    links = live_links(Source(spark, source).table("entity_links")).select(*ends, "link_type").distinct().join(target, "linked_id")
    fitting = links.filter(predicate(AnyOf(tuple(c.condition() for c in columns)), links.schema))
    linked = fitting.groupBy("entity_id", "linked_id", "linked_type", "linked_name").agg(
        F.sort_array(F.collect_set("link_type")).alias("link_types")
    )
    answering = records.filter(predicate(Condition("responses", "OUT", keys=keys), records.schema)).select(
        "entity_id",
        "shown_name",
        sorted_distinct_non_null(F.col("assigned_users")).alias("assignees"),
        F.transform(answered_responses(F.col("responses")), lambda r: r.value).alias("answers"),
    )
    return report_over_relations(answering, [Relation("linked", linked)], expanded="linked").select(
        "entity_id", "linked_id", "linked_type", "link_types", "shown_name", "linked_name", "assignees", "answers"
    )


def merged_cells(parts: dict[str, tuple[Column, Column]]) -> Column:
    """One report column made of several source columns: a cell for each, with its source, what it shows and its mask."""
    cells = [
        F.struct(F.lit(source).alias("source"), shown.alias("shown"), masked.alias("masked"))
        for source, (shown, masked) in parts.items()
    ]
    return F.array(*cells)


def merged_column_report(spark: SparkSession, source: str, principal: str | None = None) -> DataFrame:
    """Visible records with a headline merged from three columns, and the visible records that they link to.

    Each cell is masked on its own. A linked record's id and type stay in a masked cell, so that it can be opened.
    """
    records = stored_masked_records(spark, source, principal)
    headline = {
        "name": (F.col("shown_name"), F.col("name_masked")),
        "status": (F.col("status"), F.lit(False)),
        "risk_score": (F.col("shown_risk"), F.col("risk_masked")),
    }
    target = records.select(
        F.col("entity_id").alias("target_id"),
        F.col("object_type").alias("target_type"),
        F.col("shown_name").alias("shown"),
        F.col("name_masked").alias("masked"),
    )
    ends = F.col("entity_id1").alias("entity_id"), F.col("entity_id2").alias("target_id")
    links = live_links(Source(spark, source).table("entity_links")).select(*ends).distinct().join(target, "target_id")
    return report_over_relations(
        records.select("entity_id", merged_cells(headline).alias("headline")), [Relation("related", links)]
    )


# ---- jobs over all links ---------------------------------------------------------------------


def linked_entities(spark: SparkSession, source: str) -> DataFrame:
    """Every entity that a link names, by mapped type, with its links and whether the records know it."""
    s = Source(spark, source)
    sides = [F.struct(F.col(f"entity_id{i}").alias("entity_id"), F.col(f"entity_type{i}").alias("entity_type")) for i in (1, 2)]
    named = s.table("entity_links").select("link_id", "is_deleted", F.explode(F.array(*sides)).alias("end"))
    # First a row per entity and link, so repeated rows and links of an entity with itself count once.
    once = named.groupBy(
        F.col("end.entity_id").alias("entity_id"), object_type(F.col("end.entity_type")).alias("object_type"), "link_id"
    ).agg(F.max(F.coalesce(F.col("is_deleted") == F.lit(False), F.lit(False))).alias("live"))
    entities = once.groupBy("entity_id", "object_type").agg(
        F.count(F.lit(1)).alias("links"), F.count_if("live").alias("live_links")
    )
    known = typed_records(s.table("engagements")).groupBy("entity_id").agg(
        F.collect_set(F.struct("object_type")).alias("known_types")
    )
    same_type = F.exists("known_types", lambda t: t.object_type.eqNullSafe(F.col("object_type")))
    standing = F.when(F.col("known_types").isNull(), "missing").when(same_type, "known").otherwise("other_type")
    return entities.join(known, "entity_id", "left").select(
        "entity_id", "object_type", "links", "live_links", standing.alias("standing")
    )


def linked_risk_summary(spark: SparkSession, source: str, run_id: str | None = None) -> DataFrame:
    """Write the table of risks per record that dashboards read: their number, summed and greatest score. Return it."""
    s = Source(spark, source)
    records = typed_records(s.table("engagements"))
    by_score = F.when(F.col("risk_score").isNotNull(), F.struct((-F.col("risk_score")).alias("s"), "risk_id"))
    risks = linked_risks(records, s.table("entity_links")).groupBy("entity_id").agg(
        F.count(F.lit(1)).alias("risks"),
        F.count("risk_score").alias("scored"),
        F.sum("risk_score").alias("total_score"),
        F.max("risk_score").alias("top_score"),
        F.min(by_score).alias("top"),
    )
    others = records.filter(~F.coalesce(F.col("object_type") == RISK, F.lit(False))).select("entity_id", "org_id")
    summary = others.join(risks, "entity_id", "left").select(
        "entity_id",
        "org_id",
        F.coalesce("risks", F.lit(0)).alias("risks"),
        F.coalesce("scored", F.lit(0)).alias("scored"),
        "total_score",
        "top_score",
        F.col("top.risk_id").alias("top_risk_id"),
    )
    return write_and_reread(summary, f"{new_run_dir(spark, 'linked_risk_summary', run_id)}/summary")


def org_risk_rollup(spark: SparkSession, source: str) -> DataFrame:
    """For each unit, its units, records and their distinct risks, all units below it included.

    Records are counted per unit before they are carried up the tree. Risks are carried up as distinct (unit, risk) pairs, so
    the rows grow with the tree's depth, not with the records of a unit.
    """
    s = Source(spark, source)
    closure = closure_of(s.table("org_units")).select("org_id", "ancestor_id")
    records = typed_records(s.table("engagements"))
    per_unit = records.groupBy("org_id").agg(F.count(F.lit(1)).alias("records"))
    covered = closure.join(per_unit, "org_id", "left").groupBy("ancestor_id").agg(
        F.count(F.lit(1)).alias("units"), F.coalesce(F.sum("records"), F.lit(0)).alias("records")
    )
    risks = linked_risks(records, s.table("entity_links")).join(records.select("entity_id", "org_id"), "entity_id")
    per_unit_risks = risks.select("org_id", "risk_id", "risk_score").distinct()
    above = per_unit_risks.join(closure, "org_id").select("ancestor_id", "risk_id", "risk_score").distinct()
    totals = above.groupBy("ancestor_id").agg(F.count(F.lit(1)).alias("risks"), F.sum("risk_score").alias("total_score"))
    return covered.join(totals, "ancestor_id", "left").select(
        F.col("ancestor_id").alias("org_id"), "units", "records", F.coalesce("risks", F.lit(0)).alias("risks"), "total_score"
    )


# ---- reference SQL ---------------------------------------------------------------------------

_MAPPED = """CASE lower(trim({0})) WHEN 'engagement' THEN 'Engagement' WHEN 'contract' THEN 'Contract'
  WHEN 'assessment' THEN 'Assessment' WHEN 'assessment_v2' THEN 'Assessment' WHEN 'asset' THEN 'Asset'
  WHEN 'risk' THEN 'Risk' WHEN 'incident' THEN 'Incident' ELSE {0} END"""

LINKED_ENTITIES_SQL = f"""
WITH ends AS (
  SELECT link_id, entity_id1 AS entity_id, {_MAPPED.format('entity_type1')} AS object_type, is_deleted FROM entity_links
  UNION ALL
  SELECT link_id, entity_id2, {_MAPPED.format('entity_type2')}, is_deleted FROM entity_links
)
SELECT entity_id, object_type, count(DISTINCT link_id) AS links,
  count(DISTINCT link_id) FILTER (WHERE is_deleted = false) AS live_links,
  CASE WHEN entity_id NOT IN (SELECT entity_id FROM engagements) THEN 'missing'
       WHEN EXISTS (SELECT 1 FROM engagements r WHERE r.entity_id = ends.entity_id
                    AND {_MAPPED.format('r.entity_type')} IS NOT DISTINCT FROM object_type) THEN 'known'
       ELSE 'other_type' END AS standing
FROM ends GROUP BY ALL
"""

_BELONGS = """
belongs AS (
  SELECT DISTINCT r.entity_id, r.org_id, r.object_type, k.entity_id AS risk_id, k.risk_score
  FROM recs r JOIN recs k ON k.object_type = 'Risk' AND k.entity_id <> r.entity_id
  JOIN (SELECT entity_id1 AS a, entity_id2 AS b FROM entity_links WHERE is_deleted = false
        UNION SELECT entity_id2, entity_id1 FROM entity_links WHERE is_deleted = false) l
    ON l.a = r.entity_id AND l.b = k.entity_id
)
"""
LINKED_RISK_SUMMARY_SQL = with_access(
    """
SELECT r.entity_id, r.org_id, count(b.risk_id) AS risks, count(b.risk_score) AS scored, sum(b.risk_score) AS total_score,
  max(b.risk_score) AS top_score, first(b.risk_id ORDER BY b.risk_score DESC, b.risk_id) FILTER (WHERE b.risk_score IS NOT NULL)
    AS top_risk_id
FROM recs r LEFT JOIN belongs b ON b.entity_id = r.entity_id
WHERE r.object_type IS DISTINCT FROM 'Risk' GROUP BY r.entity_id, r.org_id
""",
    _BELONGS,
)
ORG_RISK_ROLLUP_SQL = with_access(
    """
SELECT c.ancestor_id AS org_id, count(*) AS units,
  (SELECT count(*) FROM recs r JOIN closure x USING (org_id) WHERE x.ancestor_id = c.ancestor_id) AS records,
  (SELECT count(DISTINCT risk_id) FROM belongs b JOIN closure x USING (org_id) WHERE x.ancestor_id = c.ancestor_id) AS risks,
  (SELECT sum(risk_score) FROM (SELECT DISTINCT x.ancestor_id, risk_id, risk_score FROM belongs b JOIN closure x USING (org_id)) t
    WHERE t.ancestor_id = c.ancestor_id) AS total_score
FROM closure c GROUP BY c.ancestor_id
""",
    _BELONGS,
)

_SEES_RISKS = "SELECT min(principal) AS principal FROM contexts WHERE mode = 'RBAC_ABAC' AND list_contains(permissions, 'Risk')"

LINKED_REPORT_SQL = with_access(
    """
SELECT s.entity_id, t.entity_id AS linked_id, t.object_type AS linked_type,
  coalesce(list_sort(list(DISTINCT l.link_type) FILTER (WHERE l.link_type IS NOT NULL)), []) AS link_types,
  s.shown_name, t.shown_name AS linked_name,
  coalesce(list_sort(list_distinct(list_filter(s.assigned_users, lambda x: x IS NOT NULL))), []) AS assignees,
  coalesce((SELECT list(r.value ORDER BY r.value_key NULLS FIRST, r.value) FROM (SELECT unnest(s.responses) AS r)
            WHERE r.value IS NOT NULL), []) AS answers
FROM entity_links l JOIN shown s ON s.entity_id = l.entity_id1 JOIN shown t ON t.entity_id = l.entity_id2
WHERE l.is_deleted = false
  AND ((l.link_type = 'affects' AND lower(t.object_type) = 'risk') OR lower(t.object_type) = 'incident')
  AND len(list_filter(s.responses, lambda x: x.value_key IS NULL OR x.value_key NOT IN ('low', 'medium'))) > 0
GROUP BY ALL
""",
    MASK_CTES,
    _SEES_RISKS,
)
MERGED_COLUMN_REPORT_SQL = with_access(
    """
SELECT s.entity_id,
  [{'source': 'name', 'shown': shown_name, 'masked': name_masked}, {'source': 'status', 'shown': status, 'masked': false},
   {'source': 'risk_score', 'shown': shown_risk, 'masked': risk_masked}] AS headline,
  coalesce((
    SELECT list({'target_id': t.entity_id, 'target_type': t.object_type, 'shown': t.shown_name, 'masked': t.name_masked}
                ORDER BY t.entity_id)
    FROM shown t WHERE t.entity_id IN (SELECT entity_id2 FROM entity_links WHERE is_deleted = false AND entity_id1 = s.entity_id)
  ), []) AS related
FROM shown s
""",
    MASK_CTES,
    _SEES_RISKS,
)

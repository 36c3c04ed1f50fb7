"""Row visibility: the attribute-based row filter and its branches.

A record of mapped type t, org o and id e is visible to a context c when any
branch holds:

* disabled:      c.mode = 'DISABLE'
* related type:  c.root <> t and t is in c.permissions
* org scope:     c.root = t, c.mode = 'RBAC_ABAC' and o lies in the subtree of c.org
* grant:         c.root = t and a live grant on (e, t) reaches c.user directly or
                 through a live group membership

For one principal the context is fetched once and turned into literals, so
Catalyst folds the dead branches away; the org and grant branches become left
joins against distinct key sets (existence flags) applied only to records of
the root type.  For many principals at once (``visible_counts``) nothing is
expanded per (principal, record): counts are assembled from per-type and
per-(unit, type) aggregates plus the grant pairs of each user.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from veil.functions.types import object_type
from veil.operators.access_sql import with_access
from veil.operators.contexts import Context, context_for, contexts_of, default_principal
from veil.operators.generate import keyed_index
from veil.operators.grants import GROUP, USER, live_grant_rows, live_memberships
from veil.operators.org import closure_of, subtree_of
from veil.plans.joins import null_safe_in, with_existence_flag
from veil.plans.skew import block_join, salted_join
from veil.sources.store import new_run_dir, write_and_reread
from veil.sources.tables import Source

BRANCHES = ("type", "org", "grant")


@dataclass
class AccessData:
    """The metadata tables a row filter reads."""

    subject_grants: DataFrame
    role_grants: DataFrame
    group_members: DataFrame
    org_units: DataFrame
    _subtrees: dict = field(default_factory=dict, repr=False)

    def subtree(self, unit: str) -> DataFrame:
        """Units in the subtree of ``unit``; computed once per unit (its rounds are checkpointed)."""
        if unit not in self._subtrees:
            self._subtrees[unit] = subtree_of(self.org_units, unit)
        return self._subtrees[unit]

    @classmethod
    def from_source(cls, s: Source) -> "AccessData":
        return cls(s.table("subject_grants"), s.table("role_grants"), s.table("group_members"), s.table("org_units"))


def typed_records(engagements: DataFrame) -> DataFrame:
    """Records with their mapped ``object_type``."""
    return engagements.withColumn("object_type", object_type(F.col("entity_type")))


def user_groups(meta: AccessData, user: str) -> DataFrame:
    """Groups the user is a live member of."""
    return (
        meta.group_members.filter((F.col("member_id") == F.lit(user)) & (F.col("is_deleted") == F.lit(False)))
        .select("group_id")
        .distinct()
    )


def grant_rows_reaching(meta: AccessData, user: str, object_type_value: str | None = None) -> DataFrame:
    """Live grant rows reaching ``user`` directly or through a live group (optionally of one type)."""
    sg = meta.subject_grants
    if object_type_value is not None:
        sg = sg.filter(F.col("object_type") == F.lit(object_type_value))
    live = live_grant_rows(sg, meta.role_grants)
    direct = live.filter((F.col("subject_type") == USER) & (F.col("subject_id") == F.lit(user)))
    via_group = live.filter(F.col("subject_type") == GROUP).join(
        user_groups(meta, user).withColumnRenamed("group_id", "subject_id"), "subject_id", "left_semi"
    )
    return direct.unionByName(via_group)


def grant_entities(meta: AccessData, user: str, root: str) -> DataFrame:
    """Distinct entity ids of type ``root`` on which a live grant reaches ``user``."""
    return grant_rows_reaching(meta, user, root).select("entity_id").distinct()


def flag_branches(records: DataFrame, ctx: Context | None, meta: AccessData, branches=BRANCHES) -> DataFrame:
    """Records (with ``object_type``) plus boolean columns by_type, by_org, by_grant and visible."""
    t = F.col("object_type")
    no = F.lit(False)
    if ctx is None:
        return records.filter(no).select("*", no.alias("by_type"), no.alias("by_org"), no.alias("by_grant"), no.alias("visible"))

    if "type" in branches and ctx.root is not None and ctx.permissions is not None:
        by_type = null_safe_in(t, [p for p in ctx.permissions if p != ctx.root])
    else:
        by_type = no

    org_on = "org" in branches and ctx.mode == "RBAC_ABAC" and ctx.org is not None and ctx.root is not None
    grant_on = "grant" in branches and ctx.user is not None and ctx.root is not None
    disabled = F.lit(ctx.mode == "DISABLE")

    if not (org_on or grant_on):
        flagged = records.select("*", F.coalesce(by_type, no).alias("by_type"), no.alias("by_org"), no.alias("by_grant"))
    else:
        is_root = t == F.lit(ctx.root)
        others = records.filter(~F.coalesce(is_root, no)).select(
            "*", F.coalesce(by_type, no).alias("by_type"), no.alias("by_org"), no.alias("by_grant")
        )
        rooted = records.filter(is_root).withColumn("by_type", no)
        if org_on:
            units = meta.subtree(ctx.org)
            rooted = with_existence_flag(rooted, units, [("org_id", "org_id")], "by_org")
        else:
            rooted = rooted.withColumn("by_org", no)
        if grant_on:
            ents = grant_entities(meta, ctx.user, ctx.root)
            rooted = with_existence_flag(rooted, ents, [("entity_id", "entity_id")], "by_grant")
        else:
            rooted = rooted.withColumn("by_grant", no)
        flagged = others.unionByName(rooted)
    return flagged.withColumn("visible", disabled | F.col("by_type") | F.col("by_org") | F.col("by_grant"))


def visible_records(records: DataFrame, ctx: Context | None, meta: AccessData) -> DataFrame:
    """Records visible under the full row filter (original columns plus ``object_type``)."""
    cols = records.columns
    if ctx is not None and ctx.mode == "DISABLE":
        return records
    return flag_branches(records, ctx, meta).filter(F.col("visible")).select(*cols)


class Governed:
    """One principal's governed view of a table folder."""

    def __init__(self, spark: SparkSession, source: str, principal: str | None = None):
        self.source = Source(spark, source)
        self.meta = AccessData.from_source(self.source)
        self.contexts = contexts_of(self.source.table("user_claims"))
        self.principal = principal if principal is not None else default_principal(self.contexts)
        self.ctx = None if self.principal is None else context_for(self.contexts, self.principal)
        self.records = typed_records(self.source.table("engagements"))

    def visible(self) -> DataFrame:
        return visible_records(self.records, self.ctx, self.meta)

    def branch(self, name: str) -> DataFrame:
        return flag_branches(self.records, self.ctx, self.meta, (name,)).filter(F.col(f"by_{name}"))


# ---- many principals at once ----------------------------------------------------------------


def granted_counts(readers: DataFrame, recs: DataFrame, meta: AccessData, closure: DataFrame) -> DataFrame:
    """Per reader (user, root, org): records that grants reach (by_grant), and those of them in the org's subtree (overlap).

    Each record lists the groups it is granted to. A user's largest group is taken as a total. A record that only other grants
    reach is counted at the first group that it shares with the user, or at the user's own grant if they share none, so the
    records of a user are counted where they are joined and never brought together.
    """
    run = new_run_dir(recs.sparkSession, "granted_counts")
    users = readers.select("user").distinct()
    members = live_memberships(meta.group_members).withColumnRenamed("member_id", "user").join(users, "user", "left_semi")
    groups = members.select(F.lit(GROUP).alias("subject_type"), F.col("group_id").alias("subject_id")).distinct()
    subjects = groups.unionByName(users.select(F.lit(USER).alias("subject_type"), F.col("user").alias("subject_id")))
    subjects = keyed_index(subjects, name="subject").withColumn("subject", F.col("subject").cast("int"))
    subjects = write_and_reread(subjects, f"{run}/subjects")
    units = keyed_index(closure.select(F.col("org_id").alias("org")).distinct(), name="unit")
    units = write_and_reread(units.withColumn("unit", F.col("unit").cast("int")), f"{run}/units")
    above = closure.select("org_id", F.col("ancestor_id").alias("org")).join(units, "org").groupBy("org_id").agg(
        F.sort_array(F.collect_set("unit")).alias("above")
    )

    def of_type(kind: str) -> Column:
        return F.sort_array(F.collect_set(F.when(F.col("subject_type") == kind, F.col("subject"))))

    reached = (
        live_grant_rows(meta.subject_grants, meta.role_grants)
        .join(subjects, ["subject_type", "subject_id"])
        .groupBy("entity_id", F.col("object_type").alias("root"))
        .agg(of_type(GROUP).alias("groups"), of_type(USER).alias("users"))
        .join(recs.withColumnRenamed("object_type", "root"), ["entity_id", "root"])
        .select("root", "org_id", "groups", "users")
    )
    reached = write_and_reread(reached, f"{run}/reached")
    alike = reached.groupBy("root", "org_id", "groups").agg(F.count(F.lit(1)).alias("n"))
    by_group = alike.select("root", "org_id", "groups", "n", F.explode("groups").alias("subject"))
    by_user = reached.select("root", "org_id", "groups", F.lit(1).cast("long").alias("n"), F.explode("users").alias("subject"))

    unit_counts = by_group.groupBy("subject", "root", "org_id").agg(F.sum("n").alias("n"))
    unit_counts = write_and_reread(unit_counts, f"{run}/unit_counts")
    totals = unit_counts.groupBy("subject", "root").agg(F.sum("n").alias("n"))
    group_numbers = subjects.filter(F.col("subject_type") == GROUP).select(F.col("subject_id").alias("group_id"), "subject")
    own_numbers = subjects.filter(F.col("subject_type") == USER).select(F.col("subject_id").alias("user"), F.col("subject").alias("own"))
    numbered = members.join(group_numbers, "group_id").select("user", "subject")
    largest = (
        numbered.join(readers.select("user", "root").distinct(), "user")
        .join(totals, ["subject", "root"])
        .groupBy("user", "root")
        .agg(F.max(F.struct("n", "subject")).alias("largest"))
    )
    asked = (
        readers.join(own_numbers, "user")
        .join(numbered.groupBy("user").agg(F.sort_array(F.collect_set("subject")).alias("team")), "user", "left")
        .join(largest, ["user", "root"], "left")
        .join(units, "org", "left")
        .select("user", "root", "org", "unit", "own", F.coalesce("team", F.array().cast("array<int>")).alias("team"),
                F.coalesce("largest.subject", F.lit(-1)).alias("largest"), F.coalesce("largest.n", F.lit(0)).alias("n"))
    )
    asked = write_and_reread(asked, f"{run}/asked")

    # Only for the groups and units that readers ask for: each group with each unit would be far more.
    wanted = asked.select(F.col("largest").alias("subject"), "root", "org").distinct()
    subtrees = (
        unit_counts.join(wanted, ["subject", "root"], "left_semi")
        .join(closure.select("org_id", F.col("ancestor_id").alias("org")), "org_id")
        .join(wanted, ["subject", "root", "org"], "left_semi")
        .groupBy(F.col("subject").alias("largest"), "root", "org")
        .agg(F.sum("n").alias("overlap"))
    )
    reader = ["user", "root", "org"]
    in_largest = asked.join(subtrees, ["largest", "root", "org"], "left").select(*reader, F.col("n").alias("by_grant"), "overlap")
    others = asked.drop("n").withColumn("subject", F.explode(F.concat("team", F.array("own")))).filter("subject <> largest")
    listed = by_group.unionByName(by_user).join(above, "org_id", "left")
    first_shared = F.coalesce(F.array_min(F.array_intersect("groups", "team")), F.col("own"))
    further = (
        salted_join(listed, others, ["subject", "root"], ["org_id", "groups"])
        .filter(~F.array_contains("groups", F.col("largest")) & (F.col("subject") == first_shared))
        .groupBy(*reader)
        .agg(F.sum("n").alias("by_grant"), F.sum(F.when(F.array_contains("above", F.col("unit")), F.col("n"))).alias("overlap"))
    )
    return further.unionByName(in_largest).groupBy(*reader).agg(F.sum("by_grant").alias("by_grant"), F.sum("overlap").alias("overlap"))


def visible_counts(contexts: DataFrame, records: DataFrame, meta: AccessData) -> DataFrame:
    """Per context ``key``: visible, by_grant, by_org, by_type and total record counts.

    ``contexts`` has columns key, user, org, mode, root, permissions.  No
    (context, record) product is formed: the type branch sums per-type counts,
    the org branch sums per-(unit, type) counts over the closure, and
    ``granted_counts`` counts the grant branch and its overlap with the org branch.
    """
    recs = records.select("entity_id", "object_type", "org_id")
    total = recs.count()
    type_counts = recs.groupBy("object_type").agg(F.count(F.lit(1)).alias("n"))

    by_type = (
        contexts.select("key", "root", F.explode(F.array_distinct("permissions")).alias("t"))
        .filter(F.col("t").isNotNull() & (F.col("t") != F.col("root")))
        .join(type_counts, F.col("t") == F.col("object_type"))
        .groupBy("key")
        .agg(F.sum("n").alias("by_type"))
    )

    closure = closure_of(meta.org_units)
    unit_type_counts = recs.filter(F.col("org_id").isNotNull()).groupBy("org_id", "object_type").agg(
        F.count(F.lit(1)).alias("n")
    )
    subtree_counts = (
        unit_type_counts.join(closure.select("org_id", "ancestor_id"), "org_id")
        .groupBy("ancestor_id", "object_type")
        .agg(F.sum("n").alias("n"))
    )
    rbac = contexts.filter((F.col("mode") == "RBAC_ABAC") & F.col("org").isNotNull() & F.col("root").isNotNull())
    by_org = (
        rbac.join(subtree_counts, (F.col("org") == F.col("ancestor_id")) & (F.col("root") == F.col("object_type")))
        .groupBy("key")
        .agg(F.sum("n").alias("by_org"))
    )

    # The row filter reads the unit in mode RBAC_ABAC only, so contexts that differ in nothing else are counted once.
    unit = F.when(F.col("mode") == "RBAC_ABAC", F.col("org")).alias("org")
    scoped = contexts.filter(F.col("user").isNotNull() & F.col("root").isNotNull()).select("key", "user", "root", unit)
    by_grant = scoped.join(
        granted_counts(scoped.drop("key").distinct(), recs, meta, closure).select(
            F.struct("user", "root", "org").alias("reader"), "by_grant", "overlap"
        ),
        F.struct("user", "root", "org").eqNullSafe(F.col("reader")),
    ).select("key", "by_grant", "overlap")

    out = (
        contexts.select("key", "mode")
        .join(by_type, "key", "left")
        .join(by_org, "key", "left")
        .join(by_grant, "key", "left")
        .na.fill(0, ["by_type", "by_org", "by_grant", "overlap"])
    )
    visible = F.when(
        F.coalesce(F.col("mode") == "DISABLE", F.lit(False)), F.lit(total)
    ).otherwise(F.col("by_type") + F.col("by_org") + F.col("by_grant") - F.col("overlap"))
    return out.select(
        "key",
        visible.cast("bigint").alias("visible"),
        F.col("by_grant").cast("bigint").alias("by_grant"),
        F.col("by_org").cast("bigint").alias("by_org"),
        F.col("by_type").cast("bigint").alias("by_type"),
        F.lit(total).cast("bigint").alias("total"),
    )


# ---- jobs over a table folder -------------------------------------------------------------


def governed_read(spark: SparkSession, source: str, principal: str | None = None) -> DataFrame:
    """The records one principal may see under the row filter."""
    g = Governed(spark, source, principal)
    return g.visible().select("entity_id", "object_type", "org_id", "name", "status")


def filter_related_type(spark: SparkSession, source: str, principal: str | None = None) -> DataFrame:
    """Records visible through the related-type permission branch alone."""
    return Governed(spark, source, principal).branch("type").select("entity_id", "object_type")


def filter_org_scope(spark: SparkSession, source: str, principal: str | None = None) -> DataFrame:
    """Records visible through the organisation subtree branch alone."""
    return Governed(spark, source, principal).branch("org").select("entity_id", "object_type", "org_id")


def _grant_branch(spark, source, principal, subject_type):
    g = Governed(spark, source, principal)
    ctx = g.ctx
    if ctx is None or ctx.user is None or ctx.root is None:
        return g.records.filter(F.lit(False)).select("entity_id", "object_type")
    live = live_grant_rows(g.meta.subject_grants.filter(F.col("object_type") == F.lit(ctx.root)), g.meta.role_grants)
    if subject_type == USER:
        rows = live.filter((F.col("subject_type") == USER) & (F.col("subject_id") == F.lit(ctx.user)))
    else:
        rows = live.filter(F.col("subject_type") == GROUP).join(
            user_groups(g.meta, ctx.user).withColumnRenamed("group_id", "subject_id"), "subject_id", "left_semi"
        )
    return (
        g.records.filter(F.col("object_type") == F.lit(ctx.root))
        .join(rows.select("entity_id").distinct(), "entity_id", "left_semi")
        .select("entity_id", "object_type")
    )


def filter_user_grant(spark: SparkSession, source: str, principal: str | None = None) -> DataFrame:
    """Records visible through a live grant made directly to the user (mode is not read)."""
    return _grant_branch(spark, source, principal, USER)


def filter_group_grant(spark: SparkSession, source: str, principal: str | None = None) -> DataFrame:
    """Records visible through a live grant to a group the user is a live member of."""
    return _grant_branch(spark, source, principal, GROUP)


def visible_ids(spark: SparkSession, source: str, principal: str | None = None) -> DataFrame:
    """Visible record ids in ascending byte order."""
    return Governed(spark, source, principal).visible().select("entity_id").orderBy("entity_id")


def governed_aggregate(spark: SparkSession, source: str, principal: str | None = None) -> DataFrame:
    """Visible records counted by mapped type and status; hidden rows never reach the aggregate."""
    return (
        Governed(spark, source, principal)
        .visible()
        .groupBy("object_type", "status")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.max("risk_score").alias("max_risk"),
            F.min("created_at").alias("first_created"),
        )
    )


def report_totals(spark: SparkSession, source: str, principal: str | None = None) -> DataFrame:
    """Visible record count, those with a due date, and the latest due date."""
    return (
        Governed(spark, source, principal)
        .visible()
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count("due_date").alias("with_due"),
            F.max("due_date").alias("max_due"),
        )
    )


def governed_view_guard(spark: SparkSession, source: str, principal: str | None = None) -> DataFrame:
    """Aggregates over a temporary view of the governed read; they only see visible rows."""
    view = "governed_records"
    Governed(spark, source, principal).visible().createOrReplaceTempView(view)
    return spark.sql(
        f"SELECT count(*) AS records, min(quantity) AS min_quantity, max(quantity) AS max_quantity, "
        f"min(created_at) AS min_created FROM {view}"
    )


def governed_join(spark: SparkSession, source: str, principal: str | None = None) -> DataFrame:
    """Visible Engagement records joined to visible records of other types in the same unit."""
    vis = Governed(spark, source, principal).visible().filter(F.col("org_id").isNotNull())
    # Read three times below: for both sides and for the sizes of the units.
    vis = write_and_reread(vis.select("entity_id", "object_type", "org_id"), f"{new_run_dir(spark, 'governed_join')}/visible")
    left = vis.filter(F.col("object_type") == "Engagement").select(F.col("entity_id").alias("left_id"), "org_id")
    right = vis.filter(F.col("object_type") != "Engagement").select(
        F.col("entity_id").alias("right_id"), "org_id", F.col("object_type").alias("right_type")
    )
    return block_join(left, right, ["org_id"], ["left_id"], ["right_id"]).select("left_id", "right_id", "org_id", "right_type")


def access_review_report(spark: SparkSession, source: str, principal: str | None = None) -> DataFrame:
    """For each visible record, distinct users and groups holding a live grant on it."""
    g = Governed(spark, source, principal)
    vis = g.visible().select("entity_id", "object_type")
    holders = (
        live_grant_rows(g.meta.subject_grants, g.meta.role_grants)
        .filter(F.col("subject_type").isin(USER, GROUP))
        .join(vis, ["entity_id", "object_type"], "left_semi")
        .groupBy("entity_id", "object_type")
        .agg(
            F.count_distinct(F.when(F.col("subject_type") == USER, F.col("subject_id"))).alias("users"),
            F.count_distinct(F.when(F.col("subject_type") == GROUP, F.col("subject_id"))).alias("groups"),
        )
    )
    return (
        vis.join(holders, ["entity_id", "object_type"], "left")
        .select("entity_id", F.coalesce("users", F.lit(0)).cast("bigint").alias("users"),
                F.coalesce("groups", F.lit(0)).cast("bigint").alias("groups"))
    )


def filter_threshold(spark: SparkSession, source: str, principal: str | None = None) -> DataFrame:
    """Records whose quantity reaches the smallest numeric threshold granted to the user for their type."""
    g = Governed(spark, source, principal)
    ctx = g.ctx
    empty = g.records.filter(F.lit(False)).select("entity_id", "object_type", "quantity")
    if ctx is None or ctx.user is None:
        return empty
    ent = F.trim(F.col("entity_id"))
    thresholds = (
        grant_rows_reaching(g.meta, ctx.user)
        .filter(ent.rlike(r"^-?[0-9]+$"))
        .select("object_type", F.expr("try_cast(trim(entity_id) AS BIGINT)").alias("v"))
        .filter(F.col("v").isNotNull())
        .groupBy("object_type")
        .agg(F.min("v").alias("threshold"))
    )
    return (
        g.records.join(thresholds, "object_type")
        .filter(F.col("quantity") >= F.col("threshold"))
        .select("entity_id", "object_type", "quantity")
    )


def visible_counts_by_context(spark: SparkSession, source: str) -> DataFrame:
    """Visible record counts and branch counts for every principal with a context."""
    s = Source(spark, source)
    ctx = contexts_of(s.table("user_claims")).withColumnRenamed("principal", "key")
    counts = visible_counts(ctx, typed_records(s.table("engagements")), AccessData.from_source(s))
    return counts.withColumnRenamed("key", "principal")


def context_identity_check(spark: SparkSession, source: str) -> DataFrame:
    """Counts under each principal's context, with tenant changed, and (ABAC mode) org changed.

    The tenant is replaced by another number and the org by a value no unit
    carries; the row filter reads neither, so the counts must agree.
    """
    s = Source(spark, source)
    ctx = contexts_of(s.table("user_claims"))
    cols = ["tenant", "user", "org", "mode", "root", "permissions"]

    def keyed(frame, variant):
        return frame.select(F.struct(F.col("principal").alias("p"), F.lit(variant).alias("v")).alias("key"), *cols)

    base = keyed(ctx, "base")
    tenant = keyed(ctx.withColumn("tenant", F.coalesce(F.col("tenant") + 1, F.lit(1))), "tenant")
    org = keyed(ctx.filter(F.col("mode") == "ABAC").withColumn("org", F.lit("\u0000no-such-unit")), "org")
    counts = visible_counts(base.unionByName(tenant).unionByName(org), typed_records(s.table("engagements")),
                            AccessData.from_source(s))
    flat = counts.select(F.col("key.p").alias("principal"), F.col("key.v").alias("variant"), "visible")
    return flat.groupBy("principal").agg(
        F.max(F.when(F.col("variant") == "base", F.col("visible"))).alias("base"),
        F.max(F.when(F.col("variant") == "tenant", F.col("visible"))).alias("tenant_changed"),
        F.max(F.when(F.col("variant") == "org", F.col("visible"))).alias("org_changed"),
    )


# ---- reference SQL ---------------------------------------------------------------------------

GOVERNED_READ_SQL = with_access("SELECT entity_id, object_type, org_id, name, status FROM visible")
FILTER_RELATED_TYPE_SQL = with_access(
    "SELECT entity_id, object_type FROM recs WHERE entity_id IN (SELECT entity_id FROM b_type)"
)
FILTER_ORG_SCOPE_SQL = with_access(
    "SELECT entity_id, object_type, org_id FROM recs WHERE entity_id IN (SELECT entity_id FROM b_org)"
)
FILTER_USER_GRANT_SQL = with_access(
    "SELECT entity_id, object_type FROM recs WHERE entity_id IN (SELECT entity_id FROM b_user)"
)
FILTER_GROUP_GRANT_SQL = with_access(
    "SELECT entity_id, object_type FROM recs WHERE entity_id IN (SELECT entity_id FROM b_group)"
)
VISIBLE_IDS_SQL = with_access("SELECT entity_id FROM visible ORDER BY entity_id")
GOVERNED_AGGREGATE_SQL = with_access(
    "SELECT object_type, status, count(*) AS records, max(risk_score) AS max_risk, min(created_at) AS first_created "
    "FROM visible GROUP BY ALL"
)
REPORT_TOTALS_SQL = with_access(
    "SELECT count(*) AS records, count(due_date) AS with_due, max(due_date) AS max_due FROM visible"
)
GOVERNED_VIEW_GUARD_SQL = with_access(
    "SELECT count(*) AS records, min(quantity) AS min_quantity, max(quantity) AS max_quantity, "
    "min(created_at) AS min_created FROM visible"
)
GOVERNED_JOIN_SQL = with_access(
    "SELECT l.entity_id AS left_id, r.entity_id AS right_id, l.org_id, r.object_type AS right_type "
    "FROM visible l JOIN visible r ON l.org_id = r.org_id "
    "WHERE l.object_type = 'Engagement' AND r.object_type <> 'Engagement'"
)
ACCESS_REVIEW_REPORT_SQL = with_access(
    """
SELECT v.entity_id,
  (SELECT count(DISTINCT subject_id) FROM live_rows g WHERE g.entity_id = v.entity_id
     AND g.object_type = v.object_type AND g.subject_type = 'USER_ID') AS users,
  (SELECT count(DISTINCT subject_id) FROM live_rows g WHERE g.entity_id = v.entity_id
     AND g.object_type = v.object_type AND g.subject_type = 'USER_GROUP') AS groups
FROM visible v
"""
)
FILTER_THRESHOLD_SQL = with_access(
    """
SELECT r.entity_id, r.object_type, r.quantity FROM recs r
JOIN (SELECT object_type, min(TRY_CAST(trim(entity_id) AS BIGINT)) AS threshold FROM reach_rows
      WHERE regexp_full_match(trim(entity_id), '-?[0-9]+') GROUP BY object_type) t
  ON t.object_type = r.object_type
WHERE r.quantity >= t.threshold
"""
)

PAIR_COUNTS = """
ureach AS (
  SELECT subject_id AS u, object_type, entity_id FROM live_rows WHERE subject_type = 'USER_ID'
  UNION
  SELECT m.member_id, g.object_type, g.entity_id FROM live_rows g JOIN members m
    ON g.subject_type = 'USER_GROUP' AND m.group_id = g.subject_id
),
pairs AS (
  SELECT c.key, r.entity_id,
    coalesce(c.mode = 'DISABLE', false) AS dis,
    coalesce(c.root <> r.object_type AND list_contains(c.permissions, r.object_type), false) AS bt,
    coalesce(c.root = r.object_type AND c.mode = 'RBAC_ABAC' AND EXISTS (
      SELECT 1 FROM closure x WHERE x.org_id = r.org_id AND x.ancestor_id = c.org), false) AS bo,
    coalesce(c.root = r.object_type AND EXISTS (
      SELECT 1 FROM ureach x WHERE x.u = c."user" AND x.object_type = r.object_type AND x.entity_id = r.entity_id), false) AS bg
  FROM ctx_keys c, recs r
),
counts AS (
  SELECT key, count(*) FILTER (WHERE dis OR bt OR bo OR bg) AS visible, count(*) FILTER (WHERE bg) AS by_grant,
    count(*) FILTER (WHERE bo) AS by_org, count(*) FILTER (WHERE bt) AS by_type, count(*) AS total
  FROM pairs GROUP BY key
)
"""

VISIBLE_COUNTS_BY_CONTEXT_SQL = with_access(
    "SELECT key AS principal, visible, by_grant, by_org, by_type, total FROM counts",
    'ctx_keys AS (SELECT principal AS key, "user", org, mode, root, permissions FROM contexts),' + PAIR_COUNTS,
)
CONTEXT_IDENTITY_CHECK_SQL = with_access(
    """
SELECT c.principal, b.visible AS base, t.visible AS tenant_changed, o.visible AS org_changed
FROM contexts c
JOIN counts b ON b.key = 'b:' || c.principal
JOIN counts t ON t.key = 't:' || c.principal
LEFT JOIN counts o ON o.key = 'o:' || c.principal
""",
    """ctx_keys AS (
  SELECT 'b:' || principal AS key, "user", org, mode, root, permissions FROM contexts
  UNION ALL SELECT 't:' || principal, "user", org, mode, root, permissions FROM contexts
  UNION ALL SELECT 'o:' || principal, "user", 'no unit has this id', mode, root, permissions FROM contexts WHERE mode = 'ABAC'
),"""
    + PAIR_COUNTS,
)

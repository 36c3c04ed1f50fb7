"""Operating governed tables: onboarding a new table, swapping a row-filter definition,
and seeding and cleaning namespaced fixture rows.

Metadata changes are written as small tables of their own under the run
folder and read together with the stored tables (stored ∪ additions).  The
stored tables are never copied or rewritten, and an addition is replaced as
a whole, so seeding twice or cleaning twice leaves the same state.
"""

from __future__ import annotations

import datetime as dt
import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veil.operators.contexts import context_for, contexts_of, default_principal
from veil.operators.grants import USER, live_role_grants
from veil.operators.policy import PolicyRegistry, exempt_from_schema_policies
from veil.operators.policy_read import governed_table
from veil.operators.registry import mapped_records
from veil.operators.visibility import AccessData, Governed, typed_records, visible_records
from veil.sources.store import new_run_dir, write_and_reread
from veil.sources.tables import Source

FIXTURE_PREFIX = "fixture"
# Time stamped on seeded rows, fixed so that seeding twice writes identical rows.
FIXTURE_TIME = dt.datetime(2024, 1, 1)


# ---- onboarding -------------------------------------------------------------------------------


def onboard_table(
    spark: SparkSession,
    source: str,
    table: str = "engagements_onboarded",
    principal: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Govern the records under a new table name and read them as a principal.

    The new table is a view over the record files (no copy).  Three tags
    (entity id, object type, org) are added for it, plus a TABLE policy with
    the row-filter arguments bound through those tags, and a seed grant. The
    seed gives the principal a live grant on the first record of its root
    type. The principal is exempt from the schema-wide policies, which would
    make the read fail. The read then goes through the new policy like any
    governed read. The result is the principal's visible records, with
    ``seeded`` marking the seed entity.
    """
    s = Source(spark, source)
    run = new_run_dir(spark, "onboard_table", run_id)
    tags, policies = s.table("column_tags"), s.table("access_policies")

    contexts = contexts_of(s.table("user_claims"))
    who = principal if principal is not None else default_principal(contexts)
    ctx = context_for(contexts, who) if who is not None else None
    root = ctx.root if ctx is not None and ctx.root is not None else "Engagement"
    new_tags = spark.createDataFrame(
        [(table, "entity_id", "entity_id", None), (table, "entity_type", "object_type", root), (table, "org_id", "org_id", None)],
        "table_name string, column_name string, tag_key string, tag_value string",
    )
    tags_all = tags.unionByName(write_and_reread(new_tags, f"{run}/column_tags"))
    next_id = (policies.agg(F.max("policy_id")).first()[0] or 0) + 1
    arg = "struct<alias:string, tag_key:string, tag_value:string, literal:string>"
    new_policy = spark.createDataFrame(
        [(next_id, f"gov_{table}", "TABLE", table, "row_filter_typed", ["account users"], [], 3, "TAG_POLICY",
          [("id", "entity_id", None, None), ("type", "object_type", None, None), ("org", "org_id", None, None)])],
        f"policy_id bigint, policy_name string, scope_kind string, scope_name string, function_name string, "
        f"to_principals array<string>, except_principals array<string>, declared_params int, mechanism string, "
        f"args array<{arg}>",
    )
    policies_all = policies.unionByName(write_and_reread(new_policy, f"{run}/access_policies"), allowMissingColumns=True)

    records = mapped_records(s.table("engagements"))
    seed_entity = records.filter(F.col("object_type") == root).agg(F.min("entity_id")).first()[0]
    live = live_role_grants(s.table("role_grants")).join(
        s.table("role_grants").select("grant_id", "object_type"), "grant_id"
    )
    seed_grant = live.filter(F.col("object_type") == root).agg(F.min("grant_id")).first()[0]
    feed = s.table("subject_grants")
    seed = feed.filter(F.lit(False))
    if seed_entity is not None and seed_grant is not None and ctx is not None and ctx.user is not None:
        seed = spark.createDataFrame(
            [(seed_grant, None, seed_entity, None, ctx.user, USER, root, False, f"{FIXTURE_PREFIX}:onboard")],
            "grant_id bigint, policy_id bigint, entity_id string, entity_org_id string, subject_id string, "
            "subject_type string, object_type string, is_deleted boolean, tenant_hash string",
        ).select(
            *[F.col(c) if c in ("grant_id", "policy_id", "entity_id", "entity_org_id", "subject_id", "subject_type",
                                "object_type", "is_deleted", "tenant_hash")
              else F.lit(FIXTURE_TIME).cast("timestamp_ntz").alias(c) for c in feed.columns]
        )
    seed = write_and_reread(seed.select(*feed.columns), f"{run}/seed_grants")
    governed = Governed(spark, source, who)
    governed.meta = AccessData(
        feed.unionByName(seed), s.table("role_grants"), s.table("group_members"), s.table("org_units")
    )
    registry = PolicyRegistry(spark, source, who, exempt_from_schema_policies(policies_all, who), tags_all)
    visible = governed_table(
        spark, source, table, registry=registry, data=s.table("engagements"), governed=governed
    )
    return typed_records(visible).select(
        "entity_id", "object_type", "org_id", "name", (F.col("entity_id") == F.lit(seed_entity)).alias("seeded")
    )


# ---- row-filter version swap ------------------------------------------------------------------

FILTER_FUNCTION = "veil_row_filter"
# Two definitions of the filter over (mapped type, status); the swap goes v1 -> v2 -> v1.
FILTER_VERSIONS = {
    "v1": "object_type IN ('Risk', 'Contract')",
    "v2": "coalesce(lower(status), '') IN ('open', 'in progress')",
}


def define_row_filter(spark: SparkSession, predicate: str) -> None:
    """Create or replace the session's row-filter function with ``predicate`` over (object_type, status)."""
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {FILTER_FUNCTION}(object_type STRING, status STRING) "
        f"RETURNS BOOLEAN RETURN {predicate}"
    )


def filter_version_swap(spark: SparkSession, source: str, view: str = "veil_governed_records") -> DataFrame:
    """Swap the filter definition, read, swap back; each read follows the definition current at read time.

    Each step is read directly and through a view that calls the filter. The
    expected count is the same predicate applied as a plain DataFrame filter.
    """
    records = mapped_records(Source(spark, source).table("engagements"))
    base = f"{view}_base"
    records.createOrReplaceTempView(base)
    define_row_filter(spark, FILTER_VERSIONS["v1"])
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {view} AS SELECT * FROM {base} WHERE {FILTER_FUNCTION}(object_type, status)")
    rows = []
    for step, version in enumerate(["v1", "v2", "v1"], start=1):
        define_row_filter(spark, FILTER_VERSIONS[version])
        direct = spark.sql(f"SELECT count(*) FROM {base} WHERE {FILTER_FUNCTION}(object_type, status)").first()[0]
        via_view = spark.table(view).agg(F.count(F.lit(1))).first()[0]
        expected = records.filter(F.expr(FILTER_VERSIONS[version])).agg(F.count(F.lit(1))).first()[0]
        rows.append((step, version, FILTER_VERSIONS[version], direct, via_view, expected, direct == via_view == expected))
    return spark.createDataFrame(
        rows,
        "step int, version string, definition string, direct_rows bigint, view_rows bigint, expected_rows bigint, "
        "consistent boolean",
    )


# ---- namespaced fixtures ----------------------------------------------------------------------

FIXTURE_TABLES = ("role_grants", "subject_grants", "group_members")


def fixture_rows(s: Source, namespace: str) -> dict[str, DataFrame]:
    """A live role grant, a user grant on the first record and one membership, all tagged with ``namespace``.

    Every fixture row carries the tenant ``fixture:<namespace>`` and ids
    prefixed by the namespace, which is what cleanup selects on.
    """
    spark = s.spark
    tag = f"{FIXTURE_PREFIX}:{namespace}"
    rg, sg, gm = s.table("role_grants"), s.table("subject_grants"), s.table("group_members")
    grant_id = -(zlib.crc32(namespace.encode()) % 1_000_000_000) - 1
    first = mapped_records(s.table("engagements")).filter(F.col("object_type").isNotNull()).agg(
        F.min(F.struct("entity_id", "object_type")).alias("e")
    ).first().e
    entity, otype = (first.entity_id, first.object_type) if first else (f"{namespace}:entity", "Engagement")
    user, group = f"{namespace}:user", f"{namespace}:group"
    now = F.lit(FIXTURE_TIME).cast("timestamp_ntz")

    def shaped(df: DataFrame, like: DataFrame) -> DataFrame:
        return df.select(*[F.col(c) if c in df.columns else now.alias(c) for c in like.columns])

    role = spark.createDataFrame(
        [(grant_id, f"{namespace}:guid", f"{namespace}:grant", "Owner", otype, "fixture", True, False, tag)],
        "grant_id bigint, guid string, static_identifier string, name string, object_type string, "
        "source_type string, is_active boolean, is_deleted boolean, tenant_hash string",
    )
    grant = spark.createDataFrame(
        [(grant_id, None, entity, None, user, USER, otype, False, tag)],
        "grant_id bigint, policy_id bigint, entity_id string, entity_org_id string, subject_id string, "
        "subject_type string, object_type string, is_deleted boolean, tenant_hash string",
    )
    member = spark.createDataFrame([(group, user, False, tag)], "group_id string, member_id string, is_deleted boolean, tenant_hash string")
    return {"role_grants": shaped(role, rg), "subject_grants": shaped(grant, sg), "group_members": shaped(member, gm)}


def is_fixture(namespace: str):
    return F.col("tenant_hash") == F.lit(f"{FIXTURE_PREFIX}:{namespace}")


class FixtureStore:
    """Stored tables plus per-namespace fixture folders under one run folder."""

    def __init__(self, spark: SparkSession, source: str, run_id: str | None = None):
        self.s = Source(spark, source)
        self.run = new_run_dir(spark, "fixture_seed_cleanup", run_id)

    def _folder(self, table: str, namespace: str) -> str:
        return f"{self.run}/fixtures/{table}/ns={namespace}"

    def seed(self, namespace: str) -> None:
        """Write (or rewrite) the namespace's fixture rows; seeding again changes nothing."""
        for table, rows in fixture_rows(self.s, namespace).items():
            rows.write.mode("overwrite").parquet(self._folder(table, namespace))

    def clean(self, namespace: str) -> None:
        """Replace the namespace's fixture rows by none; other namespaces and stored rows stay."""
        for table in FIXTURE_TABLES:
            stored = self.s.table(table)
            stored.filter(F.lit(False)).write.mode("overwrite").parquet(self._folder(table, namespace))

    def table(self, table: str) -> DataFrame:
        """The stored table with every namespace's fixture rows."""
        stored = self.s.table(table)
        try:
            extra = self.s.spark.read.schema(stored.schema).parquet(f"{self.run}/fixtures/{table}")
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
                return stored
            raise
        return stored.unionByName(extra.select(*stored.columns))


def fixture_seed_cleanup(spark: SparkSession, source: str, namespace: str = "veil_fixture", run_id: str | None = None) -> DataFrame:
    """Seed, seed again, clean and clean again; per table and phase, the rows and fixture rows seen.

    ``restored`` is true when, after the second cleanup, the table holds exactly
    its stored rows again.
    """
    store = FixtureStore(spark, source, run_id)
    rows = []

    def measure(phase: str) -> None:
        for table in FIXTURE_TABLES:
            t = store.table(table)
            got = t.agg(F.count(F.lit(1)).alias("n"), F.count_if(is_fixture(namespace)).alias("f")).first()
            rows.append((table, phase, got.n, got.f))

    measure("before")
    store.seed(namespace)
    measure("seeded")
    store.seed(namespace)
    measure("seeded_again")
    store.clean(namespace)
    measure("cleaned")
    store.clean(namespace)
    measure("cleaned_again")
    # the read table is stored rows plus fixture folders, so it is restored exactly
    # when the cleaned count equals the count before and no fixture row is left
    before = {t: n for t, p, n, f in rows if p == "before"}
    restored = {t: n == before[t] and f == 0 for t, p, n, f in rows if p == "cleaned_again"}
    return spark.createDataFrame(
        [(t, p, n, f, restored[t]) for t, p, n, f in rows],
        "table_name string, phase string, rows bigint, fixture_rows bigint, restored boolean",
    )

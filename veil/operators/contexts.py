"""Access contexts: the current parsed claim of each principal."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veil.functions.claims import claim_problem, parse_claim
from veil.operators.access_sql import with_access
from veil.sources.store import new_run_dir, write_and_reread
from veil.sources.tables import Source

CONTEXT_COLUMNS = ["principal", "tenant", "user", "org", "mode", "root", "permissions", "updated_at"]


@dataclass(frozen=True)
class Context:
    """One principal's access context, as literals for building a plan."""

    principal: str
    tenant: int | None
    user: str | None
    org: str | None
    mode: str | None
    root: str | None
    permissions: tuple | None

    def replace(self, **changes) -> "Context":
        values = {**self.__dict__, **changes}
        return Context(**values)


def current_claims(user_claims: DataFrame) -> DataFrame:
    """Latest non-deleted claim row per principal; equal times: the greater claim text wins.

    A max over a (time, text) struct is a partial aggregate, so each principal's
    rows are combined map-side before the shuffle.
    """
    return (
        user_claims.filter(F.col("is_deleted") == F.lit(False))
        .groupBy("principal")
        .agg(F.max(F.struct("updated_at", "claim")).alias("m"))
        .select("principal", F.col("m.claim").alias("claim"), F.col("m.updated_at").alias("updated_at"))
    )


def contexts_of(user_claims: DataFrame) -> DataFrame:
    """One typed context row per principal with a current claim (fields NULL when unparseable)."""
    cur = current_claims(user_claims)
    return cur.select("principal", parse_claim(F.col("claim")).alias("c"), "updated_at").select(
        "principal", "c.*", "updated_at"
    )


def claim_quarantine(user_claims: DataFrame) -> DataFrame:
    """Non-deleted claim rows whose text does not parse as a JSON object, with the reason."""
    return (
        user_claims.filter(F.col("is_deleted") == F.lit(False))
        .withColumn("reason", claim_problem(F.col("claim")))
        .filter(F.col("reason").isNotNull())
        .select("principal", "claim", "updated_at", "reason")
    )


def claims_ingest(spark: SparkSession, source: str, run_id: str | None = None) -> DataFrame:
    """Write the contexts table and the quarantine of unparseable claims; return the stored contexts."""
    claims = Source(spark, source).table("user_claims")
    run = new_run_dir(spark, "claims_ingest", run_id)
    write_and_reread(claim_quarantine(claims), f"{run}/claim_quarantine")
    return write_and_reread(contexts_of(claims), f"{run}/contexts")


def context_for(contexts: DataFrame, principal: str) -> Context | None:
    """Fetch one principal's context to the driver (at most one row exists per principal)."""
    rows = contexts.filter(F.col("principal") == F.lit(principal)).limit(2).collect()
    if not rows:
        return None
    r = rows[0]
    perms = None if r["permissions"] is None else tuple(r["permissions"])
    return Context(r["principal"], r["tenant"], r["user"], r["org"], r["mode"], r["root"], perms)


def default_principal(contexts: DataFrame) -> str | None:
    """A deterministic principal for parameter-free runs.

    The smallest principal (byte order) whose context has mode RBAC_ABAC and
    root Engagement, so every branch of the row filter is exercised; if none,
    the smallest principal with a context.
    """
    row = contexts.agg(
        F.min(F.when((F.col("mode") == "RBAC_ABAC") & (F.col("root") == "Engagement"), F.col("principal"))).alias("a"),
        F.min("principal").alias("b"),
    ).collect()[0]
    return row["a"] if row["a"] is not None else row["b"]


def first_scoped_principal(contexts: DataFrame, permission: str) -> str | None:
    """The least principal in byte order that reads by organisation and grants and may see a related type."""
    scoped = (F.col("mode") == "RBAC_ABAC") & F.array_contains("permissions", permission)
    return contexts.filter(scoped).agg(F.min("principal")).first()[0]


# Reference SQL: the current context of each principal.
CLAIMS_INGEST_SQL = with_access('SELECT principal, tenant, "user", org, mode, root, permissions, updated_at FROM contexts')

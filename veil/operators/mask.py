"""Cell masking: a cell is shown only when a live grant on the record carries its field permission.

Masks are computed as columns before any filter or sort reads the value, so
a filter on a masked column sees NULL and cannot reveal the hidden value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veil.functions.arrays import masked_text
from veil.functions.types import ADVANCED_VIEW, BASIC_VIEW, permission_prefix
from veil.operators.access_sql import with_access
from veil.operators.contexts import Context
from veil.operators.grants import permission_expand_of
from veil.operators.visibility import AccessData, Governed, grant_rows_reaching


def held_permissions(meta: AccessData, grant_perms: DataFrame, user: str) -> DataFrame:
    """(entity_id, object_type, satisfied_name) the user holds through live grants on each entity."""
    rows = grant_rows_reaching(meta, user).select("entity_id", "object_type", "grant_id").distinct()
    return rows.join(permission_expand_of(grant_perms), "grant_id").select(
        "entity_id", "object_type", "satisfied_name"
    )


def with_masks(
    records: DataFrame, ctx: Context | None, meta: AccessData, grant_perms: DataFrame, suffixes: dict[str, str]
) -> DataFrame:
    """Add a boolean column (True = mask) for each entry of ``suffixes``, column name -> suffix of the permission's name.

    The held permissions are read and joined once, however many columns are asked for.
    """
    if ctx is None or ctx.user is None:
        return records.withColumns({flag: F.lit(True) for flag in suffixes})
    held = held_permissions(meta, grant_perms, ctx.user).groupBy("entity_id", "object_type")
    prefix = permission_prefix(F.col("object_type"))
    held = held.agg(
        *[F.max(F.col("satisfied_name") == F.concat(prefix, F.lit(s))).alias(f"__{flag}") for flag, s in suffixes.items()]
    )
    joined = records.join(held, ["entity_id", "object_type"], "left")
    masks = {flag: ~F.coalesce(F.col(f"__{flag}"), F.lit(False)) for flag in suffixes}
    return joined.withColumns(masks).select(*[c for c in records.columns if c not in suffixes], *suffixes)


def masked_projection_of(g: Governed, grant_perms: DataFrame) -> DataFrame:
    """The principal's visible records with masked and shown forms of the name and the risk score."""
    vis = g.visible()
    if g.ctx is not None and g.ctx.mode == "DISABLE":
        vis = vis.withColumns({"name_masked": F.lit(False), "risk_masked": F.lit(False)})
    else:
        vis = with_masks(vis, g.ctx, g.meta, grant_perms, {"name_masked": BASIC_VIEW, "risk_masked": ADVANCED_VIEW})
    return vis.select(
        "*",
        F.when(~F.col("name_masked"), F.col("name")).alias("name_value"),
        F.when(~F.col("risk_masked"), F.col("risk_score")).alias("risk_value"),
        masked_text(F.col("name_masked"), F.col("name")).alias("shown_name"),
        masked_text(F.col("risk_masked"), F.col("risk_score")).alias("shown_risk"),
    )


# ---- jobs over a table folder -------------------------------------------------------------


def should_mask(spark: SparkSession, source: str, principal: str | None = None, suffix: str = ADVANCED_VIEW) -> DataFrame:
    """For each visible record: the field permission for its type and whether the cell is masked."""
    g = Governed(spark, source, principal)
    grant_perms = g.source.table("grant_perms")
    permission = F.concat(permission_prefix(F.col("object_type")), F.lit(suffix)).alias("permission")
    return with_masks(g.visible(), g.ctx, g.meta, grant_perms, {"masked": suffix}).select(
        "entity_id", "object_type", permission, "masked"
    )


def masked_projection(spark: SparkSession, source: str, principal: str | None = None) -> DataFrame:
    """Visible records with name (basic view) and risk score (advanced view) masked per cell."""
    g = Governed(spark, source, principal)
    return masked_projection_of(g, g.source.table("grant_perms")).select(
        "entity_id", "name_value", "name_masked", "risk_value", "risk_masked", "shown_name", "shown_risk"
    )


MASK_CTES = """
held AS (
  SELECT DISTINCT g.entity_id, g.object_type, p.satisfied_name FROM reach_rows g JOIN (
    SELECT grant_id, perm_name AS satisfied_name FROM grant_perms WHERE is_deleted = false
    UNION SELECT grant_id, replace(perm_name, '.advanced.', '.basic.') FROM grant_perms
      WHERE is_deleted = false AND strpos(perm_name, '.advanced.') > 0) p ON p.grant_id = g.grant_id
),
masks AS (
  SELECT v.*,
    NOT EXISTS (SELECT 1 FROM held h WHERE h.entity_id = v.entity_id AND h.object_type = v.object_type
                AND h.satisfied_name = lower(v.object_type) || 's.fields.basic.view') AS basic_masked,
    NOT EXISTS (SELECT 1 FROM held h WHERE h.entity_id = v.entity_id AND h.object_type = v.object_type
                AND h.satisfied_name = lower(v.object_type) || 's.fields.advanced.view') AS adv_masked
  FROM visible v
),
projection AS (
  SELECT m.*, (SELECT mode FROM ctx) = 'DISABLE' AS dis FROM masks m
),
shown AS (
  SELECT entity_id, object_type, org_id, status, created_at, assigned_users, responses,
    CASE WHEN basic_masked AND NOT coalesce(dis, false) THEN NULL ELSE name END AS name_value,
    basic_masked AND NOT coalesce(dis, false) AS name_masked,
    CASE WHEN adv_masked AND NOT coalesce(dis, false) THEN NULL ELSE risk_score END AS risk_value,
    adv_masked AND NOT coalesce(dis, false) AS risk_masked,
    CASE WHEN basic_masked AND NOT coalesce(dis, false) THEN '****' ELSE name END AS shown_name,
    CASE WHEN adv_masked AND NOT coalesce(dis, false) THEN '****' ELSE CAST(risk_score AS VARCHAR) END AS shown_risk
  FROM projection
)
"""

SHOULD_MASK_SQL = with_access(
    "SELECT entity_id, object_type, lower(object_type) || 's.fields.advanced.view' AS permission, adv_masked AS masked "
    "FROM masks",
    MASK_CTES,
)
MASKED_PROJECTION_SQL = with_access(
    "SELECT entity_id, name_value, name_masked, risk_value, risk_masked, shown_name, shown_risk FROM shown",
    MASK_CTES,
)

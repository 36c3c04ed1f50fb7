"""Reference SQL (DuckDB dialect) for the access model, used by tests as an independent check.

``ACCESS_CTES`` defines, over views named after the tables: the current
context per principal (``contexts``), live role grants and grant rows, live
memberships, the org closure over confirmed-live edges, records with their
mapped type, the default principal (``chosen``) and its context (``ctx``).
Queries are written as ``with_access(<more ctes>, <select>)``.
"""

ACCESS_CTES = r"""
claims_cur AS (
  SELECT principal, claim, updated_at FROM (
    SELECT principal, claim, updated_at,
           row_number() OVER (PARTITION BY principal ORDER BY updated_at DESC, claim DESC NULLS LAST) AS rn
    FROM user_claims WHERE is_deleted = false) WHERE rn = 1
),
claims_valid AS (
  SELECT principal, updated_at, CASE WHEN json_valid(claim) THEN claim END AS doc FROM claims_cur
),
claims_obj AS (
  SELECT principal, updated_at, CASE WHEN json_type(doc) = 'OBJECT' THEN doc END AS obj FROM claims_valid
),
contexts AS (
  SELECT principal,
    CASE WHEN json_type(obj, '$.tenant') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(obj, '$.tenant') AS INTEGER) END AS tenant,
    CASE WHEN json_type(obj, '$.user') = 'VARCHAR' THEN json_extract_string(obj, '$.user') END AS "user",
    CASE WHEN json_type(obj, '$.org') = 'VARCHAR' THEN json_extract_string(obj, '$.org') END AS org,
    CASE WHEN json_type(obj, '$.mode') = 'VARCHAR' THEN json_extract_string(obj, '$.mode') END AS mode,
    CASE WHEN json_type(obj, '$.root') = 'VARCHAR' THEN json_extract_string(obj, '$.root') END AS root,
    CASE WHEN json_type(obj, '$.permissions') = 'ARRAY' THEN CAST(json_extract(obj, '$.permissions') AS VARCHAR[]) END AS permissions,
    updated_at
  FROM claims_obj
),
live_rg AS (SELECT grant_id FROM role_grants WHERE is_active = true AND is_deleted = false),
live_rows AS (SELECT * FROM subject_grants WHERE is_deleted = false AND grant_id IN (SELECT grant_id FROM live_rg)),
members AS (SELECT DISTINCT group_id, member_id FROM group_members WHERE is_deleted = false),
org_edges AS (SELECT DISTINCT org_id, parent_org_id FROM org_units WHERE is_deleted = false),
org_nodes AS (SELECT org_id AS n FROM org_edges UNION SELECT parent_org_id FROM org_edges),
org_reach(org_id, ancestor_id, depth) AS (
  SELECT n, n, 0 FROM org_nodes
  UNION
  SELECT r.org_id, e.parent_org_id, r.depth + 1
  FROM org_reach r JOIN org_edges e ON r.ancestor_id = e.org_id
  WHERE e.org_id <> e.parent_org_id AND r.depth < (SELECT count(*) FROM org_nodes)
),
closure AS (SELECT org_id, ancestor_id, CAST(min(depth) AS INTEGER) AS depth FROM org_reach GROUP BY org_id, ancestor_id),
recs AS (
  SELECT *, CASE
      WHEN lower(trim(entity_type)) = 'engagement' THEN 'Engagement'
      WHEN lower(trim(entity_type)) = 'contract' THEN 'Contract'
      WHEN lower(trim(entity_type)) = 'assessment' THEN 'Assessment'
      WHEN lower(trim(entity_type)) = 'asset' THEN 'Asset'
      WHEN lower(trim(entity_type)) = 'risk' THEN 'Risk'
      WHEN lower(trim(entity_type)) = 'incident' THEN 'Incident'
      WHEN lower(trim(entity_type)) = 'assessment_v2' THEN 'Assessment'
      ELSE entity_type END AS object_type
  FROM engagements
),
chosen AS (
  <principal>
),
ctx AS (SELECT c.* FROM contexts c JOIN chosen USING (principal)),
ugroups AS (SELECT DISTINCT m.group_id FROM members m, ctx WHERE m.member_id = ctx."user"),
reach_rows AS (
  SELECT g.* FROM live_rows g, ctx
  WHERE (g.subject_type = 'USER_ID' AND g.subject_id = ctx."user")
     OR (g.subject_type = 'USER_GROUP' AND g.subject_id IN (SELECT group_id FROM ugroups))
),
b_type AS (
  SELECT r.entity_id FROM recs r, ctx
  WHERE ctx.root <> r.object_type AND list_contains(ctx.permissions, r.object_type)
),
b_org AS (
  SELECT r.entity_id FROM recs r, ctx
  WHERE ctx.root = r.object_type AND ctx.mode = 'RBAC_ABAC'
    AND EXISTS (SELECT 1 FROM closure c WHERE c.org_id = r.org_id AND c.ancestor_id = ctx.org)
),
b_user AS (
  SELECT r.entity_id FROM recs r, ctx
  WHERE ctx.root = r.object_type AND EXISTS (
    SELECT 1 FROM live_rows g WHERE g.entity_id = r.entity_id AND g.object_type = r.object_type
      AND g.subject_type = 'USER_ID' AND g.subject_id = ctx."user")
),
b_group AS (
  SELECT r.entity_id FROM recs r, ctx
  WHERE ctx.root = r.object_type AND EXISTS (
    SELECT 1 FROM live_rows g WHERE g.entity_id = r.entity_id AND g.object_type = r.object_type
      AND g.subject_type = 'USER_GROUP' AND g.subject_id IN (SELECT group_id FROM ugroups))
),
visible AS (
  SELECT r.* FROM recs r, ctx
  WHERE ctx.mode = 'DISABLE'
     OR r.entity_id IN (SELECT entity_id FROM b_type)
     OR r.entity_id IN (SELECT entity_id FROM b_org)
     OR r.entity_id IN (SELECT entity_id FROM b_user)
     OR r.entity_id IN (SELECT entity_id FROM b_group)
)
"""


DEFAULT_PRINCIPAL = """SELECT coalesce(min(principal) FILTER (WHERE mode = 'RBAC_ABAC' AND root = 'Engagement'), min(principal)) AS principal
  FROM contexts"""


def with_access(select: str, extra_ctes: str = "", principal: str = DEFAULT_PRINCIPAL) -> str:
    """Compose a reference query over the access CTEs, for the principal that the query ``principal`` chooses."""
    more = f",\n{extra_ctes}" if extra_ctes.strip() else ""
    return f"WITH RECURSIVE {ACCESS_CTES.replace('<principal>', principal)}{more}\n{select}"

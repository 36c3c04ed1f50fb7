"""Row-filter policies bound to tables through column tags.

The registries (``tag_keys``, ``column_tags``, ``access_policies``) are small
fixed tables; the jobs here are joins over them, and over principals and
memberships where a policy's TO / EXCEPT lists are resolved.  Errors a read
would raise are reported as rows with an ``error_class`` column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veil.operators.access_sql import with_access
from veil.operators.contexts import contexts_of, default_principal
from veil.operators.grants import live_memberships
from veil.sources.tables import Source

SCHEMA_NAME = "main"
EVERYONE = "account users"
TAG_POLICY = "TAG_POLICY"
NATIVE = "NATIVE"

OK = "ok"
UNREGISTERED_KEY = "unregistered_key"
DISALLOWED_VALUE = "disallowed_value"

AMBIGUOUS_BINDING = "AMBIGUOUS_BINDING"
WRONG_ARGUMENT_COUNT = "WRONG_ARGUMENT_COUNT"
MULTIPLE_ROW_FILTERS = "MULTIPLE_ROW_FILTERS"
NATIVE_AND_POLICY = "NATIVE_AND_POLICY"


def validate_tags(column_tags: DataFrame, tag_keys: DataFrame) -> DataFrame:
    """Each tag row with status ok / unregistered_key / disallowed_value."""
    keys = tag_keys.select("tag_key", "allowed_values", F.lit(True).alias("registered"))
    status = (
        F.when(F.col("registered").isNull(), F.lit(UNREGISTERED_KEY))
        .when(
            F.col("allowed_values").isNotNull()
            & ~F.coalesce(F.array_contains("allowed_values", F.col("tag_value")), F.lit(False)),
            F.lit(DISALLOWED_VALUE),
        )
        .otherwise(F.lit(OK))
    )
    return column_tags.join(F.broadcast(keys), "tag_key", "left").select(
        "table_name", "column_name", "tag_key", "tag_value", status.alias("status")
    )


def scope_expand(policies: DataFrame, column_tags: DataFrame) -> DataFrame:
    """(policy_id, table_name, scope_kind, mechanism): a TABLE policy covers its table, a SCHEMA policy every tagged table."""
    tables = column_tags.select("table_name").distinct()
    table_pol = policies.filter(F.col("scope_kind") == "TABLE").select(
        "policy_id", F.col("scope_name").alias("table_name"), "scope_kind", "mechanism"
    )
    # every tagged table lives in one schema; a SCHEMA policy covers the tables of the schema it names
    schema_tables = tables.withColumn("scope_name", F.lit(SCHEMA_NAME))
    schema_pol = (
        policies.filter(F.col("scope_kind") == "SCHEMA")
        .select("policy_id", "scope_name", "scope_kind", "mechanism")
        .join(schema_tables, "scope_name")
        .select("policy_id", "table_name", "scope_kind", "mechanism")
    )
    return table_pol.unionByName(schema_pol).distinct()


def _args(policies: DataFrame, coverage: DataFrame) -> DataFrame:
    exploded = policies.select("policy_id", "mechanism", F.posexplode("args").alias("pos", "arg")).select(
        "policy_id",
        "mechanism",
        (F.col("pos") + 1).cast("int").alias("position"),
        F.col("arg.alias").alias("alias"),
        F.col("arg.tag_key").alias("arg_tag_key"),
        F.col("arg.tag_value").alias("arg_tag_value"),
        F.col("arg.literal").alias("literal"),
    )
    return coverage.select("policy_id", "table_name").join(exploded, "policy_id")


def bind(policies: DataFrame, column_tags: DataFrame, tag_keys: DataFrame) -> DataFrame:
    """Bind each argument of each covered (policy, table) to matching ok-tagged columns, or to its literal."""
    args = _args(policies, scope_expand(policies, column_tags))
    ok_tags = validate_tags(column_tags, tag_keys).filter(F.col("status") == OK)
    literal_rows = args.filter(F.col("literal").isNotNull()).select(
        "policy_id", "table_name", "position", "alias", F.lit(None).cast("string").alias("column_name"), "literal"
    )
    tagged = args.filter(F.col("literal").isNull()).alias("a").join(
        ok_tags.alias("t"),
        (F.col("a.table_name") == F.col("t.table_name"))
        & (F.col("a.arg_tag_key") == F.col("t.tag_key"))
        & (F.col("a.arg_tag_value").isNull() | (F.col("a.arg_tag_value") == F.col("t.tag_value"))),
    )
    column_rows = tagged.select(
        "a.policy_id", "a.table_name", "a.position", "a.alias", F.col("t.column_name").alias("column_name"), "a.literal"
    )
    return literal_rows.unionByName(column_rows).distinct()


def no_match(policies: DataFrame, column_tags: DataFrame, tag_keys: DataFrame) -> DataFrame:
    """Tag-policy arguments without a literal that bind no column on a covered table (the policy fails open)."""
    args = _args(policies.filter(F.col("mechanism") == TAG_POLICY), scope_expand(policies, column_tags))
    bound = bind(policies, column_tags, tag_keys).filter(F.col("column_name").isNotNull())
    return (
        args.filter(F.col("literal").isNull())
        .join(bound, ["policy_id", "table_name", "position"], "left_anti")
        .select("policy_id", "table_name", "position", "alias", F.lit("open").alias("outcome"))
    )


def ambiguity(policies: DataFrame, column_tags: DataFrame, tag_keys: DataFrame) -> DataFrame:
    """Arguments binding two or more distinct columns of one table."""
    return (
        bind(policies, column_tags, tag_keys)
        .filter(F.col("column_name").isNotNull())
        .groupBy("policy_id", "table_name", "position")
        .agg(F.array_sort(F.collect_set("column_name")).alias("columns"))
        .filter(F.size("columns") >= 2)
        .withColumn("error_class", F.lit(AMBIGUOUS_BINDING))
    )


def arity(policies: DataFrame) -> DataFrame:
    """Tag policies whose argument count differs from the declared parameter count."""
    return (
        policies.filter(F.col("mechanism") == TAG_POLICY)
        .select("policy_id", F.size("args").cast("int").alias("bound"), F.col("declared_params").cast("int").alias("declared"))
        .filter(F.col("bound") != F.col("declared"))
        .withColumn("error_class", F.lit(WRONG_ARGUMENT_COUNT))
    )


def principal_scope(policies: DataFrame, principals: DataFrame, group_members: DataFrame) -> DataFrame:
    """(principal, policy_id) where the policy applies: principal, a live group of it, or everyone in TO; neither in EXCEPT.

    Each principal is expanded to its identities (itself, its live groups and
    the everyone name); TO and EXCEPT lists are exploded and matched by an
    equi-join.
    """
    groups = live_memberships(group_members).select(F.col("member_id").alias("principal"), F.col("group_id").alias("name"))
    idents = principals.select("principal", F.col("principal").alias("name"))
    everyone = principals.select("principal", F.lit(EVERYONE).alias("name"))
    identities = idents.unionByName(groups.join(principals, "principal", "left_semi")).unionByName(everyone)
    to = policies.select("policy_id", F.explode("to_principals").alias("name"))
    exc = policies.select("policy_id", F.explode("except_principals").alias("name"))
    granted = identities.join(to, "name").select("principal", "policy_id").distinct()
    excluded = (
        identities.filter(F.col("name") != EVERYONE).join(exc, "name").select("principal", "policy_id").distinct()
    )
    return granted.join(excluded, ["principal", "policy_id"], "left_anti")


def conflicts(coverage: DataFrame, applicable: DataFrame) -> DataFrame:
    """Tables with two or more applicable row filters for the principal(s) in ``applicable``."""
    per_table = coverage.join(applicable.select("policy_id").distinct(), "policy_id").groupBy("table_name").agg(
        F.array_sort(F.collect_set("policy_id")).alias("policies"),
        F.max((F.col("mechanism") == NATIVE).cast("int")).alias("has_native"),
        F.max((F.col("mechanism") == TAG_POLICY).cast("int")).alias("has_tag"),
    )
    return per_table.filter(F.size("policies") >= 2).select(
        "table_name",
        "policies",
        F.when((F.col("has_native") == 1) & (F.col("has_tag") == 1), F.lit(NATIVE_AND_POLICY))
        .otherwise(F.lit(MULTIPLE_ROW_FILTERS))
        .alias("error_class"),
    )


class PolicyRegistry:
    """The policy registries of a table folder, with the principal a report is made for.

    ``policies`` and ``tags`` take the place of the stored tables, for example to try a change before it is applied.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        principal: str | None = None,
        policies: DataFrame | None = None,
        tags: DataFrame | None = None,
    ):
        s = Source(spark, source)
        self.source = s
        self.policies = s.table("access_policies") if policies is None else policies
        self.tags = s.table("column_tags") if tags is None else tags
        self.keys = s.table("tag_keys")
        self.members = s.table("group_members")
        self.claims = s.table("user_claims")
        self._principal = principal

    @property
    def principal(self) -> str | None:
        if self._principal is None:
            self._principal = default_principal(contexts_of(self.claims))
        return self._principal

    def principals(self) -> DataFrame:
        return self.claims.select("principal").distinct()

    def applicable(self) -> DataFrame:
        one = self.principals().filter(F.col("principal") == F.lit(self.principal))
        return principal_scope(self.policies, one, self.members)


def single_policy_outcomes(policies: DataFrame, tags: DataFrame, keys: DataFrame) -> DataFrame:
    """What a read of each covered table does if one policy alone applies: (policy_id, table_name, outcome, error_class)."""
    wrong_count = arity(policies).select("policy_id", F.col("error_class").alias("arity_class"))
    ambiguous = ambiguity(policies, tags, keys).select("policy_id", "table_name", F.col("error_class").alias("amb_class"))
    unbound = no_match(policies, tags, keys).select("policy_id", "table_name", F.lit(True).alias("unbound"))
    pair = ["policy_id", "table_name"]
    error = F.coalesce("arity_class", "amb_class")
    outcome = F.when(error.isNotNull(), "error").when(F.col("unbound"), "open").otherwise("filtered")
    return (
        scope_expand(policies, tags)
        .select(*pair)
        .distinct()
        .join(wrong_count, "policy_id", "left")
        .join(ambiguous.distinct(), pair, "left")
        .join(unbound.distinct(), pair, "left")
        .select(*pair, outcome.alias("outcome"), error.alias("error_class"))
    )


def outcomes_by_principal(r: PolicyRegistry) -> DataFrame:
    """(principal, outcomes): for every principal, a map from each table that a policy filters for it to the read's outcome.

    A principal's outcomes depend only on which policies apply to it. Principals are many, such sets of policies few. So each
    distinct set is resolved once and joined back to its principals.
    """
    applied = principal_scope(r.policies, r.principals(), r.members).groupBy("principal").agg(
        F.sort_array(F.collect_set("policy_id")).alias("applicable")
    )
    coverage = scope_expand(r.policies, r.tags).select("policy_id", "table_name", "mechanism")
    per_table = (
        applied.select("applicable")
        .distinct()
        .withColumn("policy_id", F.explode("applicable"))
        .join(coverage, "policy_id")
        .groupBy("applicable", "table_name")
        .agg(
            F.count_distinct("policy_id").alias("n"),
            F.min("policy_id").alias("policy_id"),
            F.count_distinct("mechanism").alias("mechanisms"),
        )
        .join(single_policy_outcomes(r.policies, r.tags, r.keys), ["policy_id", "table_name"])
    )
    several = F.col("n") > 1
    conflict = F.when(F.col("mechanisms") > 1, NATIVE_AND_POLICY).otherwise(MULTIPLE_ROW_FILTERS)
    result = F.struct(
        F.when(several, "error").otherwise(F.col("outcome")).alias("outcome"),
        F.when(~several, F.col("policy_id")).alias("policy_id"),
        F.when(several, conflict).otherwise(F.col("error_class")).alias("error_class"),
    )
    resolved = per_table.groupBy("applicable").agg(
        F.map_from_entries(F.collect_list(F.struct("table_name", result))).alias("outcomes")
    )
    return applied.join(resolved, "applicable").select("principal", "outcomes")


def with_changes(table: DataFrame, changes: DataFrame, key: list[str]) -> DataFrame:
    """``table`` after ``changes``: a changed key's row is dropped or taken from the change as a whole."""
    added = changes.filter(~F.col("is_dropped")).select(*table.columns)
    return table.join(changes.select(*key), key, "left_anti").select(*table.columns).unionByName(added)


def exempt_from_schema_policies(policies: DataFrame, principal: str | None) -> DataFrame:
    """``policies`` with the principal among the exceptions of every schema-wide policy."""
    exempt = F.array_append(F.coalesce("except_principals", F.array().cast("array<string>")), F.lit(principal))
    return policies.withColumn(
        "except_principals", F.when(F.col("scope_kind") == "SCHEMA", exempt).otherwise(F.col("except_principals"))
    )


# ---- jobs over a table folder -------------------------------------------------------------


def tag_validation(spark: SparkSession, source: str) -> DataFrame:
    """Column tags checked against registered keys and their allowed values."""
    s = Source(spark, source)
    return validate_tags(s.table("column_tags"), s.table("tag_keys"))


def policy_scope_expand(spark: SparkSession, source: str) -> DataFrame:
    """Each policy expanded to the tables it governs."""
    s = Source(spark, source)
    return scope_expand(s.table("access_policies"), s.table("column_tags"))


def policy_binding(spark: SparkSession, source: str) -> DataFrame:
    """Each policy argument on each covered table bound to its columns or its literal."""
    s = Source(spark, source)
    return bind(s.table("access_policies"), s.table("column_tags"), s.table("tag_keys"))


def policy_no_match_audit(spark: SparkSession, source: str) -> DataFrame:
    """Covered tables on which a policy argument matches no column (the policy fails open)."""
    s = Source(spark, source)
    return no_match(s.table("access_policies"), s.table("column_tags"), s.table("tag_keys"))


def policy_ambiguity_check(spark: SparkSession, source: str) -> DataFrame:
    """Policy arguments that bind more than one column of a table."""
    s = Source(spark, source)
    return ambiguity(s.table("access_policies"), s.table("column_tags"), s.table("tag_keys"))


def policy_arity_check(spark: SparkSession, source: str) -> DataFrame:
    """Policies whose bound argument count differs from the declared parameter count."""
    return arity(Source(spark, source).table("access_policies"))


def policy_principal_scope(spark: SparkSession, source: str) -> DataFrame:
    """Which policies apply to which principals."""
    r = PolicyRegistry(spark, source)
    return principal_scope(r.policies, r.principals(), r.members)


def policy_conflict_check(spark: SparkSession, source: str, principal: str | None = None) -> DataFrame:
    """Tables carrying more than one row filter for the principal, or a native filter with a tag policy."""
    r = PolicyRegistry(spark, source, principal)
    return conflicts(scope_expand(r.policies, r.tags), r.applicable())


def effective_policy_report(spark: SparkSession, source: str, principal: str | None = None) -> DataFrame:
    """Per governed table: the single policy filtering it for the principal, none, or the error a read raises."""
    return effective_policies(PolicyRegistry(spark, source, principal))


def effective_policies(r: PolicyRegistry) -> DataFrame:
    """``effective_policy_report`` for the policies, tags and principal of a registry."""
    coverage = scope_expand(r.policies, r.tags)
    applicable = r.applicable().select("policy_id")
    tables = coverage.select("table_name").distinct()
    conf = conflicts(coverage, applicable).select("table_name", F.col("error_class").alias("conflict_class"))
    applied = coverage.join(applicable, "policy_id").select("table_name", "policy_id")
    single = applied.groupBy("table_name").agg(F.count(F.lit(1)).alias("n"), F.min("policy_id").alias("policy_id"))
    single = single.filter(F.col("n") == 1).drop("n")
    ar = arity(r.policies).select("policy_id", F.col("error_class").alias("arity_class"))
    amb = (
        ambiguity(r.policies, r.tags, r.keys)
        .select("policy_id", "table_name", F.lit(AMBIGUOUS_BINDING).alias("amb_class"))
        .distinct()
    )
    miss = no_match(r.policies, r.tags, r.keys).select("policy_id", "table_name", F.lit(True).alias("missing")).distinct()
    j = (
        tables.join(conf, "table_name", "left")
        .join(single, "table_name", "left")
        .join(ar, "policy_id", "left")
        .join(amb, ["policy_id", "table_name"], "left")
        .join(miss, ["policy_id", "table_name"], "left")
    )
    outcome = (
        F.when(F.col("conflict_class").isNotNull(), F.lit("error"))
        .when(F.col("policy_id").isNotNull() & (F.col("arity_class").isNotNull() | F.col("amb_class").isNotNull()), F.lit("error"))
        .when(F.col("policy_id").isNull() | F.col("missing").isNotNull(), F.lit("open"))
        .otherwise(F.lit("filtered"))
    )
    error_class = F.coalesce("conflict_class", F.when(F.col("policy_id").isNotNull(), F.coalesce("arity_class", "amb_class")))
    return j.select(
        "table_name",
        outcome.alias("outcome"),
        F.when(F.col("conflict_class").isNull(), F.col("policy_id")).alias("policy_id"),
        error_class.alias("error_class"),
    )


def policy_simulation(spark: SparkSession, source: str) -> DataFrame:
    """Which policy filters each table for every principal now, and which would after the proposed changes to policies and
    tags. The registries themselves stay as they are."""
    now = PolicyRegistry(spark, source)
    new = PolicyRegistry(
        spark,
        source,
        policies=with_changes(now.policies, now.source.table("policy_changes"), ["policy_id"]),
        tags=with_changes(now.tags, now.source.table("tag_changes"), ["table_name", "column_name", "tag_key"]),
    )
    tables = None
    for r in (now, new):
        policy_tables = r.policies.filter("scope_kind = 'TABLE'").select(F.col("scope_name").alias("table_name"))
        named = r.tags.select("table_name").union(policy_tables)
        tables = named if tables is None else tables.union(named)
    # One list of table names, bounded by the schema.
    names = sorted(row.table_name for row in tables.distinct().collect())
    principals = (
        now.principals()
        .join(outcomes_by_principal(now).withColumnRenamed("outcomes", "now"), "principal", "left")
        .join(outcomes_by_principal(new).withColumnRenamed("outcomes", "new"), "principal", "left")
    )
    table_names = F.array(*[F.lit(n) for n in names]) if names else F.array().cast("array<string>")
    rows = principals.select("principal", "now", "new", F.explode(table_names).alias("table_name"))
    columns, changed = [], F.lit(False)
    for field, name in (("outcome", "outcome"), ("policy_id", "policy"), ("error_class", "error")):
        pair = [F.try_element_at(version, F.col("table_name"))[field] for version in (F.col("now"), F.col("new"))]
        if field == "outcome":
            pair = [F.coalesce(value, F.lit("open")) for value in pair]
        columns.append([pair[0].alias(f"{name}_now"), pair[1].alias(f"{name}_new")])
        changed = changed | ~pair[0].eqNullSafe(pair[1])
    return rows.select(
        "principal", "table_name", *[c[0] for c in columns], *[c[1] for c in columns], changed.alias("changed")
    )


def policy_spec_consistency(spark: SparkSession, source: str) -> DataFrame:
    """Where the tag specification and a TABLE policy's arguments disagree (column vs literal vs nothing)."""
    s = Source(spark, source)
    policies = s.table("access_policies").filter(F.col("scope_kind") == "TABLE")
    tags = s.table("column_tags")
    args = policies.select("policy_id", F.col("scope_name").alias("table_name"), F.explode("args").alias("arg")).select(
        "policy_id", "table_name", F.col("arg.alias").alias("alias"), F.col("arg.tag_key").alias("tag_key"),
        F.col("arg.literal").alias("literal"),
    )
    table_keys = tags.select("table_name", "tag_key").distinct()
    with_tag = args.join(
        table_keys.withColumn("tag_side", F.lit(True)), ["table_name", "tag_key"], "left"
    ).withColumn("tag_side", F.coalesce("tag_side", F.lit(False)))
    alias_tagged = table_keys.select("table_name", F.col("tag_key").alias("alias"), F.lit(True).alias("alias_tagged"))
    j = with_tag.join(alias_tagged, ["table_name", "alias"], "left")
    side = F.when(F.col("literal").isNotNull(), F.lit("literal")).otherwise(F.lit("column"))
    mismatch = ((side == "column") & ~F.col("tag_side")) | ((side == "literal") & F.col("alias_tagged").isNotNull())
    return j.filter(mismatch).select("policy_id", "table_name", "alias", side.alias("policy_side"), "tag_side").distinct()


# ---- reference SQL ---------------------------------------------------------------------------

_TAGS_SQL = """
tags AS (
  SELECT t.table_name, t.column_name, t.tag_key, t.tag_value,
    CASE WHEN k.tag_key IS NULL THEN 'unregistered_key'
         WHEN k.allowed_values IS NOT NULL AND (t.tag_value IS NULL OR NOT coalesce(list_contains(k.allowed_values, t.tag_value), false))
           THEN 'disallowed_value'
         ELSE 'ok' END AS status
  FROM column_tags t LEFT JOIN tag_keys k ON k.tag_key = t.tag_key
),
coverage AS (
  SELECT policy_id, scope_name AS table_name, scope_kind, mechanism FROM access_policies WHERE scope_kind = 'TABLE'
  UNION
  SELECT p.policy_id, t.table_name, p.scope_kind, p.mechanism FROM access_policies p,
    (SELECT DISTINCT table_name FROM column_tags) t
  WHERE p.scope_kind = 'SCHEMA' AND p.scope_name = 'main'
),
pargs AS (
  SELECT policy_id, mechanism, CAST(generate_subscripts(args, 1) AS INTEGER) AS position, unnest(args) AS arg
  FROM access_policies
),
cargs AS (
  SELECT c.table_name, a.policy_id, a.mechanism, a.position, a.arg.alias AS alias, a.arg.tag_key AS arg_key,
    a.arg.tag_value AS arg_value, a.arg.literal AS literal
  FROM coverage c JOIN pargs a USING (policy_id)
),
binding AS (
  SELECT DISTINCT policy_id, table_name, position, alias, CAST(NULL AS VARCHAR) AS column_name, literal
  FROM cargs WHERE literal IS NOT NULL
  UNION
  SELECT DISTINCT a.policy_id, a.table_name, a.position, a.alias, t.column_name, a.literal
  FROM cargs a JOIN tags t ON t.status = 'ok' AND t.table_name = a.table_name AND t.tag_key = a.arg_key
    AND (a.arg_value IS NULL OR a.arg_value = t.tag_value)
  WHERE a.literal IS NULL
),
nomatch AS (
  SELECT policy_id, table_name, position, alias, 'open' AS outcome FROM cargs a
  WHERE mechanism = 'TAG_POLICY' AND literal IS NULL AND NOT EXISTS (
    SELECT 1 FROM binding b WHERE b.policy_id = a.policy_id AND b.table_name = a.table_name
      AND b.position = a.position AND b.column_name IS NOT NULL)
),
ambig AS (
  SELECT policy_id, table_name, position, list_sort(list(DISTINCT column_name)) AS columns, 'AMBIGUOUS_BINDING' AS error_class
  FROM binding WHERE column_name IS NOT NULL GROUP BY ALL HAVING count(DISTINCT column_name) >= 2
),
arity AS (
  SELECT policy_id, CAST(len(args) AS INTEGER) AS bound, declared_params AS declared, 'WRONG_ARGUMENT_COUNT' AS error_class
  FROM access_policies WHERE mechanism = 'TAG_POLICY' AND len(args) <> declared_params
),
principals AS (SELECT DISTINCT principal FROM user_claims),
idents AS (
  SELECT principal, principal AS name FROM principals
  UNION SELECT m.member_id, m.group_id FROM members m JOIN principals p ON p.principal = m.member_id
),
scope AS (
  SELECT p.principal, a.policy_id FROM principals p, access_policies a
  WHERE (list_contains(a.to_principals, 'account users')
         OR EXISTS (SELECT 1 FROM idents i WHERE i.principal = p.principal AND list_contains(a.to_principals, i.name)))
    AND NOT EXISTS (SELECT 1 FROM idents i WHERE i.principal = p.principal AND list_contains(a.except_principals, i.name))
),
mine AS (SELECT policy_id FROM scope WHERE principal = (SELECT principal FROM chosen)),
conflict AS (
  SELECT c.table_name, list_sort(list(DISTINCT c.policy_id)) AS policies,
    CASE WHEN bool_or(c.mechanism = 'NATIVE') AND bool_or(c.mechanism = 'TAG_POLICY') THEN 'NATIVE_AND_POLICY'
         ELSE 'MULTIPLE_ROW_FILTERS' END AS error_class
  FROM coverage c JOIN mine m USING (policy_id) GROUP BY c.table_name HAVING count(DISTINCT c.policy_id) >= 2
)
"""

TAG_VALIDATION_SQL = with_access("SELECT table_name, column_name, tag_key, tag_value, status FROM tags", _TAGS_SQL)
POLICY_SCOPE_EXPAND_SQL = with_access("SELECT policy_id, table_name, scope_kind, mechanism FROM coverage", _TAGS_SQL)
POLICY_BINDING_SQL = with_access(
    "SELECT policy_id, table_name, position, alias, column_name, literal FROM binding", _TAGS_SQL
)
POLICY_NO_MATCH_AUDIT_SQL = with_access("SELECT policy_id, table_name, position, alias, outcome FROM nomatch", _TAGS_SQL)
POLICY_AMBIGUITY_CHECK_SQL = with_access(
    "SELECT policy_id, table_name, position, columns, error_class FROM ambig", _TAGS_SQL
)
POLICY_ARITY_CHECK_SQL = with_access("SELECT policy_id, bound, declared, error_class FROM arity", _TAGS_SQL)
POLICY_PRINCIPAL_SCOPE_SQL = with_access("SELECT principal, policy_id FROM scope", _TAGS_SQL)
POLICY_CONFLICT_CHECK_SQL = with_access("SELECT table_name, policies, error_class FROM conflict", _TAGS_SQL)
EFFECTIVE_POLICY_REPORT_SQL = with_access(
    """
SELECT t.table_name,
  CASE WHEN k.table_name IS NOT NULL THEN 'error'
       WHEN s.policy_id IS NOT NULL AND (ar.policy_id IS NOT NULL OR am.policy_id IS NOT NULL) THEN 'error'
       WHEN s.policy_id IS NULL OR nm.policy_id IS NOT NULL THEN 'open'
       ELSE 'filtered' END AS outcome,
  CASE WHEN k.table_name IS NULL THEN s.policy_id END AS policy_id,
  coalesce(k.error_class, CASE WHEN s.policy_id IS NOT NULL THEN coalesce(ar.error_class, am.error_class) END) AS error_class
FROM (SELECT DISTINCT table_name FROM coverage) t
LEFT JOIN conflict k ON k.table_name = t.table_name
LEFT JOIN (SELECT c.table_name, min(c.policy_id) AS policy_id FROM coverage c JOIN mine USING (policy_id)
           GROUP BY c.table_name HAVING count(*) = 1) s ON s.table_name = t.table_name
LEFT JOIN arity ar ON ar.policy_id = s.policy_id
LEFT JOIN (SELECT DISTINCT policy_id, table_name, error_class FROM ambig) am
  ON am.policy_id = s.policy_id AND am.table_name = t.table_name
LEFT JOIN (SELECT DISTINCT policy_id, table_name FROM nomatch) nm ON nm.policy_id = s.policy_id AND nm.table_name = t.table_name
""",
    _TAGS_SQL,
)
POLICY_SPEC_CONSISTENCY_SQL = """
WITH a AS (
  SELECT policy_id, scope_name AS table_name, unnest(args) AS arg FROM access_policies WHERE scope_kind = 'TABLE'
), b AS (
  SELECT policy_id, table_name, arg.alias AS alias, arg.tag_key AS tag_key, arg.literal AS literal FROM a
)
SELECT DISTINCT policy_id, table_name, alias,
  CASE WHEN literal IS NOT NULL THEN 'literal' ELSE 'column' END AS policy_side,
  EXISTS (SELECT 1 FROM column_tags t WHERE t.table_name = b.table_name AND t.tag_key = b.tag_key) AS tag_side
FROM b
WHERE (literal IS NULL AND NOT EXISTS (SELECT 1 FROM column_tags t WHERE t.table_name = b.table_name AND t.tag_key = b.tag_key))
   OR (literal IS NOT NULL AND EXISTS (SELECT 1 FROM column_tags t WHERE t.table_name = b.table_name AND t.tag_key = b.alias))
"""

_OUTCOMES_SQL = f"""
WITH {{tables}} {_TAGS_SQL},
applied AS (
  SELECT s.principal, c.table_name, count(DISTINCT c.policy_id) AS n, min(c.policy_id) AS policy_id,
    CASE WHEN bool_or(c.mechanism = 'NATIVE') AND bool_or(c.mechanism = 'TAG_POLICY') THEN 'NATIVE_AND_POLICY'
         ELSE 'MULTIPLE_ROW_FILTERS' END AS conflict
  FROM scope s JOIN coverage c USING (policy_id) GROUP BY ALL
),
named AS (SELECT table_name FROM column_tags UNION SELECT scope_name FROM access_policies WHERE scope_kind = 'TABLE')
SELECT principal, table_name, policy, error,
  CASE WHEN n IS NULL THEN 'open' WHEN error IS NOT NULL THEN 'error' WHEN unbound THEN 'open' ELSE 'filtered' END AS outcome
FROM (SELECT p.principal, t.table_name, a.n, CASE WHEN a.n = 1 THEN a.policy_id END AS policy,
  CASE WHEN a.n > 1 THEN a.conflict
       WHEN a.policy_id IN (SELECT policy_id FROM arity) THEN 'WRONG_ARGUMENT_COUNT'
       WHEN EXISTS (SELECT 1 FROM ambig m WHERE m.policy_id = a.policy_id AND m.table_name = t.table_name)
         THEN 'AMBIGUOUS_BINDING' END AS error,
  EXISTS (SELECT 1 FROM nomatch m WHERE m.policy_id = a.policy_id AND m.table_name = t.table_name) AS unbound
FROM principals p CROSS JOIN named t
LEFT JOIN applied a ON a.principal = p.principal AND a.table_name = t.table_name)
"""
POLICY_SIMULATION_SQL = with_access(
    """
SELECT principal, table_name, coalesce(a.outcome, 'open') AS outcome_now, a.policy AS policy_now, a.error AS error_now,
  coalesce(b.outcome, 'open') AS outcome_new, b.policy AS policy_new, b.error AS error_new,
  (outcome_now, policy_now, error_now) IS DISTINCT FROM (outcome_new, policy_new, error_new) AS changed
FROM now a FULL JOIN new b USING (principal, table_name)
""",
    f"""
next_policies AS (
  SELECT * FROM access_policies WHERE policy_id NOT IN (SELECT policy_id FROM policy_changes)
  UNION ALL BY NAME SELECT * EXCLUDE is_dropped FROM policy_changes WHERE NOT is_dropped
),
next_tags AS (
  SELECT * FROM column_tags t WHERE NOT EXISTS (
    SELECT 1 FROM tag_changes c WHERE (c.table_name, c.column_name, c.tag_key) = (t.table_name, t.column_name, t.tag_key))
  UNION ALL BY NAME SELECT * EXCLUDE is_dropped FROM tag_changes WHERE NOT is_dropped
),
now AS ({_OUTCOMES_SQL.format(tables="")}),
new AS ({_OUTCOMES_SQL.format(tables="access_policies AS (SELECT * FROM next_policies), column_tags AS (SELECT * FROM next_tags),")})
""",
)

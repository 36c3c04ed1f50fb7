"""Reading any tagged table under the policy that governs it for a principal.

The policy is resolved first, from the small policy and tag tables: which
policy applies to the table for this principal, whether a read must fail
(conflicting filters, an ambiguous binding, a wrong argument count), and
which column or literal each argument binds to.  The data is then read once:

* a NATIVE policy is its SQL predicate, applied as a filter;
* a tag row filter maps (id, type, org) from the bound columns or literals
  and applies the attribute-based row filter of ``visibility``; a typed
  filter maps the raw type column to its object type first;
* a filter function with declared parameters is a condition over them; each
  bound column or literal is converted to its parameter's type first;
* a threshold filter keeps rows whose bound value reaches the smallest
  numeric threshold granted to the principal's user for the bound type;
* a table no applicable policy covers, or one whose policy binds no column
  for a needed argument (it fails open), is read whole.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from veil.functions.types import object_type
from veil.operators.access_sql import with_access
from veil.operators.policy import (
    NATIVE,
    PolicyRegistry,
    bind,
    effective_policies,
    exempt_from_schema_policies,
)
from veil.operators.visibility import Governed, flag_branches, grant_rows_reaching
from veil.sources.tables import Source

THRESHOLD_FILTER = "threshold_filter"
TYPED_FILTER = "row_filter_typed"
_ORIGINAL = "__row"


@dataclass(frozen=True)
class FilterFunction:
    """A row filter of one's own: parameters (name, type) in the order of a policy's arguments, and an SQL condition.

    A time bound to a DATE parameter is compared as its date. A value that can't be converted counts as NULL.
    """

    parameters: tuple[tuple[str, str], ...]
    condition: str


class PolicyReadError(RuntimeError):
    """A read the governing policy makes fail; ``error_class`` names why."""

    def __init__(self, table: str, error_class: str):
        super().__init__(f"{error_class}: reading {table}")
        self.error_class = error_class


def resolve(registry: PolicyRegistry, table: str, report: dict | None = None) -> dict:
    """The governing policy of ``table`` for the registry's principal: outcome, policy row and argument bindings.

    Everything read here is one row per table, policy or argument; pass
    ``report`` (from ``policy_report``) to resolve many tables from one report.
    """
    row = (policy_report(registry) if report is None else report).get(table)
    if row is not None and row.outcome == "error":
        return {"outcome": "error", "error_class": row.error_class, "policy": None, "bindings": {}}
    if row is None or row.outcome == "open" or row.policy_id is None:
        return {"outcome": "open", "policy": None, "bindings": {}}
    governing = registry.policies.filter(F.col("policy_id") == row.policy_id)
    bound = bind(governing, registry.tags, registry.keys).filter(F.col("table_name") == table)
    bindings = {b.alias: (b.column_name, b.literal) for b in bound.select("alias", "column_name", "literal").collect()}
    return {"outcome": "filtered", "policy": governing.collect()[0], "bindings": bindings}


def policy_report(registry: PolicyRegistry) -> dict:
    """The effective-policy report as a dict by table name (one row per governed table)."""
    return {r.table_name: r for r in effective_policies(registry).collect()}


def _arg(bindings: dict, alias: str) -> Column:
    column, literal = bindings.get(alias, (None, None))
    if column is not None:
        return F.col(f"`{column}`").cast("string")
    return F.lit(literal).cast("string")


def _declared(data: DataFrame, policy, bindings: dict, function: FilterFunction) -> DataFrame:
    """Rows of ``data`` for which the condition of ``function`` holds over the policy's arguments."""
    arguments = []
    for arg, (name, kind) in zip(policy.args, function.parameters, strict=True):
        column, literal = bindings.get(arg.alias, (None, None))
        value = F.lit(literal) if column is None else F.col(f"`{column}`")
        arguments.append(value.try_cast(kind).alias(name))
    row = F.struct(*[F.col(f"`{c}`") for c in data.columns]).alias(_ORIGINAL)
    return data.select(row, *arguments).filter(F.expr(function.condition)).select(f"{_ORIGINAL}.*")


def apply_policy(
    data: DataFrame, policy, bindings: dict, g: Governed, functions: dict[str, FilterFunction] | None = None
) -> DataFrame:
    """Rows of ``data`` passing ``policy`` (a policy row) with its argument ``bindings``; columns unchanged."""
    if policy.mechanism == NATIVE:
        return data.filter(F.expr(policy.function_name))
    if functions and policy.function_name in functions:
        return _declared(data, policy, bindings, functions[policy.function_name])
    cols = data.columns
    wrapped = data.select(F.struct(*[F.col(f"`{c}`") for c in cols]).alias(_ORIGINAL), *[F.col(f"`{c}`") for c in cols])
    raw_type = _arg(bindings, "type")
    if policy.function_name == THRESHOLD_FILTER:
        return _threshold(wrapped, g, _arg(bindings, "value"), raw_type).select(f"{_ORIGINAL}.*")
    typed = object_type(raw_type) if policy.function_name == TYPED_FILTER else raw_type
    keyed = wrapped.select(
        _ORIGINAL,
        _arg(bindings, "id").alias("entity_id"),
        typed.alias("object_type"),
        _arg(bindings, "org").alias("org_id"),
    )
    return flag_branches(keyed, g.ctx, g.meta).filter(F.col("visible")).select(f"{_ORIGINAL}.*")


def governed_table(
    spark: SparkSession,
    source: str,
    table: str,
    principal: str | None = None,
    report: dict | None = None,
    registry: PolicyRegistry | None = None,
    data: DataFrame | None = None,
    governed: Governed | None = None,
    functions: dict[str, FilterFunction] | None = None,
) -> DataFrame:
    """Rows of ``table`` that the principal may see under its governing policy; columns unchanged.

    Raises ``PolicyReadError`` when the policies make the read fail.  ``registry`` holds other policies or tags than the
    stored ones, ``data`` the table's rows if they aren't in the folder, ``governed`` other access metadata, and
    ``functions`` the filter functions, by name, that policies call besides the built-in ones.
    """
    if registry is None:
        registry = PolicyRegistry(spark, source, principal)
    plan = resolve(registry, table, report)
    if plan["outcome"] == "error":
        raise PolicyReadError(table, plan["error_class"])
    data = Source(spark, source).table(table) if data is None else data
    if plan["outcome"] == "open":
        return data
    governed = governed or Governed(spark, source, registry.principal)
    return apply_policy(data, plan["policy"], plan["bindings"], governed, functions)


def without_schema_policies(spark: SparkSession, source: str, principal: str | None = None) -> PolicyRegistry:
    """The stored policies, changed so that the principal is exempt from the schema-wide ones.

    A table's own policy and a schema-wide one don't go together: a principal under both can't read the table.
    """
    stored = PolicyRegistry(spark, source, principal)
    changed = exempt_from_schema_policies(stored.policies, stored.principal)
    return PolicyRegistry(spark, source, stored.principal, policies=changed)


def _threshold(wrapped: DataFrame, g: Governed, value: Column, type_value: Column) -> DataFrame:
    """Rows whose value reaches the smallest numeric threshold granted to the user for their type."""
    if g.ctx is None or g.ctx.user is None:
        return wrapped.filter(F.lit(False))
    ent = F.trim(F.col("entity_id"))
    thresholds = (
        grant_rows_reaching(g.meta, g.ctx.user)
        .filter(ent.rlike(r"^-?[0-9]+$"))
        .select(F.col("object_type").alias("__t"), F.expr("try_cast(trim(entity_id) AS BIGINT)").alias("__v"))
        .filter(F.col("__v").isNotNull())
        .groupBy("__t")
        .agg(F.min("__v").alias("__threshold"))
    )
    keyed = wrapped.select(_ORIGINAL, value.cast("double").alias("__value"), type_value.alias("__t"))
    return keyed.join(thresholds, "__t").filter(F.col("__value") >= F.col("__threshold"))


def policy_read_summary(spark: SparkSession, source: str, principal: str | None = None) -> DataFrame:
    """For each table that a policy covers: the outcome of reading it as the principal, the policy used, and row counts.

    A covered table that isn't in the folder has no counts.
    """
    s = Source(spark, source)
    registry = PolicyRegistry(spark, source, principal)
    report = policy_report(registry)
    rows = []
    for table in sorted(report):
        plan = resolve(registry, table, report)
        policy = plan["policy"].policy_id if plan["policy"] is not None else None
        total = seen = None
        if s.has(table):
            total = s.table(table).count()
            if plan["outcome"] != "error":
                seen = governed_table(spark, source, table, report=report, registry=registry).count()
        rows.append((table, plan["outcome"], policy, plan.get("error_class"), total, seen))
    return spark.createDataFrame(
        rows, "table_name string, outcome string, policy_id bigint, error_class string, rows bigint, visible_rows bigint"
    )


# Tables combined by ``governed_union``: each with a literal-type row filter.
UNION_TABLES = ("customer", "orders", "supplier")


def governed_union(spark: SparkSession, source: str, principal: str | None = None) -> DataFrame:
    """UNION ALL of several tables read under their own policies, projected to (table, id, type, org).

    The principal is exempt from the schema-wide policies, which would make these reads fail.
    """
    registry = without_schema_policies(spark, source, principal)
    report = policy_report(registry)
    parts = []
    for table in UNION_TABLES:
        bindings = resolve(registry, table, report)["bindings"]
        parts.append(
            governed_table(spark, source, table, report=report, registry=registry).select(
                F.lit(table).alias("table_name"),
                _arg(bindings, "id").alias("entity_id"),
                _arg(bindings, "type").alias("object_type"),
                _arg(bindings, "org").alias("org_id"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def governed_big_scan(spark: SparkSession, source: str, principal: str | None = None) -> DataFrame:
    """The line items a principal may see under that table's threshold policy, exempt from the schema-wide policies."""
    return governed_table(spark, source, "lineitem", registry=without_schema_policies(spark, source, principal))


# Reference SQL (DuckDB): the row filter of the default principal over a table's bound columns.
def row_filter_sql(table: str, id_expr: str, type_expr: str, org_expr: str) -> str:
    """Rows of ``table`` visible to the default principal, with (id, type, org) given as SQL expressions."""
    return with_access(
        f"""
SELECT t.* EXCLUDE (__id, __type, __org) FROM (
  SELECT x.*, CAST({id_expr} AS VARCHAR) AS __id, CAST({type_expr} AS VARCHAR) AS __type,
         CAST({org_expr} AS VARCHAR) AS __org FROM {table} x) t, ctx
WHERE ctx.mode = 'DISABLE'
   OR (ctx.root <> t.__type AND list_contains(ctx.permissions, t.__type))
   OR (ctx.root = t.__type AND ctx.mode = 'RBAC_ABAC'
       AND EXISTS (SELECT 1 FROM closure c WHERE c.org_id = t.__org AND c.ancestor_id = ctx.org))
   OR (ctx.root = t.__type AND EXISTS (
        SELECT 1 FROM reach_rows g WHERE g.entity_id = t.__id AND g.object_type = t.__type))
"""
    )


GOVERNED_UNION_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, __id AS entity_id, __type AS object_type, __org AS org_id FROM ("
    + row_filter_sql(t, i, ty, o).replace("SELECT t.* EXCLUDE (__id, __type, __org)", "SELECT t.__id, t.__type, t.__org")
    + ")"
    for t, i, ty, o in (
        ("customer", "x.c_custkey", "'Customer'", "x.c_nationkey"),
        ("orders", "x.o_custkey", "'Order'", "'100'"),
        ("supplier", "x.s_suppkey", "'Supplier'", "x.s_nationkey"),
    )
)

GOVERNED_BIG_SCAN_SQL = with_access(
    """
SELECT l.* FROM lineitem l
JOIN (SELECT object_type, min(TRY_CAST(trim(entity_id) AS BIGINT)) AS threshold FROM reach_rows
      WHERE regexp_full_match(trim(entity_id), '-?[0-9]+') GROUP BY object_type) t
  ON t.object_type = 'LineItem'
WHERE l.l_quantity >= t.threshold
"""
)


# The type each argument of the built-in row filters is compared as.
ARGUMENT_TYPES = {"id": "string", "type": "string", "org": "string", "value": "double"}


def policy_type_coercion(spark: SparkSession, source: str, functions: dict[str, FilterFunction] | None = None) -> DataFrame:
    """For every tag-policy argument bound to a column: the column's type, the type the filter
    compares it as, how the value is converted, and how many stored values fail that conversion.

    ``functions`` declares the parameter types of filter functions besides the built-in ones. Each tagged table is scanned
    once, for all of its bound columns together.
    """
    s = Source(spark, source)
    r = PolicyRegistry(spark, source)
    bound = (
        bind(r.policies, r.tags, r.keys)
        .filter(F.col("column_name").isNotNull())
        .select("policy_id", "table_name", "alias", "column_name", "position")
        .distinct()
        .join(r.policies.select("policy_id", "function_name"), "policy_id")
        .collect()
    )

    def compared_as(b) -> str:
        function = (functions or {}).get(b.function_name)
        if function is None:
            return ARGUMENT_TYPES.get(b.alias, "string")
        return function.parameters[b.position - 1][1]

    by_table: dict = {}
    for b in bound:
        by_table.setdefault(b.table_name, []).append(b)
    rows = []
    for table, args in sorted(by_table.items()):
        if not s.has(table):
            rows.extend((b.policy_id, table, b.alias, b.column_name, None, compared_as(b), "missing_table", None)
                        for b in args)
            continue
        data = s.table(table)
        types = {f.name: f.dataType.simpleString() for f in data.schema.fields}
        checks, present = [], []
        for i, b in enumerate(args):
            want = compared_as(b)
            if b.column_name not in types:
                continue
            c = F.col(f"`{b.column_name}`")
            failed = c.isNotNull() & F.expr(f"try_cast(`{b.column_name}` AS {want})").isNull()
            checks.append(F.count_if(failed).alias(f"f{i}"))
            present.append(i)
        counts = data.agg(*checks).first() if checks else None
        for i, b in enumerate(args):
            want = compared_as(b)
            have = types.get(b.column_name)
            if have is None:
                rows.append((b.policy_id, table, b.alias, b.column_name, None, want, "missing_column", None))
                continue
            how = "none" if have == want else "cast"
            rows.append((b.policy_id, table, b.alias, b.column_name, have, want, how, counts[f"f{i}"]))
    return spark.createDataFrame(
        rows,
        "policy_id bigint, table_name string, alias string, column_name string, column_type string, "
        "compared_as string, conversion string, failed_values bigint",
    )

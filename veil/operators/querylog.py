"""Query-log analysis: which tables each logged query reads, which queries can run
against the governed catalog, how to rewrite their names, and what they filter on.

Every step is a row-local expression over ``query_text`` (regular expressions,
``split`` and higher-order array functions evaluated in the JVM), so the log is
processed in parallel by scan partition with no shuffle until the final
de-duplication.  The only step that touches the records is the reachability
check of predicate literals, which is a semi join of the stored values against
the (small) set of probed literals followed by a map-side de-duplicated count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from veil.sources.store import new_run_dir, write_and_reread
from veil.sources.tables import Source

# The governed table names a logged query may use here.
GOVERNED_TABLES = ("engagements", "customer", "orders", "part", "supplier", "events", "lineitem")
DEFAULT_TARGET = "gov.main."
DEFAULT_CONTEXT = "ctx_default"

# A FROM or JOIN keyword followed by blanks; what follows it is a table reference.
_REF_SPLIT = r"(?i)\b(?:FROM|JOIN)\s+"
# Start of a table reference: optional one-word qualifier, optional double quotes, the name, then an alias.
_REF_HEAD = r'^(?:"?\w+"?\.)?"?(\w+)"?'
_REF_ALIAS = r'(?i)^(?:"?\w+"?\.)?"?\w+"?\s+(?:AS\s+)?(\w+)'
# Words that may follow a table reference but are not aliases.
_NOT_ALIAS = (
    "on where group order limit join left right inner full outer cross union having using natural "
    "select window qualify except intersect lateral tablesample"
).split()
# A CTE definition: WITH name AS ( or , name AS (
_CTE = r"(?i)(?:\bWITH\s+|,\s*)(\w+)\s+AS\s*\("

# Predicate forms; groups: alias, column, literal (or literal list).
# A literal is quoted text in which a quote is written twice.
_LITERAL = r"[^']*(?:''[^']*)*"
_LITERALS = rf"'{_LITERAL}'(?:\s*,\s*'{_LITERAL}')*"
_EQ_PLAIN = rf"(?:(\w+)\.)?(\w+)\s*=\s*'({_LITERAL})'"
_EQ_WRAPPED = rf"(?i)\b(?:upper|ucase)\s*\(\s*(?:(\w+)\.)?(\w+)\s*\)\s*=\s*'({_LITERAL})'"
_IN_PLAIN = rf"(?i)\b(?:(\w+)\.)?(?!NOT\s)(\w+)\s+IN\s*\(\s*({_LITERALS})\s*\)"
_IN_WRAPPED = rf"(?i)\b(?:upper|ucase)\s*\(\s*(?:(\w+)\.)?(\w+)\s*\)\s+IN\s*\(\s*({_LITERALS})\s*\)"
_LOCATE = (
    rf"(?i)\bLOCATE\s*\(\s*'({_LITERAL})'\s*,"
    r"\s*COALESCE\s*\(\s*(?:(\w+)\.)?(\w+)\s*,\s*''\s*\)\s*,\s*1\s*\)\s*>=\s*1"
)
_QUOTED_LITERAL = rf"'({_LITERAL})'"

# A double-quoted identifier: no quote, blank or newline inside.
_DQ_IDENT = "\"([^\"'`\\s]+)\""
# A catalog qualifier to replace: t_<hex>. or shared. (any case)
_OLD_QUALIFIER = r"(?i)\b(?:t_[0-9a-f]+|shared)\.(?=[\w\"`])"


def _refs(text: Column) -> Column:
    """Array of struct(name, alias) of the FROM/JOIN references of ``text``, in order, names lower-cased."""
    segments = F.slice(F.split(text, _REF_SPLIT, -1), 2, 1 << 30)
    return F.filter(
        F.transform(
            segments,
            lambda s: F.struct(
                F.lower(F.regexp_extract(s, _REF_HEAD, 1)).alias("name"),
                F.lower(F.regexp_extract(s, _REF_ALIAS, 1)).alias("alias"),
            ),
        ),
        lambda r: r["name"] != "",
    )


def _cte_names(text: Column) -> Column:
    return F.transform(F.regexp_extract_all(text, F.lit(_CTE), 1), lambda x: F.lower(x))


def table_list(text: Column) -> Column:
    """Distinct lower-cased table names read by ``text``, first-seen order, CTE names removed."""
    names = F.transform(_refs(text), lambda r: r["name"])
    return F.array_except(names, _cte_names(text))


def with_tables(log: DataFrame) -> DataFrame:
    """``log`` with ``tables``: the ordered distinct tables each query reads."""
    return log.withColumn("tables", table_list(F.col("query_text")))


def log_tables(spark: SparkSession, source: str) -> DataFrame:
    """One row per (query, table) it reads, with the 1-based first-seen position."""
    log = with_tables(Source(spark, source).table("query_log"))
    return log.select("query_alias", F.posexplode("tables").alias("p", "table_name")).select(
        "query_alias", "table_name", (F.col("p") + 1).cast("int").alias("pos")
    )


def reason_kind(reason: Column) -> Column:
    return F.when(reason.contains(":"), F.lower(F.trim(F.substring_index(reason, ":", 1))))


def reason_tables(reason: Column) -> Column:
    """Distinct trimmed lower-cased names after the last ':' of ``reason``; NULL without a ':'."""
    parts = F.transform(F.split(F.substring_index(reason, ":", -1), ","), lambda p: F.lower(F.trim(p)))
    return F.when(reason.contains(":"), F.array_distinct(F.filter(parts, lambda p: p != "")))


def log_reason_tables(spark: SparkSession, source: str) -> DataFrame:
    log = Source(spark, source).table("query_log")
    return log.select(
        "query_alias",
        reason_kind(F.col("reason")).alias("kind"),
        F.explode(reason_tables(F.col("reason"))).alias("table_name"),
    )


def eligibility(log: DataFrame) -> DataFrame:
    """``log`` with ``eligible`` and ``why``: in scope, or missing only tables that are available."""
    available = F.array(*[F.lit(t) for t in GOVERNED_TABLES])
    listed = reason_tables(F.col("reason"))
    tables_ok = (reason_kind(F.col("reason")) == "missing tables") & F.forall(
        listed, lambda t: F.array_contains(available, t)
    )
    why = (
        F.when(F.coalesce(F.col("in_scope"), F.lit(False)), F.lit("in_scope"))
        .when(F.coalesce(tables_ok, F.lit(False)), F.lit("tables_available"))
        .otherwise(F.lit("ineligible"))
    )
    return log.withColumn("why", why).withColumn("eligible", F.col("why") != "ineligible")


def log_eligibility(spark: SparkSession, source: str) -> DataFrame:
    return eligibility(Source(spark, source).table("query_log")).select("query_alias", "eligible", "why")


def qualify(text: Column, target: str = DEFAULT_TARGET) -> Column:
    """Point table references at ``target``: replace t_<hex>./shared. qualifiers, prefix bare governed names.

    A reference already qualified (by any word followed by '.') is left alone,
    so applying this twice gives the same text as applying it once.
    """
    replaced = F.regexp_replace(text, _OLD_QUALIFIER, target.replace("$", "\\$"))
    bare = r"(?i)\b(FROM|JOIN)(\s+)([\"`]?)(" + "|".join(GOVERNED_TABLES) + r")([\"`]?)(?![\w.])"
    return F.regexp_replace(replaced, bare, "$1$2" + target.replace("$", "\\$") + "$3$4$5")


def log_qualify(spark: SparkSession, source: str, target: str = DEFAULT_TARGET) -> DataFrame:
    log = Source(spark, source).table("query_log")
    return log.select("query_alias", qualify(F.col("query_text"), target).alias("qualified_text"))


def normalise_quotes(text: Column) -> Column:
    """Back-quote double-quoted identifiers outside single-quoted literals.

    Splitting on the single quote leaves literal contents at odd positions;
    only the even positions (code) are rewritten.
    """
    parts = F.split(text, "'", -1)
    rewritten = F.transform(
        parts, lambda p, i: F.when(i % 2 == 0, F.regexp_replace(p, _DQ_IDENT, "`$1`")).otherwise(p)
    )
    return F.array_join(rewritten, "'")


def log_quote_normalise(spark: SparkSession, source: str) -> DataFrame:
    log = Source(spark, source).table("query_log")
    return log.select("query_alias", normalise_quotes(F.col("query_text")).alias("normalised_text"))


def _matches(text: Column, pattern: str, op: str, wrapped: bool, literal_group: int, alias_group: int, col_group: int):
    """Array of struct(alias, column, literals, wrapped, op) for each match of ``pattern``."""
    p = F.lit(pattern)
    zipped = F.arrays_zip(
        F.regexp_extract_all(text, p, alias_group).alias("alias"),
        F.regexp_extract_all(text, p, col_group).alias("column"),
        F.regexp_extract_all(text, p, literal_group).alias("lit"),
    )
    in_list = op == "in"
    return F.transform(
        zipped,
        lambda m: F.struct(
            F.lower(m["alias"]).alias("alias"),
            m["column"].alias("column"),
            F.transform(
                F.regexp_extract_all(m["lit"], F.lit(_QUOTED_LITERAL), 1) if in_list else F.array(m["lit"]),
                lambda text: F.replace(text, F.lit("''"), F.lit("'")),
            ).alias("literals"),
            F.lit(wrapped).alias("wrapped"),
            F.lit(op).alias("op"),
        ),
    )


def predicates_of(log: DataFrame) -> DataFrame:
    """One row per (query_alias, table_name, column_name, literal, op) with ``wrapped``."""
    text = F.col("query_text")
    found = F.concat(
        _matches(text, _EQ_PLAIN, "eq", False, 3, 1, 2),
        _matches(text, _EQ_WRAPPED, "eq", True, 3, 1, 2),
        _matches(text, _IN_PLAIN, "in", False, 3, 1, 2),
        _matches(text, _IN_WRAPPED, "in", True, 3, 1, 2),
        _matches(text, _LOCATE, "locate", False, 1, 2, 3),
    )
    refs = _refs(text)
    ctes = _cte_names(text)
    real = F.filter(refs, lambda r: ~F.array_contains(ctes, r["name"]))
    not_alias = F.array(*[F.lit(w) for w in _NOT_ALIAS])
    aliased = F.filter(real, lambda r: (r["alias"] != "") & ~F.array_contains(not_alias, r["alias"]))
    # Parallel key and value arrays: aliases first, so an alias wins over a table of the same name.
    keys = F.concat(F.transform(aliased, lambda r: r["alias"]), F.transform(real, lambda r: r["name"]))
    values = F.concat(F.transform(aliased, lambda r: r["name"]), F.transform(real, lambda r: r["name"]))
    base = log.select(
        "query_alias",
        F.explode(found).alias("m"),
        keys.alias("keys"),
        values.alias("values"),
        F.try_element_at(table_list(text), F.lit(1)).alias("first_table"),
    )
    at = F.array_position(F.col("keys"), F.col("m.alias")).cast("int")
    resolved = F.coalesce(
        F.when((F.col("m.alias") != "") & (at > 0), F.try_element_at(F.col("values"), at)), F.col("first_table")
    )
    rows = base.select(
        "query_alias",
        resolved.alias("table_name"),
        F.col("m.column").alias("column_name"),
        F.explode("m.literals").alias("literal"),
        F.col("m.wrapped").alias("wrapped"),
        F.col("m.op").alias("op"),
    ).filter(F.col("table_name").isNotNull())
    key = ["query_alias", "table_name", "column_name", "literal", "op"]
    return rows.groupBy(*key).agg(F.max("wrapped").alias("wrapped")).select(*key[:4], "wrapped", "op")


def log_predicates(spark: SparkSession, source: str) -> DataFrame:
    return predicates_of(Source(spark, source).table("query_log"))


def _scalar_columns(df: DataFrame) -> dict[str, str]:
    """Lower-cased name -> name of the columns of ``df`` whose values have a text form."""
    from pyspark.sql.types import ArrayType, MapType, StructType

    return {
        f.name.lower(): f.name
        for f in df.schema.fields
        if not isinstance(f.dataType, (ArrayType, MapType, StructType))
    }


def unreachable_literals(predicates: DataFrame, records: DataFrame, table: str = "engagements") -> DataFrame:
    """Per (query, column) of ``table``: a substitute value when no literal matches a stored value."""
    cols = _scalar_columns(records)
    probes = predicates.filter(
        (F.col("table_name") == table) & F.lower(F.col("column_name")).isin(list(cols))
    ).select(
        "query_alias",
        F.lower(F.col("column_name")).alias("col"),
        "column_name",
        "wrapped",
        F.when(F.col("wrapped"), F.upper(F.col("literal"))).otherwise(F.col("literal")).alias("probe"),
    )
    # Only the record columns named by some predicate are read: a schema-bounded list.
    used = [r.col for r in probes.select("col").distinct().collect()]
    if not used:
        return probes.select("query_alias", "column_name", F.lit(None).cast("string").alias("substitute")).filter(F.lit(False))
    stacked = records.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("col"), F.col(cols[c]).cast("string").alias("v")) for c in used])
        ).alias("e")
    ).select("e.col", "e.v").filter(F.col("v").isNotNull())
    values = stacked.select("col", F.lit(False).alias("wrapped"), F.col("v").alias("probe")).unionByName(
        stacked.select("col", F.lit(True).alias("wrapped"), F.upper("v").alias("probe"))
    )
    keys = probes.select("col", "wrapped", "probe").distinct()
    hit = values.join(keys, ["col", "wrapped", "probe"], "left_semi").distinct()
    per = (
        probes.join(hit.withColumn("hit", F.lit(True)), ["col", "wrapped", "probe"], "left")
        .groupBy("query_alias", "column_name", "col")
        .agg(F.max(F.coalesce("hit", F.lit(False))).alias("reached"), F.max("wrapped").alias("wrapped"))
        .filter(~F.col("reached"))
    )
    smallest = records.agg(*[F.min(F.col(cols[c]).cast("string")).alias(c) for c in used])
    smallest = smallest.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("col"), F.col(c).alias("v")) for c in used])).alias("e")
    ).select("e.col", "e.v")
    return per.join(smallest, "col").select(
        "query_alias",
        "column_name",
        F.when(F.col("wrapped"), F.upper("v")).otherwise(F.col("v")).alias("substitute"),
    )


def log_unreachable_literals(spark: SparkSession, source: str) -> DataFrame:
    s = Source(spark, source)
    return unreachable_literals(predicates_of(s.table("query_log")), s.table("engagements"))


def first_governed(tables: Column) -> Column:
    return F.try_element_at(F.filter(tables, lambda t: F.array_contains(F.array(*[F.lit(g) for g in GOVERNED_TABLES]), t)), F.lit(1))


def context_for(first_table: Column) -> Column:
    return F.coalesce(F.concat(F.lit("ctx_"), first_table), F.lit(DEFAULT_CONTEXT))


def log_claim_assign(spark: SparkSession, source: str) -> DataFrame:
    log = with_tables(Source(spark, source).table("query_log"))
    return log.select("query_alias", context_for(first_governed(F.col("tables"))).alias("context"))


def shortlist_of(log: DataFrame, target: str = DEFAULT_TARGET) -> DataFrame:
    eligible = eligibility(with_tables(log)).filter(F.col("eligible"))
    first = first_governed(F.col("tables"))
    return eligible.select(
        "query_alias",
        qualify(normalise_quotes(F.col("query_text")), target).alias("qualified_text"),
        first.alias("first_table"),
        context_for(first).alias("context"),
        F.size("tables").cast("int").alias("n_tables"),
    )


def query_log_shortlist(spark: SparkSession, source: str, run_id: str | None = None) -> DataFrame:
    """Write the shortlist of runnable logged queries and return the stored table."""
    log = Source(spark, source).table("query_log")
    run = new_run_dir(spark, "query_log_shortlist", run_id)
    return write_and_reread(shortlist_of(log), f"{run}/shortlist")


def locate_search(records: DataFrame, term: str) -> DataFrame:
    """Records whose name contains ``term`` (exact case); a NULL name counts as the empty text."""
    return records.filter(F.coalesce(F.col("name"), F.lit("")).contains(term)).select("entity_id", "name")


def q_locate_search(spark: SparkSession, source: str, term: str = "Audit") -> DataFrame:
    return locate_search(Source(spark, source).table("engagements"), term)


def not_in_members(records: DataFrame, members: DataFrame, group_id: str) -> DataFrame:
    """Records whose owner is NOT IN the member ids of ``group_id``, with SQL three-valued logic.

    The list is examined first (does it hold a NULL, is it empty); the records
    then meet its distinct non-NULL ids through an anti join, which shuffles
    on the owner id rather than comparing every record with every member.
    """
    m = members.filter(F.col("group_id") == group_id).select("member_id")
    stats = m.agg(F.count(F.lit(1)).alias("n"), F.count("member_id").alias("nn")).first()
    out = records.select("entity_id", "owner_id")
    if stats.n == 0:
        return out
    if stats.nn < stats.n:
        return out.filter(F.lit(False))
    ids = m.distinct().withColumnRenamed("member_id", "owner_id")
    return out.filter(F.col("owner_id").isNotNull()).join(ids, "owner_id", "left_anti").select("entity_id", "owner_id")


def q_not_in_subquery(spark: SparkSession, source: str, group_id: str | None = None) -> DataFrame:
    """Default group: the one with the most membership rows (ties to the smallest id)."""
    s = Source(spark, source)
    members = s.table("group_members")
    if group_id is None:
        top = (
            members.groupBy("group_id")
            .agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.col("n").desc(), F.col("group_id").asc_nulls_last())
            .first()
        )
        group_id = top.group_id if top else ""
    return not_in_members(s.table("engagements"), members, group_id)


# Reference SQL (DuckDB) for the query-log jobs.
_GOV_LIST = "(" + ", ".join(f"'{t}'" for t in GOVERNED_TABLES) + ")"

LOG_TABLES_SQL = r"""
WITH segs AS (
  SELECT query_alias, query_text,
         unnest(string_split_regex(query_text, '(?i)\b(?:FROM|JOIN)\s+')) AS seg,
         unnest(range(1, len(string_split_regex(query_text, '(?i)\b(?:FROM|JOIN)\s+')) + 1)) AS i
  FROM query_log),
refs AS (
  SELECT query_alias, i, lower(regexp_extract(seg, '^(?:"?\w+"?\.)?"?(\w+)', 1)) AS name,
         list_transform(regexp_extract_all(query_text, '(?i)(?:\bWITH\s+|,\s*)(\w+)\s+AS\s*\(', 1), lambda x: lower(x)) AS ctes
  FROM segs WHERE i > 1)
SELECT query_alias, name AS table_name,
       CAST(row_number() OVER (PARTITION BY query_alias ORDER BY min(i)) AS INT) AS pos
FROM refs WHERE name <> '' AND NOT list_contains(ctes, name)
GROUP BY query_alias, name
"""

LOG_REASON_TABLES_SQL = r"""
SELECT DISTINCT query_alias, lower(trim(split_part(reason, ':', 1))) AS kind, lower(trim(t)) AS table_name
FROM (SELECT query_alias, reason, unnest(string_split(regexp_extract(reason, ':([^:]*)$', 1), ',')) AS t
      FROM query_log WHERE contains(reason, ':'))
WHERE lower(trim(t)) <> ''
"""

LOG_ELIGIBILITY_SQL = rf"""
SELECT query_alias, why <> 'ineligible' AS eligible, why FROM (
  SELECT query_alias, CASE
    WHEN coalesce(in_scope, false) THEN 'in_scope'
    WHEN contains(reason, ':') AND lower(trim(split_part(reason, ':', 1))) = 'missing tables'
         AND len(list_filter(string_split(regexp_extract(reason, ':([^:]*)$', 1), ','),
                             lambda t: lower(trim(t)) <> '' AND lower(trim(t)) NOT IN {_GOV_LIST})) = 0
      THEN 'tables_available'
    ELSE 'ineligible' END AS why
  FROM query_log)
"""

LOG_CLAIM_ASSIGN_SQL = rf"""
WITH lt AS ({LOG_TABLES_SQL}),
first AS (SELECT query_alias, arg_min(table_name, pos) AS t FROM lt WHERE table_name IN {_GOV_LIST} GROUP BY 1)
SELECT q.query_alias, coalesce('ctx_' || f.t, '{DEFAULT_CONTEXT}') AS context
FROM query_log q LEFT JOIN first f USING (query_alias)
"""

# Split on the single quote: odd list positions (1-based) are code, even ones literal contents.
_NORMALISE_SQL = r"""array_to_string(list_transform(string_split({c}, chr(39)),
    lambda p, i: CASE WHEN i % 2 = 1 THEN regexp_replace(p, '"([^"`\s' || chr(39) || ']+)"', '`\1`', 'g') ELSE p END),
    chr(39))"""

_QUALIFY_SQL = r"""regexp_replace(
    regexp_replace({c}, '(?i)\b(?:t_[0-9a-f]+|shared)\.([\w"`])', 'gov.main.\1', 'g'),
    '(?i)\b(FROM|JOIN)(\s+)(["`]?)(engagements|customer|orders|part|supplier|events|lineitem)(["`]?)([^\w.]|$)',
    '\1\2gov.main.\3\4\5\6', 'g')"""

LOG_QUOTE_NORMALISE_SQL = (
    "SELECT query_alias, " + _NORMALISE_SQL.format(c="query_text") + " AS normalised_text FROM query_log"
)
LOG_QUALIFY_SQL = "SELECT query_alias, " + _QUALIFY_SQL.format(c="query_text") + " AS qualified_text FROM query_log"

QUERY_LOG_SHORTLIST_SQL = rf"""
WITH lt AS ({LOG_TABLES_SQL}),
el AS ({LOG_ELIGIBILITY_SQL}),
first AS (SELECT query_alias, arg_min(table_name, pos) AS t FROM lt WHERE table_name IN {_GOV_LIST} GROUP BY 1),
n AS (SELECT query_alias, CAST(count(*) AS INT) AS n FROM lt GROUP BY 1)
SELECT q.query_alias, {_QUALIFY_SQL.format(c=_NORMALISE_SQL.format(c="q.query_text"))} AS qualified_text,
       f.t AS first_table, coalesce('ctx_' || f.t, '{DEFAULT_CONTEXT}') AS context, coalesce(n.n, 0) AS n_tables
FROM query_log q JOIN el USING (query_alias) LEFT JOIN first f USING (query_alias) LEFT JOIN n USING (query_alias)
WHERE el.eligible
"""

Q_LOCATE_SEARCH_SQL = "SELECT entity_id, name FROM engagements WHERE contains(coalesce(name, ''), 'Audit')"

Q_NOT_IN_SUBQUERY_SQL = """
WITH g AS (SELECT group_id FROM group_members GROUP BY group_id ORDER BY count(*) DESC, group_id LIMIT 1)
SELECT entity_id, owner_id FROM engagements
WHERE owner_id NOT IN (SELECT member_id FROM group_members WHERE group_id = (SELECT group_id FROM g))
"""

"""Query-log jobs: reference SQL on the log tables, and hand-made texts for the edge cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.helpers import diff, duck, rows_of_spark, rows_of_sql
from veil.operators import querylog as q

CASES = {
    "log_tables": (q.log_tables, q.LOG_TABLES_SQL),
    "log_reason_tables": (q.log_reason_tables, q.LOG_REASON_TABLES_SQL),
    "log_eligibility": (q.log_eligibility, q.LOG_ELIGIBILITY_SQL),
    "log_qualify": (q.log_qualify, q.LOG_QUALIFY_SQL),
    "log_quote_normalise": (q.log_quote_normalise, q.LOG_QUOTE_NORMALISE_SQL),
    "log_claim_assign": (q.log_claim_assign, q.LOG_CLAIM_ASSIGN_SQL),
    "query_log_shortlist": (q.query_log_shortlist, q.QUERY_LOG_SHORTLIST_SQL),
    "q_locate_search": (q.q_locate_search, q.Q_LOCATE_SEARCH_SQL),
    "q_not_in_subquery": (q.q_not_in_subquery, q.Q_NOT_IN_SUBQUERY_SQL),
}


@pytest.fixture(scope="module", params=["small", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, folder, name):
    job, sql = CASES[name]
    problem = diff(rows_of_spark(job(spark, folder)), rows_of_sql(duck(folder), sql))
    assert problem is None, problem


def _log(spark, *texts):
    return spark.createDataFrame(
        [(f"a{i}", t, None, None) for i, t in enumerate(texts)],
        "query_alias string, query_text string, in_scope boolean, reason string",
    )


def test_table_list_edge_cases(spark):
    log = _log(
        spark,
        'WITH s AS (SELECT * FROM T_1.Events), t AS (SELECT 1) SELECT * FROM "Orders" o JOIN s ON 1=1 JOIN t',
        "select x from (select y from part) z join PART p on 1=1 join shared.lineitem",
        "SELECT 1",
    )
    got = {r.query_alias: r.tables for r in q.with_tables(log).collect()}
    assert got == {"a0": ["events", "orders"], "a1": ["part", "lineitem"], "a2": []}


def test_predicates_forms_and_alias_resolution(spark):
    log = _log(
        spark,
        "SELECT * FROM events e JOIN orders o ON e.id = o.id WHERE o.o_status = 'F' AND e.kind IN ('A', 'b')",
        "select * from customer where upper(c_seg) in ('N', 'X') and ucase(c_name) = 'Bob'",
        "SELECT * FROM \"lineitem\" WHERE LOCATE('R', COALESCE(l_flag,''),1) >= 1",
        "SELECT * FROM part WHERE q.p_brand = 'B'",
    )
    got = sorted(tuple(r) for r in q.predicates_of(log).collect())
    assert got == sorted(
        [
            ("a0", "orders", "o_status", "F", False, "eq"),
            ("a0", "events", "kind", "A", False, "in"),
            ("a0", "events", "kind", "b", False, "in"),
            ("a1", "customer", "c_seg", "N", True, "in"),
            ("a1", "customer", "c_seg", "X", True, "in"),
            ("a1", "customer", "c_name", "Bob", True, "eq"),
            ("a2", "lineitem", "l_flag", "R", False, "locate"),
            # an alias that names no table falls back to the query's first table
            ("a3", "part", "p_brand", "B", False, "eq"),
        ]
    )


def test_quote_normalise_keeps_literals(spark):
    log = _log(spark, "SELECT \"a\" FROM \"t\" WHERE x = 'say \"hi\"' AND \"b c\" = 1", "SELECT 1")
    got = [r.t for r in log.select(q.normalise_quotes(F.col("query_text")).alias("t")).orderBy("query_alias").collect()]
    assert got == ["SELECT `a` FROM `t` WHERE x = 'say \"hi\"' AND \"b c\" = 1", "SELECT 1"]


def test_qualify_is_idempotent(spark, small):
    log = _log(
        spark,
        "SELECT * FROM T_ABC12.orders JOIN shared.part ON 1=1 JOIN events JOIN archive JOIN `supplier`",
        "SELECT * FROM gov.main.orders",
    )
    once = log.select("query_alias", q.qualify(F.col("query_text")).alias("t"))
    twice = once.select("query_alias", q.qualify(F.col("t")).alias("t"))
    first = sorted(tuple(r) for r in once.collect())
    assert first == sorted(tuple(r) for r in twice.collect())
    assert first[0][1] == (
        "SELECT * FROM gov.main.orders JOIN gov.main.part ON 1=1 JOIN gov.main.events JOIN archive "
        "JOIN gov.main.`supplier`"
    )
    real = q.log_qualify(spark, small)
    again = real.select("query_alias", q.qualify(F.col("qualified_text")).alias("qualified_text"))
    assert sorted(rows_of_spark(real)) == sorted(rows_of_spark(again))


def test_eligibility_reasons(spark):
    rows = [
        ("a", "x", True, "missing tables: nowhere"),
        ("b", "x", None, "Missing Tables: Orders, part"),
        ("c", "x", False, "missing tables: orders, archive"),
        ("d", "x", False, "nested columns: orders"),
        ("e", "x", None, None),
    ]
    log = spark.createDataFrame(rows, "query_alias string, query_text string, in_scope boolean, reason string")
    got = {r.query_alias: (r.eligible, r.why) for r in q.eligibility(log).collect()}
    assert got == {
        "a": (True, "in_scope"),
        "b": (True, "tables_available"),
        "c": (False, "ineligible"),
        "d": (False, "ineligible"),
        "e": (False, "ineligible"),
    }


def test_not_in_three_valued_logic(spark):
    records = spark.createDataFrame(
        [("r1", "u1"), ("r2", "u2"), ("r3", None)], "entity_id string, owner_id string"
    )
    members = spark.createDataFrame(
        [("g1", "u1"), ("g1", "u1"), ("g2", "u1"), ("g2", None)], "group_id string, member_id string"
    )

    def ids(group):
        return sorted(r.entity_id for r in q.not_in_members(records, members, group).collect())

    assert ids("g1") == ["r2"]
    assert ids("g2") == []
    assert ids("none") == ["r1", "r2", "r3"]


def test_locate_search_empty_term_matches_all(spark):
    records = spark.createDataFrame([("r1", "Audit x"), ("r2", None), ("r3", "audit")], "entity_id string, name string")
    assert sorted(r.entity_id for r in q.locate_search(records, "").collect()) == ["r1", "r2", "r3"]
    assert sorted(r.entity_id for r in q.locate_search(records, "Audit").collect()) == ["r1"]


@pytest.mark.parametrize("which", ["small", "odd"])
def test_unreachable_literals_brute_force(spark, request, which):
    folder = request.getfixturevalue(which)
    got = sorted(rows_of_spark(q.log_unreachable_literals(spark, folder)))
    preds = q.log_predicates(spark, folder).collect()
    records = [r.asDict() for r in spark.read.parquet(f"{folder}/engagements.parquet").collect()]
    scalar = {"entity_id", "entity_type", "org_id", "name", "status", "owner_id", "risk_score", "quantity",
              "created_at", "due_date"}
    df = spark.read.parquet(f"{folder}/engagements.parquet")
    text = {c: [r[c] for r in df.select(F.col(c).cast("string").alias(c)).collect()] for c in scalar}
    groups: dict = {}
    for p in preds:
        if p.table_name != "engagements" or p.column_name.lower() not in scalar:
            continue
        groups.setdefault((p.query_alias, p.column_name), []).append(p)
    want = []
    for (alias, column), ps in groups.items():
        stored = [v for v in text[column.lower()] if v is not None]
        reached = any(
            (p.literal.upper() in {v.upper() for v in stored}) if p.wrapped else (p.literal in stored) for p in ps
        )
        if not reached:
            wrapped = any(p.wrapped for p in ps)
            low = min(stored, key=lambda v: v.encode()) if stored else None
            want.append((alias, column, low.upper() if wrapped and low else low))
    assert records is not None
    assert got == sorted(want)

"""Reads governed by tag and native policies: outcomes, errors and filtered rows."""

from __future__ import annotations

import os
import shutil

import pytest

from tests.helpers import diff, duck, rows_of_spark, rows_of_sql
from veil.operators import policy, policy_read as pr
from veil.operators.grants import live_role_grants

_CHOSEN = "chosen AS (\n  SELECT coalesce(min(principal) FILTER (WHERE mode = 'RBAC_ABAC' AND root = 'Engagement'), min(principal)) AS principal\n  FROM contexts\n)"


def _for_principal(sql: str, principal: str) -> str:
    assert _CHOSEN in sql
    return sql.replace(_CHOSEN, f"chosen AS (SELECT '{principal}' AS principal)")


@pytest.fixture(scope="module", params=["small", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def _disabled_principal(con):
    from veil.operators.access_sql import with_access

    row = con.execute(with_access("SELECT min(principal) FROM contexts WHERE mode = 'DISABLE'")).fetchall()[0][0]
    return row


@pytest.mark.parametrize("who", ["default", "disabled"])
def test_governed_union_matches_reference_sql(spark, folder, who):
    con = duck(folder)
    principal = None if who == "default" else _disabled_principal(con)
    if who == "disabled" and principal is None:
        pytest.skip("no DISABLE context in these tables")
    sql = pr.GOVERNED_UNION_SQL if principal is None else _for_principal(pr.GOVERNED_UNION_SQL, principal)
    problem = diff(rows_of_spark(pr.governed_union(spark, folder, principal)), rows_of_sql(con, sql))
    assert problem is None, problem


def test_governed_big_scan_matches_reference_sql(spark, folder):
    problem = diff(rows_of_spark(pr.governed_big_scan(spark, folder)), rows_of_sql(duck(folder), pr.GOVERNED_BIG_SCAN_SQL))
    assert problem is None, problem


def test_summary_follows_the_policy_report(spark, folder):
    report = {r.table_name: r for r in policy.effective_policy_report(spark, folder).collect()}
    summary = {r.table_name: r for r in pr.policy_read_summary(spark, folder).collect()}
    for table, r in summary.items():
        expected = report[table].outcome if table in report else "open"
        assert r.outcome == expected
        if expected == "error":
            assert r.error_class == report[table].error_class and r.visible_rows is None
        elif not os.path.exists(f"{folder}/{table}.parquet"):
            assert r.rows is None and r.visible_rows is None
        else:
            assert r.error_class is None and 0 <= r.visible_rows <= r.rows


def test_native_policy_is_its_predicate(spark, folder):
    summary = {r.table_name: r for r in pr.policy_read_summary(spark, folder).collect()}
    region = summary.get("region")
    if region is None or region.outcome != "filtered":
        pytest.skip("region is not filtered by a native policy here")
    want = duck(folder).execute("SELECT count(*) FROM read_parquet('" + folder + "/region.parquet') WHERE r_regionkey >= 2").fetchall()[0][0]
    assert region.visible_rows == want


def test_error_outcome_raises(spark, folder):
    report = [r for r in policy.effective_policy_report(spark, folder).collect() if r.outcome == "error"]
    if not report:
        pytest.skip("no failing read here")
    with pytest.raises(pr.PolicyReadError) as err:
        pr.governed_table(spark, folder, report[0].table_name)
    assert err.value.error_class == report[0].error_class


def test_type_coercion_counts_failed_values(spark, folder):
    rows = pr.policy_type_coercion(spark, folder).collect()
    assert rows
    con = duck(folder)
    for r in rows:
        if r.conversion in ("missing_table", "missing_column"):
            continue
        want = {"string": "VARCHAR", "double": "DOUBLE"}[r.compared_as]
        n = con.execute(
            f'SELECT count(*) FROM {r.table_name} WHERE "{r.column_name}" IS NOT NULL '
            f'AND TRY_CAST("{r.column_name}" AS {want}) IS NULL'
        ).fetchall()[0][0]
        assert r.failed_values == n, (r.table_name, r.column_name)
        assert (r.conversion == "none") == (r.column_type == r.compared_as)


@pytest.fixture(scope="module")
def own_folder(spark, small, tmp_path_factory):
    """The small tables with a made-up table and policies of its own, under which some rows are visible and some hidden."""
    folder = str(tmp_path_factory.mktemp("policies"))
    for name in ("tag_keys", "group_members", "role_grants", "org_units", "engagements"):
        shutil.copyfile(f"{small}/{name}.parquet", f"{folder}/{name}.parquet")
    live = live_role_grants(spark.read.parquet(f"{small}/role_grants.parquet")).agg({"grant_id": "min"}).first()[0]
    claim = '{"tenant": 1, "user": "u1", "org": "o1", "mode": "ABAC", "root": "Part", "permissions": []}'
    claims = spark.createDataFrame([("p1", claim, False)], "principal string, claim string, is_deleted boolean")
    claims.selectExpr("*", "timestamp_ntz'2025-01-01 00:00:00' AS updated_at").write.parquet(f"{folder}/user_claims.parquet")
    feed = spark.read.parquet(f"{small}/subject_grants.parquet")
    granted = {"grant_id": str(live), "entity_id": "'7'", "subject_id": "'u1'", "subject_type": "'USER_ID'", "object_type": "'Part'",
               "is_deleted": "false"}
    columns = [f"CAST({granted.get(c, c)} AS {t}) AS {c}" for c, t in feed.dtypes]
    feed.limit(1).selectExpr(*columns).write.parquet(f"{folder}/subject_grants.parquet")
    parts = spark.createDataFrame([(5, "Part", 5.0), (7, "Part", 7.0), (9, "Part", 9.0)], "id long, kind string, size double")
    tags, policies = [], []
    everyone, no_tag = ["account users"], (None, None)

    def add(table, function, args, declared, mechanism="TAG_POLICY", columns=("id", "kind", "size"), to=everyone):
        parts.write.parquet(f"{folder}/{table}.parquet")
        keys = {"id": ("entity_id", None), "kind": ("object_type", "Part"), "size": ("threshold", "LineItem")}
        tags.extend((table, c, *keys[c]) for c in columns)
        policies.append((len(policies) + 1, table, "TABLE", table, function, to, [], declared, mechanism, args))

    by_id, as_part, anywhere = ("id", "entity_id", None, None), ("type", *no_tag, "Part"), ("org", *no_tag, "100")
    add("literals", "row_filter", [by_id, as_part, anywhere], 3)
    add("typed", "row_filter_typed", [by_id, ("type", "object_type", None, None), anywhere], 3)
    add("thresholds", "threshold_filter", [("value", "threshold", "LineItem", None), as_part], 2)
    add("natives", "size < 6", [], 0, "NATIVE")
    add("short", "row_filter", [by_id, as_part], 3)
    add("double", "row_filter", [by_id, as_part, anywhere], 3)
    tags.append(("double", "size", "entity_id", None))
    add("twice", "row_filter", [by_id, as_part, anywhere], 3)
    policies.append((90, "second", "TABLE", "twice", "row_filter", everyone, [], 3, "TAG_POLICY", [by_id, as_part, anywhere]))
    schema = spark.read.parquet(f"{small}/access_policies.parquet").schema
    spark.createDataFrame(policies, schema).write.parquet(f"{folder}/access_policies.parquet")
    spark.createDataFrame(tags, "table_name string, column_name string, tag_key string, tag_value string").write.parquet(
        f"{folder}/column_tags.parquet"
    )
    return folder


@pytest.mark.parametrize(
    "table, visible", [("literals", [7]), ("typed", [7]), ("thresholds", [7, 9]), ("natives", [5])]
)
def test_governed_reads_hide_some_rows(spark, own_folder, table, visible):
    assert sorted(r.id for r in pr.governed_table(spark, own_folder, table, "p1").collect()) == visible


def test_a_time_is_compared_as_the_declared_date(spark, own_folder, tmp_path):
    """Of twenty days from 2 January on, nine lie before the 11th; the column holds times, the parameter is a date."""
    days = spark.range(1, 21).selectExpr("id", "timestamp_ntz'2020-01-01 15:00:00' + make_dt_interval(id) AS at")
    registry = policy.PolicyRegistry(spark, own_folder, "p1")
    policies = [(1, "days", "TABLE", "days", "before_day", ["account users"], [], 1, "TAG_POLICY", [("day", "threshold", None, None)])]
    changed = policy.PolicyRegistry(
        spark, own_folder, "p1", policies=spark.createDataFrame(policies, registry.policies.schema),
        tags=spark.createDataFrame([("days", "at", "threshold", "LineItem")], registry.tags.schema),
    )
    functions = {"before_day": pr.FilterFunction((("d", "date"),), "d < DATE'2020-01-11'")}
    seen = pr.governed_table(spark, own_folder, "days", registry=changed, data=days, functions=functions)
    assert sorted(r.id for r in seen.collect()) == list(range(1, 10)) and seen.columns == ["id", "at"]


@pytest.mark.parametrize(
    "table, error", [("short", "WRONG_ARGUMENT_COUNT"), ("double", "AMBIGUOUS_BINDING"), ("twice", "MULTIPLE_ROW_FILTERS")]
)
def test_each_policy_error_stops_the_read(spark, own_folder, table, error):
    with pytest.raises(pr.PolicyReadError) as raised:
        pr.governed_table(spark, own_folder, table, "p1").collect()
    assert raised.value.error_class == error


def test_a_schema_policy_is_never_skipped(spark, small):
    """A table's own policy and the schema-wide one conflict, so the read fails instead of returning rows."""
    with pytest.raises(pr.PolicyReadError):
        pr.governed_table(spark, small, "customer")
    summary = {r.table_name: r for r in pr.policy_read_summary(spark, small).collect()}
    assert summary["customer"].visible_rows is None
    assert "conversations" in summary

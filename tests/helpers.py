"""Comparing a Spark result with reference SQL run by DuckDB over the same parquet tables."""

from __future__ import annotations

import datetime
import decimal
import os

import duckdb

TABLES = (
    "role_grants grant_perms subject_grants group_members org_units user_claims engagements query_log "
    "tag_keys column_tags access_policies column_profile customer orders lineitem part supplier nation "
    "region events entity_links policy_changes tag_changes"
).split()


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck(source: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(source, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if hasattr(v, "asDict"):  # a struct, which DuckDB returns as a dict
        v = v.asDict()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((norm(k), norm(x)) for k, x in v.items()))
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(norm(v) for v in r) for r in df.collect()]


def rows_of_sql(con, sql: str) -> list[tuple]:
    return [tuple(norm(v) for v in r) for r in con.execute(sql).fetchall()]


def diff(spark_rows, sql_rows, ordered=False) -> str | None:
    if ordered:
        if spark_rows == sql_rows:
            return None
    else:
        a = sorted(spark_rows, key=repr)
        b = sorted(sql_rows, key=repr)
        if a == b:
            return None
        spark_rows, sql_rows = a, b
    only_spark = [r for r in spark_rows if r not in set(sql_rows)][:3]
    only_sql = [r for r in sql_rows if r not in set(spark_rows)][:3]
    return (
        f"spark {len(spark_rows)} rows, sql {len(sql_rows)} rows; "
        f"only in spark: {only_spark}; only in sql: {only_sql}"
    )

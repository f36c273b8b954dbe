"""Comparison helpers: run check queries in DuckDB over the same Parquet
tables and compare with a Spark result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

FLEET_TABLES = [
    "fleet_servers", "config_observations", "database_observations", "file_observations",
    "backup_history", "backup_run_marks", "folder_listing", "errorlog_lines", "index_stats",
    "principals", "agent_schedules", "admin_config", "index_maintenance", "checkdb_lines",
    "sizing_requests", "server_details",
]

NOW = dt.datetime(2026, 12, 1)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in [*FLEET_TABLES, "events"]:
        path = os.path.join(root, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v, digits=6):
    if isinstance(v, (bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    return v


def rows_of(df, columns=None):
    cols = columns or df.columns
    return Counter(tuple(norm(r[c]) for c in cols) for r in df.select(*cols).collect())


def sql_rows(root, sql, columns, now=NOW):
    con = duck(root)
    rel = con.execute(sql.replace("{now}", now.strftime("%Y-%m-%d %H:%M:%S")))
    names = [d[0] for d in rel.description]
    idx = [names.index(c) for c in columns]
    return Counter(tuple(norm(r[i]) for i in idx) for r in rel.fetchall())


def assert_same(df, root, sql, columns=None, now=NOW):
    cols = columns or df.columns
    got = rows_of(df, cols)
    want = sql_rows(root, sql, cols, now)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} missing, {sum(extra.values())} extra;\n"
        f"missing e.g. {list(missing)[:3]}\nextra e.g. {list(extra)[:3]}")
    return sum(got.values())

"""Compare a Spark result with DuckDB SQL over the same source tables, as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ("log_messages", "landed_messages", "alerts_bruteforce", "alerts_portscan", "alerts_sqli")


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def _utf8_replace(value):
    return None if value is None else bytes(value).decode("utf-8", "replace")


def duck_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.create_function("utf8_replace", _utf8_replace, ["BLOB"], "VARCHAR",
                        null_handling="special")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    cols = [c for c in rel.columns]
    return cols, [tuple(_norm(v) for v in r) for r in rel.fetchall()]


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(_norm(v) for v in r) for r in df.collect()]


def compare(df, root: str, sql: str) -> tuple[bool, str]:
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck_rows(root, sql)
    if s_cols != d_cols:
        return False, f"columns differ: spark {s_cols} duckdb {d_cols}"
    cs, cd = Counter(s_rows), Counter(d_rows)
    if cs == cd:
        return True, f"{len(s_rows)} rows equal"
    only_s = list((cs - cd).elements())[:5]
    only_d = list((cd - cs).elements())[:5]
    return False, (f"spark {len(s_rows)} rows, duckdb {len(d_rows)} rows\n"
                   f"only in spark: {only_s}\nonly in duckdb: {only_d}")

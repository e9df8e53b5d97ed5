"""Row-set comparison of a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

TABLE_NAMES = [
    "bodies", "fetches", "landing_records", "processed_records", "objects",
    "result_pages", "run_log", "run_requests",
]


def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


def duck_rows(data_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLE_NAMES:
        path = f"{data_dir}/{t}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rows = con.execute(sql).fetchall()
    con.close()
    return rows


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def spark_rows(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def diff(spark_result: list[tuple], duck_result: list[tuple], limit: int = 10) -> str:
    a = Counter(tuple(_norm(x) for x in r) for r in spark_result)
    b = Counter(tuple(_norm(x) for x in r) for r in duck_result)
    only_a, only_b = a - b, b - a
    if not only_a and not only_b:
        return ""
    lines = [f"spark rows {sum(a.values())}, duckdb rows {sum(b.values())}"]
    lines += [f"  spark only: {r}" for r in list(only_a)[:limit]]
    lines += [f"  duckdb only: {r}" for r in list(only_b)[:limit]]
    return "\n".join(lines)

"""Helpers to compare a Spark report with DuckDB running the report's reference SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

TABLES = (
    "stay_ledger", "non_stay_ledger", "stay_receipts", "non_stay_receipts", "stay_on_account",
    "non_stay_on_account", "client_list", "client_aliases", "blocked_bookings",
)


def duckdb_rows(sql: str, source_dir: str) -> tuple[list[str], list[tuple]]:
    import duckdb

    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    rel = con.sql(sql)
    cols = [c for c in rel.columns]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return ("n", round(float(v), 2))
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("n", round(v, 6))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("n", float(v))
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    return ("s", v)


def multiset(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def diff_report(spark_cols, spark_rows, duck_cols, duck_rows, limit: int = 5) -> str:
    """Empty when both sides hold the same rows (order ignored), else a short description."""
    if list(spark_cols) != list(duck_cols):
        return f"columns differ: spark={spark_cols} duckdb={duck_cols}"
    a, b = multiset(spark_rows), multiset(duck_rows)
    if a == b:
        return ""
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return f"rows differ: spark={sum(a.values())} duckdb={sum(b.values())}\n only spark: {only_a}\n only duckdb: {only_b}"

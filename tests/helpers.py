"""Comparison of Spark results with DuckDB reference SQL over the same tables."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

TABLES = (
    "tx_daily",
    "deny_contracts",
    "receipt_actions",
    "bucket_objects",
    "wallet_tags",
    "job_settings",
    "app_daily",
)


def data_root(scale: str) -> str:
    """Folder of one scale (``sf0.001``, ``sf0.01``, ``sf0.1`` or ``odd``)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck_rows(sql: str, root: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(value, digits):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, digits) if digits is not None else value
    if hasattr(value, "tzinfo") and getattr(value, "tzinfo", None) is not None:
        return value.replace(tzinfo=None)
    return value


def same_rows(spark_rows, duck, digits: int | None = None) -> tuple[bool, str]:
    """Multiset equality of two row lists, doubles optionally rounded."""
    a = Counter(tuple(_norm(v, digits) for v in r) for r in spark_rows)
    b = Counter(tuple(_norm(v, digits) for v in r) for r in duck)
    if a == b:
        return True, ""
    only_a = list((a - b).items())[:5]
    only_b = list((b - a).items())[:5]
    return False, f"spark {sum(a.values())} rows, duckdb {sum(b.values())}; spark only {only_a}; duckdb only {only_b}"

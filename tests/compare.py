"""Comparing a Spark result with the DuckDB reference SQL over the same tables."""

from __future__ import annotations

import math
from decimal import Decimal

import duckdb

SOURCE_TABLES = ("search_snapshot", "listing_identity", "detail_project", "crawl_run")


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the three raw sources registered as views."""
    con = duckdb.connect()
    for name in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalise(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def diff_rows(spark_rows, ref_rows, limit: int = 5) -> str:
    """Empty when both multisets are equal; else a short description of the difference."""
    a, b = normalise(spark_rows), normalise(ref_rows)
    if a == b:
        return ""
    sa, sb = set(a), set(b)
    only_a = [r for r in a if r not in sb][:limit]
    only_b = [r for r in b if r not in sa][:limit]
    return (f"spark {len(a)} rows, reference {len(b)} rows\n"
            f"only in spark: {only_a}\nonly in reference: {only_b}")


def compare_ordered(spark_rows, ref_rows) -> str:
    """Empty when both row lists are equal in order."""
    a = [tuple(_norm(v) for v in r) for r in spark_rows]
    b = [tuple(_norm(v) for v in r) for r in ref_rows]
    if a == b:
        return ""
    for i, (x, y) in enumerate(zip(a, b)):
        if x != y:
            return f"first difference at row {i}: spark {x} reference {y}"
    return f"spark {len(a)} rows, reference {len(b)} rows"

"""Compare a Spark result with a DuckDB reference query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ["enterprises", "user_times", "product_page_views", "product_view_log", "view_cells", "activity_cells"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v, places: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, places) + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dict):
        return tuple(_norm(x, places) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x, places) for x in v)
    return v


def compare(spark_rows, duck_rows, places: int = 6):
    """Return a few differences (empty when equal as multisets after rounding).

    Rows are normalised (doubles rounded, arrays and structs as tuples) and counted, so the
    comparison is linear in the number of rows.
    """
    a = Counter(tuple(_norm(v, places) for v in r) for r in spark_rows)
    b = Counter(tuple(_norm(v, places) for v in r) for r in duck_rows)
    if a == b:
        return []
    only_spark = list((a - b).items())[:3]
    only_duck = list((b - a).items())[:3]
    return [f"spark {sum(a.values())} rows, duckdb {sum(b.values())} rows",
            f"only in spark: {only_spark}", f"only in duckdb: {only_duck}"]

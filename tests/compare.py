"""Compare a Spark result with a DuckDB reference statement as multisets of rows."""

from __future__ import annotations

import math

import duckdb

TABLES = ("registry_persons", "family_points", "point_fixes", "settlement_outlines")


def duckdb_connection(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v, places: int):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, str(v))
    if isinstance(v, float):
        if math.isnan(v):
            return (2, "nan")
        if math.isinf(v):
            return (2, str(v))
        return (3, round(v, places))
    if isinstance(v, int):
        return (3, float(v))
    if isinstance(v, dict):
        return (4, tuple(_norm(x, places) for x in v.values()))
    if hasattr(v, "asDict"):
        return (4, tuple(_norm(x, places) for x in v.asDict().values()))
    if isinstance(v, (list, tuple)):
        return (5, tuple(_norm(x, places) for x in v))
    return (6, str(v))


def normalized_rows(rows, places: int = 7):
    return sorted(tuple(_norm(v, places) for v in r) for r in rows)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def duckdb_rows(con, sql: str):
    return con.execute(sql).fetchall()


def diff(spark_side, duck_side, places: int = 7, show: int = 5) -> str:
    """Empty string when equal, else a short description of the difference."""
    a = normalized_rows(spark_side, places)
    b = normalized_rows(duck_side, places)
    if a == b:
        return ""
    from collections import Counter

    ca, cb = Counter(a), Counter(b)
    only_a = list((ca - cb).elements())[:show]
    only_b = list((cb - ca).elements())[:show]
    return f"rows {len(a)} vs {len(b)}; only in spark: {only_a}; only in reference: {only_b}"

"""Run reference SQL in DuckDB over the same Parquet tables and compare with a Spark result."""

from __future__ import annotations

import math
from collections import Counter
from datetime import date, datetime, timezone
from decimal import Decimal

import duckdb

from reelpulse.sources.tables import CINEMA_TABLES


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in CINEMA_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, date):
        return v
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def spark_rows(df) -> list[tuple]:
    return [tuple(norm(x) for x in r) for r in df.collect()]


def duck_rows(con, sql: str) -> list[tuple]:
    return [tuple(norm(x) for x in r) for r in con.sql(sql).fetchall()]


def diff(spark_df, con, sql: str, ordered: bool = False) -> str | None:
    """None when equal; otherwise a short description of the difference."""
    a, b = spark_rows(spark_df), duck_rows(con, sql)
    if ordered:
        if a == b:
            return None
        return f"ordered rows differ: spark {len(a)} duckdb {len(b)}; first spark {a[:2]} duck {b[:2]}"
    ca, cb = Counter(a), Counter(b)
    if ca == cb:
        return None
    only_a = list((ca - cb).elements())[:3]
    only_b = list((cb - ca).elements())[:3]
    return f"spark {len(a)} rows, duckdb {len(b)} rows; only spark {only_a}; only duckdb {only_b}"


def diff_frames(a, b) -> str | None:
    """None when two Spark frames hold the same multiset of rows (columns matched by name)."""
    cols = a.columns
    ra = Counter(tuple(norm(x) for x in r) for r in a.collect())
    rb = Counter(tuple(norm(x) for x in r) for r in b.select(*cols).collect())
    if ra == rb:
        return None
    return (f"{sum(ra.values())} vs {sum(rb.values())} rows; only left {list((ra - rb).elements())[:2]}; "
            f"only right {list((rb - ra).elements())[:2]}")

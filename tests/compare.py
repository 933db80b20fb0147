"""Helpers comparing a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

CATALOGUE_TABLES = (
    "detail_responses", "page_responses", "list_snapshots", "source_registry", "id_exports", "id_history",
    "movie_details", "details_silver", "movie_dim", "movie_facts", "popular_history",
)


def data_dir(scale: str) -> str:
    """Folder of one scale of the test tables (``TEST_DATA_DIR`` must be set)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in CATALOGUE_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con.execute(sql).fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return ("f", "nan")
        return ("f", float(f"{f:.9g}"))
    if isinstance(v, int):
        return ("f", float(f"{float(v):.9g}")) if abs(v) > 2**53 else ("f", float(v))
    return ("s", str(v))


def normalise(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, x if x is not None else ("", "")) for x in r))


def diff(spark_rows, sql_rows, limit: int = 5) -> str:
    """Empty when equal as multisets, else a short description of the difference."""
    a, b = normalise(spark_rows), normalise(sql_rows)
    if a == b:
        return ""
    from collections import Counter

    ca, cb = Counter(a), Counter(b)
    only_a = list((ca - cb).elements())[:limit]
    only_b = list((cb - ca).elements())[:limit]
    return f"spark {len(a)} rows, sql {len(b)} rows\n only spark: {only_a}\n only sql: {only_b}"

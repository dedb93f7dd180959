"""Run a job's SQL statement with DuckDB over Parquet tables and compare it with a Spark result.

Rows are compared as multisets after normalising values: decimals by value,
timestamps as UTC instants, binary as bytes and structs as tuples.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from pathlib import Path

TABLES = ("topic_messages", "landing_files", "gold_transaction_lines", "gold_user_events")


def duckdb_rows(sql: str, tables: str) -> tuple[list[str], list[tuple]]:
    """Column names and rows of ``sql`` run by DuckDB over the Parquet tables in ``tables``."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = Path(tables) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def normalise(value, naive_is_local: bool = False):
    """A comparable form of ``value``.

    PySpark returns timestamps as naive datetimes in the Python process's local
    zone (``naive_is_local``); DuckDB returns zone-aware ones.  Both become
    naive UTC.
    """
    if isinstance(value, Decimal):
        return ("dec", value.normalize() if value == value else str(value))
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None or naive_is_local:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", value)
    if isinstance(value, (bytes, bytearray, memoryview)):
        return ("bin", bytes(value))
    if isinstance(value, dict):
        return tuple(normalise(v, naive_is_local) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v, naive_is_local) for v in value)
    if hasattr(value, "asDict"):
        return tuple(normalise(v, naive_is_local) for v in value)
    if isinstance(value, float):
        return ("f", round(value, 6))
    return value


def spark_rows(df) -> list[tuple]:
    """The rows of ``df`` in comparable form."""
    return [tuple(normalise(v, naive_is_local=True) for v in row) for row in df.collect()]


def diff(spark_result, sql: str, tables: str, limit: int = 5) -> str | None:
    """``None`` when ``spark_result`` equals the SQL's result, else a short description."""
    cols, rows = duckdb_rows(sql, tables)
    expected = sorted((tuple(normalise(v) for v in r) for r in rows), key=repr)
    got = sorted(spark_rows(spark_result), key=repr)
    if list(spark_result.columns) != cols:
        return f"columns differ: spark {spark_result.columns} vs sql {cols}"
    if got == expected:
        return None
    missing = [r for r in expected if r not in got][:limit]
    extra = [r for r in got if r not in expected][:limit]
    return f"rows differ: spark {len(got)} vs sql {len(expected)}; missing {missing}; extra {extra}"

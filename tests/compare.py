"""Helpers to compare Spark results with DuckDB results as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

PROJECT_TABLES = ["equipment", "users", "predictions", "alerts", "maintenance_logs", "condition_labels",
                  "reading_batches", "equipment_requests", "maintenance_requests", "user_requests", "patches",
                  "deletions"]


def duckdb_rows(source: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in PROJECT_TABLES:
        path = os.path.join(source, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def normalise(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, normalise(v)) for k, v in value.items()))
    if hasattr(value, "asDict"):
        return tuple(normalise(v) for v in value)
    return value


def as_multiset(rows) -> list:
    return sorted((tuple(normalise(v) for v in row) for row in rows), key=repr)


def same_values(one, two) -> bool:
    """Equal, or doubles that were rounded to either side of a tie."""
    if isinstance(one, tuple) and isinstance(two, tuple):
        return len(one) == len(two) and all(map(same_values, one, two))
    return one == two or (isinstance(one, float) and isinstance(two, float) and abs(one - two) < 1.5e-9)


def assert_same_rows(spark_df, source: str, sql: str) -> None:
    cols, expected = duckdb_rows(source, sql)
    assert spark_df.columns == cols, (spark_df.columns, cols)
    got = as_multiset(spark_df.collect())
    want = as_multiset(expected)
    assert len(got) == len(want), (len(got), len(want))
    mismatches = [(g, w) for g, w in zip(got, want) if not same_values(g, w)]
    assert not mismatches, mismatches[:3]

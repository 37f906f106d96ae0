"""Helpers for the tests: data folders, row normalisation, DuckDB reference runs."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter
from pathlib import Path

from ledgerlift.schemas import TABLE_SCHEMAS


def data_dir(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def normalize(value):
    """Plain comparable Python values: Rows/dicts become tuples, floats are rounded."""
    if hasattr(value, "asDict"):
        return tuple(normalize(v) for v in value)
    if isinstance(value, dict):
        return tuple(normalize(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def rows_of(df) -> Counter:
    return Counter(tuple(normalize(v) for v in row) for row in df.collect())


def duckdb_rows(root: str, sql: str) -> tuple[list[str], Counter]:
    import duckdb

    con = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(root) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return columns, Counter(tuple(normalize(v) for v in row) for row in cur.fetchall())


def assert_same_rows(actual: Counter, expected: Counter, limit: int = 5):
    missing = expected - actual
    extra = actual - expected
    assert not missing and not extra, (
        f"{sum(missing.values())} expected rows missing, e.g. {list(missing)[:limit]}; "
        f"{sum(extra.values())} unexpected rows, e.g. {list(extra)[:limit]}")

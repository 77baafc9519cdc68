"""Compare a Spark result with a DuckDB statement, or with another Spark result."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ("sensors", "weather_readings", "traffic_events", "city_zones")
REL_TOL = 1e-9


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _key(row):
    """Sort key: exact columns first, then floats rounded coarsely."""
    exact = tuple((0, "") if v is None else (1, str(v)) for v in row if not isinstance(v, float))
    approx = tuple(round(v, 4) for v in row if isinstance(v, float))
    return exact, approx


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=REL_TOL, abs_tol=1e-12)
    return a == b


def _rows(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def rows_of_spark(df) -> list[tuple]:
    return _rows(df.collect())


def rows_of_sql(con, sql: str) -> list[tuple]:
    return _rows(con.execute(sql).fetchall())


def assert_rows_match(got: list[tuple], want: list[tuple]) -> None:
    """Same multiset of rows; floats equal within a relative 1e-9."""
    if len(got) == len(want) and all(
        len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b)) for a, b in zip(got, want)
    ):
        return
    g, w = Counter(got), Counter(want)
    missing, extra = w - g, g - w
    raise AssertionError(
        f"{len(got)} rows vs {len(want)} wanted; {sum(missing.values())} missing, "
        f"e.g. {list(missing)[:3]}; {sum(extra.values())} extra, e.g. {list(extra)[:3]}"
    )


def assert_same_rows(df, con, sql: str) -> None:
    """Same columns (by name) and the same multiset of rows as the statement."""
    cols = [d[0] for d in con.execute(f"SELECT * FROM ({sql}) LIMIT 0").description]
    assert df.columns == cols, (df.columns, cols)
    assert_rows_match(rows_of_spark(df), rows_of_sql(con, sql))

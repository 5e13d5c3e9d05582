"""Compare a Spark result with a DuckDB query of the expected result, row for row."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = ("pnl_facts", "pnl_messages", "pnl_lines", "drilldown_requests")


def duck(folder: str, sql: str, views: dict | None = None) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    for name, frame in (views or {}).items():
        con.register(name, frame)
    return con.execute(sql).df()


def _as_datetime(value):
    if not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    return value.replace(tzinfo=None)


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float) and math.isnan(value):
        return "NaN"
    if isinstance(value, pd.Timestamp):
        value = value.tz_convert("UTC").tz_localize(None) if value.tzinfo else value
        return value.to_pydatetime()
    if hasattr(value, "tolist") and not isinstance(value, (str, bytes)):
        return tuple(_norm(v) for v in value.tolist())
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if value is pd.NaT:
        return None
    return value


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(None if (not isinstance(v, (list, tuple)) and pd.isna(v) is True
                                  and not (isinstance(v, float) and math.isnan(v)))
                         else _norm(v) for v in rec))
    return out


def _close(a, b, rel: float) -> bool:
    if isinstance(a, dt.date) and isinstance(b, dt.date):
        return _as_datetime(a) == _as_datetime(b)
    if isinstance(a, float) or isinstance(b, float):
        if a == "NaN" or b == "NaN":
            return a == b
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-6)
    if hasattr(a, "tzinfo") and hasattr(b, "tzinfo"):
        return a.replace(tzinfo=None) == b.replace(tzinfo=None)
    return a == b


def assert_same(spark_df, expected: pd.DataFrame, key: list[str] | None = None,
                rel: float = 1e-9) -> None:
    """Same columns and the same multiset of rows (doubles within ``rel``)."""
    columns = list(spark_df.columns)
    assert sorted(columns) == sorted(expected.columns), (columns, list(expected.columns))
    got_pd = spark_df.toPandas()
    got = rows_of(got_pd, columns)
    want = rows_of(expected, columns)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"

    def sort_key(row):
        return tuple((v is None, str(v)) for v in row) if key is None else tuple(
            (row[columns.index(k)] is None, str(row[columns.index(k)])) for k in key)

    got.sort(key=sort_key)
    want.sort(key=sort_key)
    for g, w in zip(got, want):
        assert len(g) == len(w)
        for c, a, b in zip(columns, g, w):
            assert _close(a, b, rel), f"column {c}: {a!r} != {b!r} in {g} vs {w}"

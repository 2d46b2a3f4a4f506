"""Helpers for comparing a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = ["bronze_rows", "landing_lines", "forecast_responses", "station_lists", "pollutants"]


def data_dir(scale: str) -> str:
    """Folder of one scale of the test tables, under ``$TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(tables: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    table = con.execute(sql).to_arrow_table()
    return pd.DataFrame(table.to_pylist(), columns=table.column_names)


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "NaN")
        if math.isinf(v):
            return (1, str(v))
        return (2, float(f"{v:.6g}"), v)
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return (3, ts.isoformat())
    if isinstance(v, dt.date):
        return (4, v.isoformat())
    if isinstance(v, (list, tuple)) or hasattr(v, "tolist"):
        return (5, tuple(_norm(x) for x in list(v)))
    if isinstance(v, (bool,)):
        return (6, bool(v))
    if isinstance(v, (int,)) or hasattr(v, "item"):
        x = v.item() if hasattr(v, "item") else v
        if isinstance(x, float):
            return _norm(x)
        if isinstance(x, bool):
            return (6, x)
        return (2, float(f"{float(x):.6g}"), float(x))
    if isinstance(v, dict):
        return (7, tuple(sorted((k, _norm(x)) for k, x in v.items())))
    return (8, str(v))


def _cell(v):
    try:
        if v is pd.NaT or (not isinstance(v, (list, tuple, dict, str)) and not hasattr(v, "tolist") and pd.isna(v)):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(_cell(v)) for v in rec))
    return sorted(out)


def spark_rows(sdf) -> pd.DataFrame:
    return pd.DataFrame([r.asDict(recursive=True) for r in sdf.collect()], columns=sdf.columns)


def assert_same(sdf, tables: str, sql: str) -> None:
    """The Spark DataFrame holds the same multiset of rows as the DuckDB statement."""
    got = spark_rows(sdf)
    want = duck(tables, sql)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    a, b = rows(got, list(got.columns)), rows(want, list(want.columns))
    assert len(a) == len(b), (len(a), len(b))
    diff = [(x, y) for x, y in zip(a, b) if not _close(x, y)]
    assert not diff, diff[:3]


def _close(x, y) -> bool:
    """Equal rows, with doubles compared to a relative tolerance of 1e-9."""
    if isinstance(x, tuple) and isinstance(y, tuple):
        if len(x) == 3 and len(y) == 3 and x[0] == 2 == y[0] and isinstance(x[2], float) and isinstance(y[2], float):
            return math.isclose(x[2], y[2], rel_tol=1e-9, abs_tol=1e-12)
        return len(x) == len(y) and all(_close(p, q) for p, q in zip(x, y))
    return x == y

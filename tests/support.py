"""Helpers shared by the tests: DuckDB views over a data folder and a
tolerant comparison of two result sets."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections.abc import Sequence

import duckdb
import pandas as pd

from tickerlake.schemas import INPUTS


def data_dir(scale: str) -> str:
    """Folder of one scale below ``TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in INPUTS:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if value is None:
        return None
    if hasattr(value, "asDict"):
        return {k: _norm(v) for k, v in sorted(value.asDict(recursive=False).items())}
    if isinstance(value, float) and math.isnan(value):
        return None
    if hasattr(value, "tolist") and not isinstance(value, (str, bytes)):
        value = value.tolist()
    if isinstance(value, dict):
        return {k: _norm(v) for k, v in sorted(value.items())}
    if isinstance(value, (list, tuple)):
        if value and isinstance(value[0], tuple) and len(value[0]) == 2 and all(isinstance(v, tuple) for v in value):
            return {k: _norm(v) for k, v in sorted(value)}
        return [_norm(v) for v in value]
    if isinstance(value, pd.Timestamp):
        value = value.to_pydatetime()
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, dt.date):
        return value
    if hasattr(value, "item"):
        return value.item()
    return value


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return a == b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(_close(a[k], b[k], rel, abs_) for k in a)
    return a == b


def _sort_key(row):
    return tuple((v is None, str(v)) for v in row)


def rows_of(records: Sequence[Sequence]) -> list[list]:
    return [[_norm(v) for v in r] for r in records]


def assert_same(spark_rows, duck_rows, columns, ordered=False, rel=1e-9, abs_=1e-9):
    """Compare two row lists as multisets (or in order), floats with tolerance."""
    left, right = rows_of(spark_rows), rows_of(duck_rows)
    assert len(left) == len(right), f"row counts differ: spark {len(left)} vs sql {len(right)}"
    if not ordered:
        left, right = sorted(left, key=_sort_key), sorted(right, key=_sort_key)
    for i, (a, b) in enumerate(zip(left, right)):
        for col, x, y in zip(columns, a, b):
            assert _close(x, y, rel, abs_), f"row {i} column {col}: spark {x!r} vs sql {y!r}\n{a}\n{b}"


def compare_with_sql(df, sql: str, root: str, ordered=False, rel=1e-9, abs_=1e-9):
    con = duck(root)
    rel_ = con.sql(sql)
    sql_cols = [c for c in rel_.columns]
    assert sql_cols == df.columns, f"columns differ: spark {df.columns} vs sql {sql_cols}"
    expected = rel_.fetchall()
    got = [tuple(r) for r in df.collect()]
    assert_same(got, expected, df.columns, ordered=ordered, rel=rel, abs_=abs_)
    return len(got)

"""Compare a Spark result with a DuckDB result as multisets of rows.

Rows are ordered by their non-float columns, then floats are compared with a
tolerance (money sums differ in the last bits with summation order).
"""

from __future__ import annotations

import math
import os
from datetime import date, datetime

import duckdb
import numpy as np
import pandas as pd

TABLES = ["pos_lines", "export_files", "pos_categories", "grade_replies", "grade_labels"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duckdb_for(tables_dir: str):
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, date):
        return datetime(v.year, v.month, v.day)
    return v


def _rows(records, columns, float_cols):
    out = []
    for r in records:
        row = []
        for c in columns:
            v = _norm(r[c])
            if c not in float_cols and isinstance(v, float) and v.is_integer():
                v = int(v)
            row.append(v)
        out.append(tuple(row))
    return out


def _sort_key(row, float_idx):
    return tuple((0, "") if v is None else (1, repr(v)) for i, v in enumerate(row) if i not in float_idx)


def _close(a, b, rel, abs_tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def compare_frames(spark_df, expected: pd.DataFrame, rel=1e-9, abs_tol=1e-6, check_order=False):
    """Assert equal columns and equal rows; returns the number of rows compared."""
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    cols = list(got.columns)
    float_cols = {f.name for f in spark_df.schema.fields
                  if f.dataType.typeName() in ("double", "float")}
    g = _rows(got.to_dict("records"), cols, float_cols)
    e = _rows(expected.to_dict("records"), cols, float_cols)
    assert len(g) == len(e), f"row count {len(g)} != {len(e)}"
    float_idx = {i for i, c in enumerate(cols) if c in float_cols}
    if not check_order:
        g = sorted(g, key=lambda r: _sort_key(r, float_idx))
        e = sorted(e, key=lambda r: _sort_key(r, float_idx))
    for i, (a, b) in enumerate(zip(g, e)):
        for c, x, y in zip(cols, a, b):
            assert _close(x, y, rel, abs_tol), f"row {i} column {c}: {x!r} != {y!r}\n{a}\n{b}"
    return len(g)

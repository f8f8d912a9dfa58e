"""Comparison of a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ("trip_records", "feedback", "stops", "pois", "service_zones", "rasters",
          "pixels", "scenarios", "word_forms")


def duck(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, np.ndarray):
        v = v.tolist()
    if isinstance(v, dict):
        return tuple(_norm(x, digits) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v.asDict().values())
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            v = v.item()
        except (ValueError, AttributeError):
            pass
        if isinstance(v, float):
            return None if math.isnan(v) else round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    return v


def rows_of(records, columns, digits):
    out = []
    for r in records:
        out.append(tuple(_norm(r[c], digits) for c in columns))
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


def assert_same(df, sql: str, data_dir: str, digits: int = 6):
    """Assert the Spark DataFrame and the SQL give the same multiset of rows."""
    cols = df.columns
    got = rows_of([r.asDict() for r in df.collect()], cols, digits)
    exp_df = duck(sql, data_dir)
    assert list(exp_df.columns) == cols, (list(exp_df.columns), cols)
    exp = rows_of([{c: (None if not isinstance(v, (str, bytes, np.ndarray, list, tuple, dict))
                        and pd.isna(v) else v) for c, v in r.items()}
                   for r in exp_df.to_dict("records")], cols, digits)
    assert len(got) == len(exp), (len(got), len(exp))
    for g, e in zip(got, exp):
        assert _close(g, e, digits), (g, e)


def _close(a, b, digits):
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, digits) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return abs(float(a) - float(b)) <= 10 ** (-digits + 1) * max(1.0, abs(float(b)))
    if hasattr(a, "date") and hasattr(b, "date"):
        return pd.Timestamp(a) == pd.Timestamp(b)
    return a == b

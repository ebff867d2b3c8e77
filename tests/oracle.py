"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb
import numpy as np


def duckdb_frame(sql: str, data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float | np.floating):
        if math.isnan(v):
            return None
        return float(v)
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, np.integer | bool | np.bool_):
        return int(v)
    if isinstance(v, int):
        return v
    if hasattr(v, "to_pydatetime"):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        if v.time() == dt.time(0):
            return v.date().isoformat()
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((str(k), _norm(x)) for k, x in v.items()))
    if isinstance(v, list | tuple | np.ndarray):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def rows_of_pandas(pdf, columns):
    out = []
    for rec in pdf[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(x if not _isna(x) else None) for x in rec))
    return out


def _isna(x):
    try:
        return x is None or (isinstance(x, float) and math.isnan(x)) or x is np.nan or (
            not isinstance(x, list | tuple | np.ndarray | dict | str | bytes) and bool(
                __import__("pandas").isna(x)))
    except (TypeError, ValueError):
        return False


def spark_rows(df):
    cols = df.columns
    return [tuple(_norm(r[c]) for c in cols) for r in df.collect()]


def _key(row):
    return tuple((0, "") if x is None else (1, x) if isinstance(x, float) else (2, repr(x))
                 for x in row)


def _close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_rows_close(got_rows, exp_rows):
    got = sorted(got_rows, key=_key)
    exp = sorted(exp_rows, key=_key)
    assert len(got) == len(exp), f"{len(got)} rows, expected {len(exp)}"
    bad = [(g, e) for g, e in zip(got, exp) if not _close(g, e)]
    assert not bad, f"{len(bad)} rows differ; first {bad[:3]}"


def assert_same_rows(df, sql: str, data_dir: str, columns=None):
    expected_pdf = duckdb_frame(sql, data_dir)
    columns = columns or df.columns
    assert list(expected_pdf.columns) == list(columns), (list(expected_pdf.columns), columns)
    assert_rows_close(spark_rows(df.select(*columns)), rows_of_pandas(expected_pdf, columns))

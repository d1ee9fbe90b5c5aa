"""Compare a Spark result with a DuckDB check query over the same tables."""

from __future__ import annotations

import datetime
import glob
import math
import os

import duckdb
import pandas as pd


def duck_result(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return [_norm(x) for x in v]
    if isinstance(v, datetime.date):
        v = pd.Timestamp(v)
        return v.tz_convert("UTC").tz_localize(None) if v.tzinfo is not None else v
    if not isinstance(v, (str, bytes, float)) and pd.isna(v):
        return None
    return v


def _missing(v):
    return v is None or (isinstance(v, float) and math.isnan(v))


def _close(a, b, rel):
    # pandas stores NULL doubles and nullable integers as NaN, so NULL and NaN compare equal here.
    if _missing(a) or _missing(b):
        return _missing(a) and _missing(b)
    if isinstance(a, float) or isinstance(b, float):
        try:
            fa, fb = float(a), float(b)
        except (TypeError, ValueError):
            return False
        if math.isnan(fa) or math.isnan(fb):
            return math.isnan(fa) and math.isnan(fb)
        if math.isinf(fa) or math.isinf(fb):
            return fa == fb
        return abs(fa - fb) <= rel * max(1.0, abs(fa), abs(fb))
    return a == b


def _rows(df: pd.DataFrame, columns):
    return [[_norm(v) for v in rec] for rec in df[columns].astype(object).itertuples(index=False, name=None)]


def assert_same(spark_df, data_dir: str, sql: str, key=None, rel: float = 1e-9, ordered: bool = False):
    """Rows of ``spark_df`` equal the DuckDB rows of ``sql`` (as multisets unless ``ordered``)."""
    got = spark_df.toPandas()
    want = duck_result(data_dir, sql)
    columns = list(got.columns)
    assert columns == list(want.columns), (columns, list(want.columns))
    assert len(got) == len(want), (len(got), len(want))
    g, w = _rows(got, columns), _rows(want, columns)
    if not ordered:
        sort_idx = [columns.index(k) for k in (key or columns)]

        def sort_key(r):
            return tuple(("" if r[i] is None else str(r[i])) for i in sort_idx)

        g.sort(key=sort_key)
        w.sort(key=sort_key)
    for a, b in zip(g, w):
        assert len(a) == len(b)
        for x, y in zip(a, b):
            assert _close(x, y, rel), (a, b)

"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

from clinlake.sources.tables import SCHEMAS


def duckdb_frame(sql: str, location: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        path = os.path.join(location, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    import datetime

    import numpy as np
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        # DuckDB hands DATE columns to pandas as midnight timestamps.
        return datetime.datetime(v.year, v.month, v.day)
    if isinstance(v, np.ndarray):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, np.generic):
        return _norm(v.item())
    if isinstance(v, float) and v == int(v) and abs(v) < 2 ** 53:
        return float(v)
    return v


def rows(df: pd.DataFrame) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in df.itertuples(index=False, name=None)]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same(spark_df, sql: str, location: str, rel: float = 1e-9, ordered: bool = False):
    got = spark_df.toPandas()
    want = duckdb_frame(sql, location)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), (len(got), len(want))
    if ordered:
        g = [tuple(_norm(v) for v in r) for r in got.itertuples(index=False, name=None)]
        w = [tuple(_norm(v) for v in r) for r in want.itertuples(index=False, name=None)]
    else:
        g, w = rows(got), rows(want)
    for a, b in zip(g, w):
        assert len(a) == len(b)
        for x, y in zip(a, b):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    assert x is None and y is None, (a, b)
                else:
                    assert math.isclose(x, y, rel_tol=rel, abs_tol=1e-9), (a, b)
            else:
                assert x == y, (a, b)

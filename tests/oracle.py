"""Compare a Spark result with an independent DuckDB query over the same raw tables."""

from __future__ import annotations

import math
from datetime import date, datetime

import duckdb
import numpy as np
import pandas as pd

TABLES = ("bar_snapshots", "index_bars", "listings", "corporate_actions", "delistings")


def duck_frame(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    tbl = con.sql(sql).to_arrow_table()
    return tbl.to_pandas(date_as_object=True)


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, (float, np.floating)):
        if math.isnan(v):
            return None
        return round(float(v), digits) + 0.0
    if isinstance(v, (int, np.integer)):
        return int(v)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(tz=None).replace(tzinfo=None)
        return v
    if isinstance(v, date):
        return v
    if v is pd.NaT:
        return None
    return v


def rows_of(df: pd.DataFrame, digits: int) -> list[tuple]:
    out = []
    for rec in df.astype(object).itertuples(index=False, name=None):
        out.append(tuple(None if (x is pd.NaT or (isinstance(x, float) and math.isnan(x))) else _norm(x, digits) for x in rec))
    return out


def _close(a, b, tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)), abs(float(b)))
    return a == b


def compare(spark_df, duck_df: pd.DataFrame, key: tuple[str, ...], digits: int = 9, tol: float = 1e-7) -> list[str]:
    """Differences between the two results (empty when equal)."""
    sp = spark_df.toPandas()
    problems: list[str] = []
    if list(sp.columns) != list(duck_df.columns):
        return [f"columns differ: {list(sp.columns)} vs {list(duck_df.columns)}"]
    if len(sp) != len(duck_df):
        problems.append(f"row counts differ: spark {len(sp)} duckdb {len(duck_df)}")
    idx = [list(sp.columns).index(k) for k in key]

    def keyed(rows):
        return {tuple(r[i] for i in idx): r for r in rows}

    a, b = keyed(rows_of(sp, digits)), keyed(rows_of(duck_df, digits))
    if len(a) != len(sp):
        problems.append("spark key not unique")
    missing = set(b) - set(a)
    extra = set(a) - set(b)
    if missing:
        problems.append(f"{len(missing)} keys only in duckdb, e.g. {sorted(missing, key=str)[:3]}")
    if extra:
        problems.append(f"{len(extra)} keys only in spark, e.g. {sorted(extra, key=str)[:3]}")
    bad = 0
    for k in set(a) & set(b):
        ra, rb = a[k], b[k]
        for col, x, y in zip(sp.columns, ra, rb):
            if not _close(x, y, tol):
                bad += 1
                if bad <= 5:
                    problems.append(f"{k} {col}: spark {str(x)[:120]} duckdb {str(y)[:120]}")
    if bad > 5:
        problems.append(f"... {bad} differing values in total")
    return problems

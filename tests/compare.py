"""Comparison of Spark results with SQL statements of the results, run in DuckDB over the same tables."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["tx_wire", "tx_backfill", "tx_backfill_skewed", "fraud_records", "valid_transactions", "produce_log",
          "counter_samples", "account_watchlist"]


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            # pandas shows a missing number as NaN; results here never hold a real NaN.
            return None
        if v.is_integer() and abs(v) < 2 ** 53:
            return int(v)
        v = float(f"{v:.9g}")
        return int(v) if v.is_integer() else v
    if isinstance(v, np.generic):
        return _norm(v.item())
    if isinstance(v, np.ndarray):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None).isoformat() if v.tzinfo is not None else v.isoformat()
    if hasattr(v, "isoformat"):
        ts = pd.Timestamp(v)
        return (ts.tz_convert("UTC").tz_localize(None) if ts.tzinfo is not None else ts).isoformat()
    return v


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(x) if not (isinstance(x, float) and pd.isna(x) and not math.isnan(x)) else None
                         for x in rec))
    return out


def _none_if_nat(v):
    try:
        if v is pd.NaT or v is pd.NA or (np.isscalar(v) and not isinstance(v, (str, bytes)) and pd.isna(v)
                                         and not (isinstance(v, float) and math.isnan(v))):
            return None
    except (TypeError, ValueError):
        pass
    return v


def multiset_diff(spark_pdf: pd.DataFrame, sql_pdf: pd.DataFrame) -> tuple[list, list]:
    """Rows only in the Spark result and rows only in the SQL result (as multisets)."""
    cols = list(spark_pdf.columns)
    a = [tuple(_norm(_none_if_nat(x)) for x in r) for r in spark_pdf[cols].itertuples(index=False, name=None)]
    b = [tuple(_norm(_none_if_nat(x)) for x in r) for r in sql_pdf[cols].itertuples(index=False, name=None)]
    from collections import Counter

    ca, cb = Counter(map(repr, a)), Counter(map(repr, b))
    return list((ca - cb).elements()), list((cb - ca).elements())

"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ["race_result", "race_info", "race_pay", "race_pages", "card_snapshots", "model_outputs", "bus_messages"]


def duck(table_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for n in TABLES:
        con.execute(f"CREATE VIEW {n} AS SELECT * FROM '{table_dir}/{n}.parquet'")
    return con


def _one(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if hasattr(v, "asDict"):
        return _one(v.asDict())
    if isinstance(v, (list, np.ndarray, tuple)):
        return "[" + ",".join(str(_one(x)) for x in v) + "]"
    if isinstance(v, dict):
        return "{" + ",".join(f"{k}:{_one(x)}" for k, x in v.items()) + "}"
    if isinstance(v, (bool, np.bool_)):
        return str(bool(v))
    if isinstance(v, (int, np.integer)):
        return str(int(v))
    if isinstance(v, (float, np.floating)):
        if math.isnan(v):
            return None
        r = round(float(v), 6)
        return str(int(r)) if r.is_integer() and abs(r) < 1e15 else f"{r:.6f}"
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.strftime("%Y-%m-%d") if ts == ts.normalize() else ts.strftime("%Y-%m-%d %H:%M:%S")
    if isinstance(v, dt.date):
        return v.isoformat()
    return str(v)


def normalized(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy().astype(object)
    for c in out.columns:
        out[c] = out[c].map(_one)
    return out


def mismatches(spark_pdf: pd.DataFrame, duck_pdf: pd.DataFrame) -> pd.DataFrame:
    """Rows present on one side only (multiset comparison)."""
    cols = list(spark_pdf.columns)
    a, b = normalized(spark_pdf), normalized(duck_pdf[cols])
    a["_k"] = a.groupby(cols, dropna=False).cumcount()
    b["_k"] = b.groupby(cols, dropna=False).cumcount()
    m = a.merge(b, how="outer", on=cols + ["_k"], indicator=True)
    return m[m["_merge"] != "both"]

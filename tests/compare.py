"""Comparing a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as _dt
import glob
import os

import duckdb
import numpy as np
import pandas as pd


def duckdb_result(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    out = con.execute(sql).fetchdf()
    con.close()
    return out


def _text(v) -> str:
    if v is None or v is pd.NA or v is pd.NaT or (isinstance(v, float) and np.isnan(v)):
        return "\x00NULL"
    if isinstance(v, (bool, np.bool_)):
        return str(bool(v))
    if isinstance(v, (int, np.integer)):
        return str(int(v))
    if isinstance(v, (float, np.floating)) and float(v).is_integer():
        return str(int(v))
    if isinstance(v, pd.Timestamp):
        v = v.tz_convert("UTC").tz_localize(None) if v.tzinfo is not None else v
        return str(int(v.value // 1000))
    if isinstance(v, _dt.datetime):
        ts = pd.Timestamp(v)
        ts = ts.tz_convert("UTC").tz_localize(None) if ts.tzinfo is not None else ts
        return str(int(ts.value // 1000))
    if isinstance(v, _dt.date):
        return str(int(pd.Timestamp(v).value // 1000))
    if isinstance(v, np.datetime64):
        return str(int(pd.Timestamp(v).value // 1000))
    return str(v)


def _normalise(df: pd.DataFrame, floats: set[str]) -> pd.DataFrame:
    """Float columns to float64; everything else to text, with timestamps as
    UTC epoch microseconds and a marker for NULL, so both sides compare alike."""
    out = {}
    for c in df.columns:
        s = df[c].reset_index(drop=True)
        if c in floats:
            out[c] = pd.to_numeric(s, errors="coerce").astype("float64")
        elif pd.api.types.is_datetime64_any_dtype(s):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            us = s.astype("datetime64[us]").astype("int64")
            out[c] = us.astype(str).where(s.notna(), "\x00NULL").astype(object)
        else:
            out[c] = s.astype(object).map(_text).astype(object)
    return pd.DataFrame(out)


def assert_same_rows(spark_df, expected: pd.DataFrame, rtol: float = 1e-6) -> None:
    """Multiset equality of rows; floats compared with a relative tolerance."""
    from pyspark.sql import functions as F
    from pyspark.sql.types import DoubleType, FloatType, TimestampType

    floats = {f.name for f in spark_df.schema.fields if isinstance(f.dataType, (FloatType, DoubleType))}
    # Instants travel as epoch microseconds: some lie outside what pandas
    # nanosecond timestamps hold (the zero instant of year 1).
    spark_df = spark_df.select(
        *[F.unix_micros(f.name).alias(f.name) if isinstance(f.dataType, TimestampType) else F.col(f.name)
          for f in spark_df.schema.fields]
    )
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    assert len(got) == len(expected), f"row counts differ: spark {len(got)} vs sql {len(expected)}"
    g = _normalise(got, floats)
    e = _normalise(expected, floats)
    exact = [c for c in g.columns if c not in floats]
    order = exact + [c for c in g.columns if c in floats]
    if order:
        g = g.sort_values(order, na_position="first", kind="mergesort").reset_index(drop=True)
        e = e.sort_values(order, na_position="first", kind="mergesort").reset_index(drop=True)
    for c in exact:
        bad = np.where(g[c].to_numpy() != e[c].to_numpy())[0]
        assert len(bad) == 0, f"column {c} differs at rows {bad[:5]}: {list(g[c].iloc[bad[:3]])} vs {list(e[c].iloc[bad[:3]])}"
    for c in floats:
        a = g[c].to_numpy()
        b = e[c].to_numpy()
        same = np.isclose(a, b, rtol=rtol, atol=0, equal_nan=True)
        assert same.all(), f"column {c} differs at {np.where(~same)[0][:5]}: {a[~same][:5]} vs {b[~same][:5]}"

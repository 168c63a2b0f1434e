"""Comparing a job's DataFrame with a DuckDB reference query."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb
import numpy as np
import pandas as pd

TABLES = ["class_info", "model_weights", "baseline_scores", "dns_queries", "labeled_names",
          "name_lines", "train_steps", "train_epochs"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    if isinstance(v, (float, np.floating)):
        v = float(v)
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return str(v)
        return float(f"{v:.9g}") if abs(v) >= 1 else round(v, 9)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None).isoformat() if v.tzinfo else v.isoformat()
    if isinstance(v, dt.datetime):
        return pd.Timestamp(v).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if v is pd.NaT:
        return None
    return v


def _rows(pdf: pd.DataFrame, date_cols=(), whole_cols=()) -> Counter:
    out = Counter()
    cols = list(pdf.columns)
    for rec in pdf.itertuples(index=False, name=None):
        row = []
        for c, v in zip(cols, rec):
            if v is pd.NA or (c in whole_cols and isinstance(v, float) and math.isnan(v)):
                v = None
            if c in date_cols and v is not None and not (isinstance(v, float) and math.isnan(v)):
                v = pd.Timestamp(v).date()
            row.append(_norm(v))
        out[tuple(row)] += 1
    return out


def assert_same_rows(spark_df, con: duckdb.DuckDBPyConnection, sql: str, date_cols=()) -> int:
    """Assert the job's rows equal the reference query's rows as a multiset
    (columns in the job's order, floats to nine significant digits)."""
    got_pdf = spark_df.toPandas()
    want_pdf = con.sql(sql).df()
    assert list(want_pdf.columns) == list(got_pdf.columns), (list(want_pdf.columns), list(got_pdf.columns))
    whole = {f.name for f in spark_df.schema.fields
             if f.dataType.typeName() in ("integer", "long", "short", "byte", "boolean")}
    got, want = _rows(got_pdf, date_cols, whole), _rows(want_pdf, date_cols, whole)
    if got != want:
        extra = list((got - want).items())[:5]
        missing = list((want - got).items())[:5]
        raise AssertionError(f"{sum(got.values())} rows vs {sum(want.values())} expected;\n"
                             f" unexpected: {extra}\n missing: {missing}")
    return sum(got.values())

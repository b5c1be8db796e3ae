"""Compare a Spark result with a DuckDB result of the same query."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb
import numpy as np
import pandas as pd

from retail_metrics.sources.schemas import FEEDS


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.bool_, bool)):
        return bool(v)
    if isinstance(v, (Decimal, int, float, np.integer, np.floating)):
        f = float(v)
        return None if math.isnan(f) else f
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        return v.isoformat(sep=" ")[:26] if (v.hour or v.minute or v.second or v.microsecond) else v.date().isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _rows(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    pdf = pdf[columns]
    return [tuple(_norm(v) for v in rec) for rec in pdf.astype(object).itertuples(index=False)]


def _sort_key(row: tuple):
    return tuple((0, "") if v is None else (1, v) if isinstance(v, float) else (2, str(v)) for v in row)


def duck_connection(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in FEEDS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def assert_same_rows(
    spark_pdf: pd.DataFrame,
    duck_pdf: pd.DataFrame,
    rel_tol: float = 1e-9,
    abs_tol: float = 1e-6,
    ordered: bool = False,
) -> None:
    cols = list(spark_pdf.columns)
    assert [c.lower() for c in cols] == [c.lower() for c in duck_pdf.columns], (cols, list(duck_pdf.columns))
    duck_pdf = duck_pdf.set_axis(cols, axis=1)
    a = _rows(spark_pdf, cols)
    b = _rows(duck_pdf, cols)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs sql {len(b)}"
    if not ordered:
        a = sorted(a, key=_sort_key)
        b = sorted(b, key=_sort_key)
    for i, (ra, rb) in enumerate(zip(a, b)):
        for c, va, vb in zip(cols, ra, rb):
            if isinstance(va, float) and isinstance(vb, float):
                assert math.isclose(va, vb, rel_tol=rel_tol, abs_tol=abs_tol), (i, c, ra, rb)
            else:
                assert va == vb, (i, c, ra, rb)

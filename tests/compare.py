"""Helpers to compare a Spark result with an expected pandas frame as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import pandas as pd


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, pd.Timestamp):
        if pd.isna(v):
            return None
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of(frame: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = [tuple(_norm(v) for v in row) for row in frame[columns].itertuples(index=False, name=None)]
    return sorted(out, key=repr)


def spark_rows(df, columns: list[str] | None = None) -> list[tuple]:
    cols = columns or df.columns
    data = [tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect()]
    return sorted(data, key=repr)


def assert_same(df, expected: pd.DataFrame, columns: list[str] | None = None) -> None:
    from pyspark.sql.types import DateType

    cols = columns or df.columns
    expected = expected.copy()
    for f in df.schema.fields:
        if f.name in cols and isinstance(f.dataType, DateType) and f.name in expected:
            expected[f.name] = [None if pd.isna(v) else pd.Timestamp(v).date() for v in expected[f.name]]
    got = spark_rows(df, cols)
    exp = rows_of(expected, cols)
    assert len(got) == len(exp), f"row count {len(got)} != expected {len(exp)}"
    for g, e in zip(got, exp):
        assert g == e, f"row differs:\n got {g}\n exp {e}"

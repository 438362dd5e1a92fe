"""Order-free comparison of a Spark result with a pandas frame."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd


def _cell(v):
    if v is None or v is pd.NA or v is pd.NaT or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, float):
        # a nullable integer column comes back from Spark as float; compare it as integer
        return int(v) if v.is_integer() else round(v, 6)
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        return pd.Timestamp(v).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return _cell(v.item())
    return v


def _align_dates(got: pd.DataFrame, exp: pd.DataFrame) -> pd.DataFrame:
    exp = exp.copy()
    for c in got.columns:
        vals = [v for v in got[c] if _cell(v) is not None]
        if vals and isinstance(vals[0], dt.date) and not isinstance(vals[0], dt.datetime):
            exp[c] = [None if _cell(v) is None else pd.Timestamp(v).date() for v in exp[c]]
    return exp


def rows(df: pd.DataFrame) -> list[tuple]:
    out = [tuple(_cell(v) for v in r) for r in df.astype(object).itertuples(index=False)]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same(got: pd.DataFrame, exp: pd.DataFrame) -> None:
    assert list(got.columns) == list(exp.columns)
    exp = _align_dates(got, exp)
    a, b = rows(got), rows(exp)
    if a != b:
        only_got = [r for r in a if r not in b][:3]
        only_exp = [r for r in b if r not in a][:3]
        raise AssertionError(f"{len(a)} vs {len(b)} rows; only ours {only_got}; only expected {only_exp}")

"""Order-insensitive comparison of Spark results with reference results."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import numpy as np
import pandas as pd


def _norm(v, digits: int):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, (np.floating, float)):
        return round(float(v), digits) + 0.0
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple((k, _norm(x, digits)) for k, x in v.items())
    if hasattr(v, "asDict"):
        return tuple((k, _norm(x, digits)) for k, x in v.asDict().items())
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    return v


def rows_of(records, columns, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(r[c], digits) for c in columns) for r in records)


def assert_same_rows(spark_df, reference, digits: int = 6) -> None:
    """``reference`` is a pandas frame or a ``(columns, records)`` pair."""
    columns = list(spark_df.columns)
    if isinstance(reference, pd.DataFrame):
        ref_cols, ref_rows = list(reference.columns), reference.to_dict("records")
    else:
        ref_cols, ref_rows = reference
    assert columns == list(ref_cols), (columns, list(ref_cols))
    got = rows_of([r.asDict(recursive=True) for r in spark_df.collect()], columns, digits)
    want = rows_of(ref_rows, columns, digits)
    missing, extra = want - got, got - want
    assert not missing and not extra, f"missing {list(missing.items())[:3]} extra {list(extra.items())[:3]}"

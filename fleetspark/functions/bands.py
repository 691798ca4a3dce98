"""Colour bands, text labels and rounding used by the reports and map layers."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(c, digits: int = 2) -> Column:
    """Scale, round half to even, unscale: the rounding of NumPy and pandas."""
    scale = 10.0**digits
    return F.rint(_col(c) * scale) / scale


def dwell_color(minutes) -> Column:
    """Band of a site dwell: under 5, 30, 90 and 300 minutes, else red."""
    m = _col(minutes)
    return (
        F.when(m < 5, "green").when(m < 30, "blue").when(m < 90, "yellow")
        .when(m < 300, "orange").when(m.isNotNull(), "red")
    )


def stay_color(minutes) -> Column:
    """Band of a dashboard stay: up to 30, 60, 180 and 300 minutes, else red."""
    m = _col(minutes)
    return (
        F.when(m <= 30, "green").when(m <= 60, "blue").when(m <= 180, "yellow")
        .when(m <= 300, "orange").when(m.isNotNull(), "red")
    )


@pandas_udf(T.StringType())
def _one_decimal_minutes(v: pd.Series) -> pd.Series:
    # Correctly rounded decimal text of the binary value, as printf does it.
    return v.map(lambda x: None if pd.isna(x) else f"{x:.1f} min")


def minutes_label(minutes) -> Column:
    """Text such as ``12.5 min``: the value correctly rounded to one decimal.

    Spark's ``format_string`` rounds ties up on the shortest decimal form, which
    differs from printf-style rounding of the exact binary value (0.25 must
    read ``0.2``), so the formatting runs as a small vectorised helper on the
    already aggregated dwell and stay rows.
    """
    return _one_decimal_minutes(_col(minutes))

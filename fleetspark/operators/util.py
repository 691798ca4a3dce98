"""Small planning helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dimension tables up to this many rows may be broadcast.
BROADCAST_ROWS = 1_000_000


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> bool:
    """Whether a dimension has at most ``max_rows`` rows (counts no further)."""
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Broadcast hint for a dimension whose row count is checked first.

    Above the limit the plain frame is returned and the planner chooses a
    shuffle join.
    """
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df


def is_empty(df: DataFrame) -> bool:
    return df.limit(1).count() == 0

"""What changed between two versions of a table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_changes(before: DataFrame, after: DataFrame, by: dict[str, Column]) -> DataFrame:
    """Rows ``unchanged``, ``removed`` and ``added`` per value of ``by`` (name -> expression on a row).

    Rows are the same if all columns are, nulls included.  Repeated rows count
    each: of three before and two after, two are unchanged and one is removed.
    """
    columns = before.columns
    both = before.select(*columns, F.lit(1).alias("_sign")).unionByName(after.select(*columns, F.lit(-1).alias("_sign")))
    rows = both.groupBy(*columns).agg(F.count_if(F.col("_sign") == 1).alias("_before"), F.count_if(F.col("_sign") == -1).alias("_after"))
    return rows.groupBy(*[expression.alias(name) for name, expression in by.items()]).agg(
        F.sum(F.least("_before", "_after")).alias("unchanged"),
        F.sum(F.greatest(F.col("_before") - F.col("_after"), F.lit(0))).alias("removed"),
        F.sum(F.greatest(F.col("_after") - F.col("_before"), F.lit(0))).alias("added"))

"""Running totals over ordered rows without gathering a group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


# Rows that one range of a running total holds about, and the fewest ranges as a power of two.
RANGE_ROWS = 100_000
LEAST_BITS = 10


def range_bits(rows: int) -> int:
    """The number of ranges for so many rows, as a power of two."""
    return max(LEAST_BITS, (rows // RANGE_ROWS).bit_length())


def range_of_hash(value: Column, bits: int) -> Column:
    """Range of a 64-bit hash in its numeric order."""
    return F.shiftrightunsigned(value.bitwiseXOR(F.lit(-(1 << 63))), 64 - bits)


def range_of_share(share: Column, bits: int) -> Column:
    """Range of a number from 0 on: equal ranges up to 1, and ever wider ones beyond."""
    far = (1 << bits) + F.floor(F.log2(share) * (1 << bits - 3))
    return F.when(share < 1, F.floor(share * (1 << bits))).otherwise(far).cast("long")


def with_total_before(rows: DataFrame, value: str, groups: list[str], bucket: str,
                      order: list[str | Column], name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows that come earlier in the group.

    ``bucket`` cuts each group into consecutive ranges of its order (every row
    of a lower bucket precedes every row of a higher one).  Only one bucket is
    sorted in a task; the buckets before it are added as one number.  ``rows``
    is read twice, so pass a written table.  Group and bucket are not null.
    """
    keys = [*groups, bucket]
    earlier = Window.partitionBy(*groups).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        rows.groupBy(*keys).agg(F.sum(value).alias("_sum"))
        .select(*keys, F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_offset"))
    )
    within = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        rows.join(offsets, keys)
        .withColumn(name, F.col("_offset") + F.coalesce(F.sum(value).over(within), F.lit(0)))
        .drop("_offset")
    )

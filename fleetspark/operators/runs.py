"""Gaps-and-islands helpers over per-device tracks.

A *run* is a maximal stretch of consecutive pings of one device with the same
value of some column.  Runs are numbered from 1 per device by a running sum of
"value changed" flags over the device window; every window here keeps
``deviceId`` first in its partition key, so a chain of them shares one
exchange.

The ``*_along_track`` helpers give the same results without ever putting
one device's whole track into one window partition: ``segment_tracks`` cuts
long tracks into time segments, windows run per segment, and small tables of
segment totals and last rows stitch the segments together.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetspark.schema import TRACK_ORDER


def track_window(keys=("deviceId",), order=TRACK_ORDER):
    return Window.partitionBy(*keys).orderBy(*order)


def run_number(value: Column, window) -> Column:
    """1-based run number of ``value`` along ``window`` (nulls form runs too)."""
    changed = (~value.eqNullSafe(F.lag(value).over(window))).cast("int")
    return F.sum(changed).over(window.rowsBetween(Window.unboundedPreceding, Window.currentRow))


def ordered_tracks(df: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Pings clustered by device and sorted by time within each partition."""
    parts = [num_partitions] if num_partitions else []
    return df.repartition(*parts, "deviceId").sortWithinPartitions("deviceId", *TRACK_ORDER)


# Tracks with more rows than this are cut into time segments of about this
# many rows each, so that no task has to sort one device's whole track.
SEGMENT_ROWS = 500_000

# Pings that one task sorts at most, about, and fewer than which are not worth a task of their own.
TASK_ROWS = 500_000
LEAST_TASK_ROWS = 20_000


def deal_out(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """``df``, which has ``rows`` rows, shuffled by ``keys`` into partitions of about ``TASK_ROWS`` at most.

    Left to itself, Spark joins shuffled partitions by their compressed size.
    Pings take many times as much memory while they are sorted.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(-(-rows // TASK_ROWS), min(cores, rows // LEAST_TASK_ROWS), 1), *keys)


def _time_micros(df: DataFrame, col: str) -> Column:
    dtype = df.schema[col].dataType
    if isinstance(dtype, T.TimestampNTZType):
        return F.expr(f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', `{col}`)")
    if isinstance(dtype, T.TimestampType):
        return F.unix_micros(F.col(col))
    return F.col(col).cast("long")


def segment_tracks(df: DataFrame, keys=("deviceId",), time_col: str = "gpsTime",
                   max_rows: int | None = SEGMENT_ROWS) -> DataFrame:
    """Add ``_seg`` and ``_long``: tracks of at most ``max_rows`` rows are one
    segment (0); longer ones are cut into equal time spans that hold about
    ``max_rows`` rows on average, numbered in track order.  Rows with a null
    time go to segment 0, where they sort first.

    Row counts per track come from a partial aggregation.  The table of long
    tracks has at most ``rows / max_rows`` entries, so it is broadcast.

    Whether any track is long is checked first (one aggregate over the key
    and time columns).  When none is, every row is segment 0 and ``_long``
    is a literal false, so the optimizer removes the stitching tables of the
    ``*_along_track`` helpers and each of them plans as one plain window.
    With ``max_rows`` None no track is cut and none is counted.
    """
    if max_rows is None:
        return df.withColumn("_seg", F.lit(0).cast("long")).withColumn("_long", F.lit(False))
    keys = list(keys)
    d = df.withColumn("_us", _time_micros(df, time_col))
    stats = d.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_us").alias("_lo"), F.max("_us").alias("_hi"))
    span = (F.col("_hi") - F.col("_lo") + 1).cast("double")
    width = F.greatest(F.lit(1), F.floor(span * max_rows / F.col("_n"))).cast("long")
    long_tracks = stats.where(F.col("_n") > max_rows).select(*keys, "_lo", width.alias("_width"))
    if long_tracks.limit(1).count() == 0:
        return df.withColumn("_seg", F.lit(0).cast("long")).withColumn("_long", F.lit(False))
    seg = F.coalesce(F.floor((F.col("_us") - F.col("_lo")) / F.col("_width")), F.lit(0)).cast("long")
    return (
        d.join(F.broadcast(long_tracks), keys, "left")
        .withColumn("_seg", seg)
        .withColumn("_long", F.col("_lo").isNotNull())
        .drop("_us", "_lo", "_width")
    )


def long_tracks_apart(df: DataFrame, label: Callable[[DataFrame, int | None], DataFrame],
                      max_rows: int = SEGMENT_ROWS) -> DataFrame:
    """``label(tracks, segment_rows)`` of all tracks of ``df``, by ``deviceId``.

    Cutting tracks costs further shuffles of every row.  So tracks of more than
    ``max_rows`` rows are labelled apart from the others, which are shuffled once
    and get None for ``segment_rows``.  ``df`` is read for each, so it should be written.
    """
    sizes = df.groupBy("deviceId").count()
    rows, longest = sizes.agg(F.coalesce(F.sum("count"), F.lit(0)), F.coalesce(F.max("count"), F.lit(0))).first()
    if longest <= max_rows:
        return label(deal_out(df, rows, "deviceId"), None)
    long_tracks = sizes.where(F.col("count") > max_rows).select("deviceId")
    short, long = (df.join(F.broadcast(long_tracks), "deviceId", how).select(*df.columns) for how in ("left_anti", "left_semi"))
    return label(deal_out(short, rows, "deviceId"), None).unionByName(label(long, max_rows))


def segment_window(keys=("deviceId",), order=TRACK_ORDER):
    """Window over one segment of a track.  ``_long`` is constant per track, so
    keying on it changes no group, but it lets a filter on long tracks move
    below the window: the stitching tables then recompute long tracks only."""
    return Window.partitionBy(*keys, "_seg", "_long").orderBy(*order)


def lag_along_track(df: DataFrame, cols, keys=("deviceId",), order=TRACK_ORDER) -> DataFrame:
    """Add ``prev_<c>`` for each column: its value on the previous row of the
    track (null on the first row).  ``df`` must carry ``segment_tracks``
    columns; the last row of each long-track segment is carried to the first
    row of the next through a small broadcast table."""
    keys, cols = list(keys), list(cols)
    w = segment_window(keys, order)
    out = df.withColumn("_seg_start", F.lag(F.lit(1)).over(w).isNull())
    for c in cols:
        out = out.withColumn(f"prev_{c}", F.lag(c).over(w))
    last = df.where(F.col("_long")).groupBy(*keys, "_seg").agg(
        F.max_by(F.struct(*cols), F.struct(*order)).alias("_last"))
    carry = (
        last.withColumn("_carry", F.lag("_last").over(Window.partitionBy(*keys).orderBy("_seg")))
        .where(F.col("_carry").isNotNull())
        .select(*keys, "_seg", "_carry")
    )
    out = out.join(F.broadcast(carry), [*keys, "_seg"], "left")
    from_carry = F.col("_seg_start") & F.col("_carry").isNotNull()
    for c in cols:
        out = out.withColumn(f"prev_{c}", F.when(from_carry, F.col(f"_carry.{c}")).otherwise(F.col(f"prev_{c}")))
    return out.drop("_seg_start", "_carry")


def running_sum_along_track(df: DataFrame, value: Column, out: str, keys=("deviceId",),
                            order=TRACK_ORDER) -> DataFrame:
    """Add ``out``: the running sum of ``value`` along the track, current row
    included.  Segment totals of long tracks give each segment its offset."""
    keys = list(keys)
    w = segment_window(keys, order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    d = df.withColumn("_v", value.cast("long"))
    totals = d.where(F.col("_long")).groupBy(*keys, "_seg").agg(F.sum("_v").alias("_t"))
    before = Window.partitionBy(*keys).orderBy("_seg").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        totals.withColumn("_off", F.sum("_t").over(before))
        .where(F.col("_off").isNotNull())
        .select(*keys, "_seg", "_off")
    )
    return (
        d.withColumn(out, F.coalesce(F.sum("_v").over(w), F.lit(0)))
        .join(F.broadcast(offsets), [*keys, "_seg"], "left")
        .withColumn(out, F.col(out) + F.coalesce(F.col("_off"), F.lit(0)))
        .drop("_v", "_off")
    )


def run_number_along_track(df: DataFrame, col: str, out: str, keys=("deviceId",),
                           order=TRACK_ORDER) -> DataFrame:
    """Add ``out``: 1-based number of the run of equal consecutive ``col``
    values along the track (the same numbering as ``run_number``)."""
    prev = lag_along_track(df, [col], keys, order)
    changed = (~F.col(col).eqNullSafe(F.col(f"prev_{col}"))).cast("int")
    return running_sum_along_track(prev, changed, out, keys, order).drop(f"prev_{col}")


def row_number_along_track(df: DataFrame, out: str, keys=("deviceId",), order=TRACK_ORDER) -> DataFrame:
    """Add ``out``: 1-based position of the row along its track."""
    return running_sum_along_track(df, F.lit(1), out, keys, order)

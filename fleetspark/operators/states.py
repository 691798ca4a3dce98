"""Motion states of cleaned pings: on-the-move, idling and stopping.

A ping is *slow* when its speed is under a threshold.  Runs of equal slowness
are numbered per device; a slow run that lasts long enough is ``idling`` when
its speed varies or the ignition is mostly on, else ``stopping``.  Everything
else is ``on-the-move``.  Run statistics are window aggregates over
``(deviceId, run)``, so labels reach every ping without a join back; a
window group is one run, never a whole track.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetspark.functions.temporal import hour_of, seconds_between, time_period
from fleetspark.operators.runs import SEGMENT_ROWS, run_number_along_track, segment_tracks
from fleetspark.schema import HELPER_COLUMNS, require_columns

ON_THE_MOVE = "on-the-move"
IDLING = "idling"
STOPPING = "stopping"
STATES = [IDLING, ON_THE_MOVE, STOPPING]


def motion_runs(df: DataFrame, speed_threshold: float = 10.0, segment_rows: int | None = SEGMENT_ROWS) -> DataFrame:
    """Add ``non_move`` (speed under the threshold; false for null speed) and
    ``state_group`` (1-based run number of ``non_move`` per device).  Tracks
    longer than ``segment_rows`` are numbered in time segments and stitched."""
    flagged = df.withColumn("non_move", F.coalesce(F.col("deviceSpeed") < speed_threshold, F.lit(False)))
    seg = segment_tracks(flagged, max_rows=segment_rows)
    return run_number_along_track(seg, "non_move", "state_group").drop("_seg", "_long")


def _slow_label(duration, speed_var, ignition_ratio, var_threshold, ratio_threshold, min_duration_sec):
    long_enough = duration >= min_duration_sec
    busy = F.coalesce(speed_var > var_threshold, F.lit(False)) | F.coalesce(
        ignition_ratio > ratio_threshold, F.lit(False))
    return (
        F.when(long_enough & busy, F.lit(IDLING))
        .when(long_enough, F.lit(STOPPING))
        .otherwise(F.lit(ON_THE_MOVE))
    )


def label_states(df: DataFrame, var_threshold: float = 0.3, min_duration_sec: float = 300.0,
                 speed_threshold: float = 10.0, ignition_threshold: float = 0.7,
                 publish: bool = True, zone: str = "UTC", segment_rows: int | None = SEGMENT_ROWS) -> DataFrame:
    """Label every ping with ``state``, ``duration_secs`` and ``time_period``.

    ``duration_secs`` is the length of the ping's slow run (null on fast runs,
    kept on slow runs too short to count).  Runs are not split by time gaps.
    With ``publish`` the helper columns and the free-text maker and model
    columns are dropped.
    """
    require_columns(df, ["deviceId", "gpsTime", "latitude", "longitude", "deviceSpeed"], "pings")
    runs = motion_runs(df, speed_threshold, segment_rows)
    seg = Window.partitionBy("deviceId", "state_group")
    ign = F.col("ignition").cast("int") if "ignition" in df.columns else F.lit(None).cast("int")
    duration = seconds_between(F.min("gpsTime").over(seg), F.max("gpsTime").over(seg))
    speed_var = F.var_samp("deviceSpeed").over(seg)
    ratio = F.avg(ign).over(seg)
    slow = F.col("non_move")
    out = (
        runs.withColumn("_dur", duration)
        .withColumn("_var", speed_var)
        .withColumn("_ratio", ratio)
        .withColumn(
            "state",
            F.when(slow, _slow_label(F.col("_dur"), F.col("_var"), F.col("_ratio"),
                                     var_threshold, ignition_threshold, min_duration_sec))
            .otherwise(F.lit(ON_THE_MOVE)),
        )
        .withColumn("duration_secs", F.when(slow, F.col("_dur")))
        .withColumn("time_period", time_period(hour_of("gpsTime", zone)))
        .drop("_dur", "_var", "_ratio")
    )
    if publish:
        out = publish_states(out)
    return out


def publish_states(df: DataFrame) -> DataFrame:
    """Drop the labelling helpers and the maker/model text if present."""
    return df.drop(*[c for c in HELPER_COLUMNS if c in df.columns])


def stop_segments(df: DataFrame, var_threshold: float = 0.3, min_duration_sec: float = 300.0,
                  speed_threshold: float = 10.0, ignition_threshold: float = 0.7) -> DataFrame:
    """One row per slow run: bounds, duration, speed variance, ignition ratio,
    ping count and the label the run gives its pings."""
    runs = motion_runs(df, speed_threshold).where(F.col("non_move"))
    ign = F.col("ignition").cast("int") if "ignition" in df.columns else F.lit(None).cast("int")
    seg = runs.groupBy("deviceId", "state_group").agg(
        F.min("gpsTime").alias("start_time"),
        F.max("gpsTime").alias("end_time"),
        F.var_samp("deviceSpeed").alias("speed_var"),
        F.avg(ign).alias("ignition_ratio"),
        F.count(F.lit(1)).alias("n_pings"),
    )
    seg = seg.withColumn("duration", seconds_between("start_time", "end_time"))
    return seg.select(
        "deviceId", F.col("state_group").cast("bigint").alias("state_group"), "start_time", "end_time",
        "duration", "speed_var", "ignition_ratio", "n_pings",
        _slow_label(F.col("duration"), F.col("speed_var"), F.col("ignition_ratio"),
                    var_threshold, ignition_threshold, min_duration_sec).alias("label"),
    )

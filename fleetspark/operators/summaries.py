"""Per-device and per-site summaries of the cleaned and labelled fleet.

- ``jump_filter_audit``: what cleaning removes from each device's track, by
  reason, so that a data team can size the loss before trusting a report.
- ``device_day_summary``: one row per device and day with pings, distance
  travelled along the cleaned track and time spent in each motion state.
- ``target_dwell_report``: per target site, the devices seen near it, their
  pings there and the time spent near it.

Consecutive-ping work uses the segmented track windows of ``runs``, so one
device with a very long track is split across tasks; every count is a
grouped aggregate with map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetspark.functions.geo import with_geodesic
from fleetspark.functions.temporal import date_of, seconds_between
from fleetspark.operators import clean
from fleetspark.operators.places import places_within
from fleetspark.operators.runs import SEGMENT_ROWS, lag_along_track, segment_tracks
from fleetspark.operators.states import IDLING, ON_THE_MOVE, STOPPING
from fleetspark.operators.util import broadcast_if_small


def jump_filter_audit(raw: DataFrame, max_distance_m: float = 10_000.0, max_gap_s: float = 1_800.0,
                      vehicle_class: int | None = clean.HEAVY_TRUCK_CLASS,
                      cutoffs: DataFrame | None = None) -> DataFrame:
    """Per device: ``pings_in`` raw rows, ``invalid`` rows failing the field and
    range checks, ``valid`` rows, ``after_gap`` valid rows at or after the
    first gap longer than ``max_gap_s`` (the filter never keeps those),
    ``jumps`` valid rows before that gap that the filter drops, ``kept`` rows
    the filter keeps and ``kept_class`` of those in the kept vehicle class.

    ``pings_in = invalid + after_gap + jumps + kept`` for every device.

    ``cutoffs`` is ``clean.track_cutoffs`` of the valid pings; pass a written
    copy so the aggregation runs once.  The pings are read twice: once for
    the counts of every row, once through the jump filter.
    """
    valid = clean.validate_pings(raw, convert_time=False)
    if cutoffs is None:
        cutoffs = clean.track_cutoffs(valid, max_gap_s)
    # One row per device with a long gap: broadcast only when its row count
    # is checked small, else the planner shuffles it.
    marked = raw.join(broadcast_if_small(cutoffs), "deviceId", "left")
    ok = clean.valid_ping()
    after = ok & F.coalesce(F.col("gpsTime") >= F.col("track_cutoff"), F.lit(False))
    kept = clean.remove_jumps(valid, max_distance_m, max_gap_s, cutoffs=cutoffs)
    in_class = F.lit(True) if vehicle_class is None or "vehicleClass" not in raw.columns \
        else F.coalesce(F.col("vehicleClass") == vehicle_class, F.lit(False))
    tagged = (
        marked.select("deviceId", F.lit(False).alias("_kept"), ok.alias("_a"), after.alias("_b"))
        .unionByName(kept.select("deviceId", F.lit(True).alias("_kept"), F.lit(True).alias("_a"),
                                 in_class.alias("_b")))
    )
    k, a, b = F.col("_kept"), F.col("_a"), F.col("_b")
    per = tagged.groupBy("deviceId").agg(
        F.count_if(~k).alias("pings_in"),
        F.count_if(~k & a).alias("valid"),
        F.count_if(~k & b).alias("after_gap"),
        F.count_if(k).alias("kept"),
        F.count_if(k & b).alias("kept_class"),
    )
    return per.select(
        "deviceId", "pings_in", (F.col("pings_in") - F.col("valid")).alias("invalid"), "valid", "after_gap",
        (F.col("valid") - F.col("after_gap") - F.col("kept")).alias("jumps"), "kept", "kept_class")


def device_day_summary(states: DataFrame, zone: str = "UTC", segment_rows: int = SEGMENT_ROWS) -> DataFrame:
    """One row per device and calendar day of labelled pings.

    ``pings``, ``first_time``, ``last_time``, ``distance_m`` (WGS-84 length of
    the legs between consecutive pings of the day), ``moving_s``,
    ``idling_s`` and ``stopping_s`` (each leg's seconds go to the state of
    the ping that starts it; the day's last ping starts no leg) and
    ``mean_speed`` over pings with a speed.
    """
    keys = ("deviceId", "date")
    d = states.select("deviceId", "gpsTime", "latitude", "longitude", "deviceSpeed", "state") \
        .where(F.col("gpsTime").isNotNull()).withColumn("date", date_of("gpsTime", zone))
    seg = segment_tracks(d, keys=keys, max_rows=segment_rows)
    legs = lag_along_track(seg, ["gpsTime", "latitude", "longitude", "state"], keys=keys)
    legs = with_geodesic(legs, "prev_latitude", "prev_longitude", "latitude", "longitude", "_leg_m")
    leg_s = seconds_between("prev_gpsTime", "gpsTime")
    leg_m = F.col("_leg_m")
    prev_state = F.col("prev_state")

    def in_state(name):
        return F.coalesce(F.sum(F.when(prev_state == name, leg_s)), F.lit(0.0)).alias(
            {ON_THE_MOVE: "moving_s", IDLING: "idling_s", STOPPING: "stopping_s"}[name])

    return legs.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("pings"),
        F.min("gpsTime").alias("first_time"),
        F.max("gpsTime").alias("last_time"),
        F.coalesce(F.sum(leg_m), F.lit(0.0)).alias("distance_m"),
        in_state(ON_THE_MOVE), in_state(IDLING), in_state(STOPPING),
        F.avg("deviceSpeed").alias("mean_speed"),
    )


def target_dwell_report(states: DataFrame, targets: DataFrame, radius_m: float = 5_000.0,
                        segment_rows: int = SEGMENT_ROWS) -> DataFrame:
    """Per target site (every target, zero-filled): ``devices`` seen within
    ``radius_m`` (haversine), their ``pings`` there, ``stopped_pings`` of
    those labelled idling or stopping, and ``time_near_s``: the seconds of
    legs between consecutive pings of a device that are both near the site.

    A ping near several sites counts for each.  Pings are matched to sites by
    the grid join of ``places``, never pings × sites.
    """
    cols = ["deviceId", "gpsTime", "latitude", "longitude", "deviceSpeed", "state"]
    near = places_within(states.select(*cols).where(F.col("gpsTime").isNotNull()), targets, radius_m,
                         ["target_seq"], "latitude", "longitude", "_near")
    near = near.withColumn("_near", F.transform("_near", lambda x: x["target_seq"]))
    seg = segment_tracks(near, max_rows=segment_rows)
    legs = lag_along_track(seg, ["gpsTime", "_near"])
    leg_s = seconds_between("prev_gpsTime", "gpsTime")
    stopped = F.col("state").isin(IDLING, STOPPING)
    visits = legs.select(
        "deviceId", stopped.alias("_stopped"), leg_s.alias("_leg_s"),
        F.explode("_near").alias("target_seq"),
        F.col("prev__near").alias("_prev_near"),
    )
    both = F.coalesce(F.array_contains(F.col("_prev_near"), F.col("target_seq")), F.lit(False))
    per = visits.groupBy("target_seq").agg(
        F.count_distinct("deviceId").alias("devices"),
        F.count(F.lit(1)).alias("pings"),
        F.count_if(F.col("_stopped")).alias("stopped_pings"),
        F.coalesce(F.sum(F.when(both, F.col("_leg_s"))), F.lit(0.0)).alias("time_near_s"),
    )
    out = targets.select("target_seq", "Target").join(per, "target_seq", "left")
    return out.select(
        "target_seq", "Target",
        F.coalesce("devices", F.lit(0)).cast("bigint").alias("devices"),
        F.coalesce("pings", F.lit(0)).cast("bigint").alias("pings"),
        F.coalesce("stopped_pings", F.lit(0)).cast("bigint").alias("stopped_pings"),
        F.coalesce("time_near_s", F.lit(0.0)).alias("time_near_s"),
    )

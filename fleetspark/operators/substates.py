"""Logistics substates: the motion state refined by speed and nearby places.

Six substates: ``normal_driving``, ``congestion`` and ``searching`` while
moving; ``queuing`` and ``loading_unloading`` while idling; ``resting`` and
``loading_unloading`` while stopped.  The nearest point of interest within a
radius decides whether the place serves transport or services.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetspark.functions.temporal import seconds_between
from fleetspark.operators.places import nearest_poi_type
from fleetspark.operators.runs import (
    SEGMENT_ROWS,
    lag_along_track,
    run_number_along_track,
    running_sum_along_track,
    segment_tracks,
)
from fleetspark.operators.states import IDLING, ON_THE_MOVE, STOPPING

# Place types where freight changes hands between transport modes.
TRANSPORT_POI_TYPES = ["ferry_terminal", "transit_depot", "transit_station", "railway_station"]

# Place types that serve the vehicle or its driver.
SERVICE_POI_TYPES = [
    "car_repair", "car_wash", "gas_station", "parking", "rest_stop", "truck_stop",
    "hotel", "inn", "motel", "restaurant", "fast_food", "meal_takeaway", "convenience_store",
]

SUBSTATES = ["congestion", "loading_unloading", "normal_driving", "queuing", "resting", "searching"]

SUBSTATE_COLUMNS = [
    "deviceId", "gpsTime", "latitude", "longitude", "deviceSpeed", "state", "duration_secs",
    "time_period", "Target", "low_speed", "poi_type", "substate", "substate_duration_sec",
]


def low_speed_flag(speed="deviceSpeed", upper: float = 23.0):
    s = F.col(speed) if isinstance(speed, str) else speed
    return F.coalesce((s > 0) & (s <= upper), F.lit(False))


def substate_rule(state, low_speed, poi_type, duration_secs, long_stop_sec: float = 18_000.0):
    """The decision table; the first matching rule wins."""
    transport = F.coalesce(poi_type.isin(TRANSPORT_POI_TYPES), F.lit(False))
    service = F.coalesce(poi_type.isin(SERVICE_POI_TYPES), F.lit(False))
    long_stop = F.coalesce(duration_secs > long_stop_sec, F.lit(False))
    return (
        F.when((state == ON_THE_MOVE) & low_speed & transport, "searching")
        .when((state == ON_THE_MOVE) & low_speed, "congestion")
        .when(state == ON_THE_MOVE, "normal_driving")
        .when((state == IDLING) & (transport | long_stop), "loading_unloading")
        .when(state == IDLING, "queuing")
        .when((state == STOPPING) & transport, "loading_unloading")
        .when((state == STOPPING) & long_stop & ~service, "loading_unloading")
        .when(state == STOPPING, "resting")
        .otherwise("N/A")
    )


def substate_durations(df: DataFrame, segment_rows: int | None = SEGMENT_ROWS) -> DataFrame:
    """``substate_duration_sec``: last minus first time of the ping's run of
    equal consecutive substates (0 for a one-ping run)."""
    runs = run_number_along_track(segment_tracks(df, max_rows=segment_rows), "substate", "_sub_run")
    runs = runs.drop("_seg", "_long")
    seg = Window.partitionBy("deviceId", "_sub_run")
    return runs.withColumn(
        "substate_duration_sec", seconds_between(F.min("gpsTime").over(seg), F.max("gpsTime").over(seg))
    ).drop("_sub_run")


def label_substates(states_df: DataFrame, pois: DataFrame, poi_radius_m: float = 2_000.0,
                    low_speed_max: float = 23.0, long_stop_sec: float = 18_000.0,
                    segment_rows: int | None = SEGMENT_ROWS) -> DataFrame:
    """low_speed -> nearest POI type -> substate rule -> substate run durations."""
    with_poi = nearest_poi_type(states_df.withColumn("low_speed", low_speed_flag("deviceSpeed", low_speed_max)),
                                pois, poi_radius_m)
    labelled = with_poi.withColumn(
        "substate",
        substate_rule(F.col("state"), F.col("low_speed"), F.col("poi_type"), F.col("duration_secs"), long_stop_sec),
    )
    return substate_durations(labelled, segment_rows)


def substate_episodes(df: DataFrame, segment_rows: int = SEGMENT_ROWS) -> DataFrame:
    """First ping of each run of equal consecutive substates, numbered per
    device by a running count of run starts along the track."""
    prev = lag_along_track(segment_tracks(df, max_rows=segment_rows), ["substate"])
    start = ~F.col("substate").eqNullSafe(F.col("prev_substate"))
    numbered = running_sum_along_track(prev.withColumn("_start", start), F.col("_start").cast("int"), "episode_no")
    return (
        numbered.where(F.col("_start"))
        .withColumn("episode_no", F.col("episode_no").cast("bigint"))
        .drop("_start", "prev_substate", "_seg", "_long")
    )

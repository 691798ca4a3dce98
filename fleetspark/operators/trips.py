"""Trips between stops, where trucks crawl and where they wait.

``continuous`` tracks have one row per ping with ``piece_no``: a device's
track starts afresh after each long gap, and every piece is labelled alone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetspark.functions.geo import with_geodesic
from fleetspark.functions.temporal import hour_of, seconds_between, time_period
from fleetspark.operators.places import nearest_place
from fleetspark.operators.quantiles import exact_quantiles
from fleetspark.operators.runs import (
    SEGMENT_ROWS,
    lag_along_track,
    long_tracks_apart,
    row_number_along_track,
    running_sum_along_track,
    segment_tracks,
)
from fleetspark.operators.states import IDLING, ON_THE_MOVE, STOPPING, label_states
from fleetspark.operators.substates import label_substates

CONTINUOUS_COLUMNS = ["deviceId", "piece_no", "gpsTime", "latitude", "longitude", "deviceSpeed", "state",
                      "duration_secs", "poi_type", "substate"]


def label_pieces(pieces: DataFrame, pois: DataFrame, keep: Sequence[str] = (),
                 segment_rows: int = SEGMENT_ROWS) -> DataFrame:
    """State and substate of every ping, with each piece a track of its own.

    ``keep`` names further columns of ``pieces`` to pass on."""
    tracks = pieces.withColumn("deviceId", F.struct("deviceId", "piece_no")).drop("piece_no")
    labelled = long_tracks_apart(tracks, lambda part, rows: label_substates(
        label_states(part, segment_rows=rows), pois, segment_rows=rows), segment_rows)
    return labelled.select("deviceId.deviceId", "deviceId.piece_no", *CONTINUOUS_COLUMNS[2:], *keep)


def _near_target(df: DataFrame, targets: DataFrame, end: str, radius_m: float) -> DataFrame:
    """Add ``<end>_target``: the target nearest to the position in the struct ``end``, if within ``radius_m``."""
    placed = df.withColumn("latitude", F.col(f"{end}.latitude")).withColumn("longitude", F.col(f"{end}.longitude"))
    found = nearest_place(placed, targets, radius_m, "target_seq", ["Target"], "latitude", "longitude")
    return found.withColumn(f"{end}_target", F.col("_nearest.Target")).drop("_nearest", "latitude", "longitude")


def find_trips(tracks: DataFrame, targets: DataFrame, radius_m: float = 5_000.0,
               segment_rows: int = SEGMENT_ROWS) -> DataFrame:
    """One row per trip, not numbered yet: from the last ping of a stop to the first ping of the
    next stop in the same piece.

    A stop is a run of consecutive idling or stopping pings.  Driving before a
    piece's first stop or after its last one is no trip.  Legs are summed per
    trip, so no task holds a track.
    """
    keys = ("deviceId", "piece_no")
    point = F.struct("gpsTime", "latitude", "longitude")
    pings = tracks.select(*keys, "gpsTime", "latitude", "longitude", "deviceSpeed",
                          F.col("state").isin(IDLING, STOPPING).alias("_stopped"))
    legs = lag_along_track(segment_tracks(pings, keys=keys, max_rows=segment_rows),
                           ["gpsTime", "latitude", "longitude", "_stopped"], keys=keys)
    arrives = F.col("_stopped") & ~F.coalesce("prev__stopped", F.lit(False))
    legs = running_sum_along_track(legs.withColumn("_arrives", arrives), F.col("_arrives").cast("int"), "_stops", keys)
    # The leg into a stop still belongs to the trip that the stop before it began.
    driven = legs.withColumn("_trip", F.col("_stops") - F.col("_arrives").cast("int")).where(
        (F.col("_trip") > 0) & (~F.col("_stopped") | F.col("_arrives")))
    driven = with_geodesic(driven, "prev_latitude", "prev_longitude", "latitude", "longitude", "_leg_m")
    left = F.struct(*[F.col(f"prev_{c}").alias(c) for c in ("gpsTime", "latitude", "longitude")])
    trips = driven.groupBy(*keys, "_trip").agg(
        F.max(F.when(F.col("prev__stopped"), left)).alias("from"),
        F.max(F.when(F.col("_arrives"), point)).alias("to"),
        F.sum("_leg_m").alias("distance_m"),
    ).where(F.col("to").isNotNull())
    trips = _near_target(_near_target(trips, targets, "from", radius_m), targets, "to", radius_m)
    return trips.select("deviceId", "piece_no", "_trip", F.col("from.gpsTime").alias("depart_time"),
                        F.col("to.gpsTime").alias("arrive_time"), "distance_m", "from_target", "to_target")


def number_trips(trips: DataFrame, segment_rows: int = SEGMENT_ROWS) -> DataFrame:
    """The trip log: ``find_trips`` with ``trip_no``, from 1 per device in time order.

    ``trips`` is read more than once, so pass a written table."""
    numbered = row_number_along_track(
        segment_tracks(trips, time_col="depart_time", max_rows=segment_rows), "trip_no",
        order=("depart_time", "piece_no", "_trip"))
    return numbered.select(
        "deviceId", F.col("trip_no").cast("long").alias("trip_no"), "depart_time", "arrive_time",
        (seconds_between("depart_time", "arrive_time") / 60).alias("duration_min"),
        "distance_m", "from_target", "to_target")


def trip_log(tracks: DataFrame, targets: DataFrame, radius_m: float = 5_000.0,
             segment_rows: int = SEGMENT_ROWS) -> DataFrame:
    """``find_trips`` and ``number_trips`` in one."""
    return number_trips(find_trips(tracks, targets, radius_m, segment_rows), segment_rows)


# What a row of the trip matrix covers, and the columns that tell such rows apart.
TRIP_LEVELS = {
    "period": ["from_target", "to_target", "period"],
    "pair": ["from_target", "to_target"],
    "from": ["from_target"],
    "to": ["to_target"],
    "all": [],
}


def trip_matrix(trips: DataFrame, zone: str = "Asia/Kolkata", elsewhere: str = "elsewhere") -> DataFrame:
    """Trips, trucks, median minutes and mean length between targets by time of
    day, with all subtotals.

    ``trips`` is a ``trip_log``.  Each row's ``level`` says what it covers; the
    columns that the level doesn't name are null.
    """
    names = ["from_target", "to_target", "period"]
    placed = trips.select(
        *[F.coalesce(c, F.lit(elsewhere)).alias(c) for c in names[:2]],
        time_period(hour_of("depart_time", zone)).alias("period"), "deviceId", "duration_min", "distance_m")
    # Blanks stand for the columns a level doesn't name: the median joins on all of them.
    levels = F.array(*[F.struct(F.lit(level).alias("level"), *[(F.col(c) if c in named else F.lit("")).alias(c) for c in names])
                       for level, named in TRIP_LEVELS.items()])
    rows = placed.select(F.explode(levels).alias("at"), "deviceId", "duration_min", "distance_m").select(
        "at.*", "deviceId", "duration_min", "distance_m")
    keys = ["level", *names]
    totals = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("trips"), F.count_distinct("deviceId").alias("trucks"),
        (F.avg("distance_m") / 1_000).alias("mean_km"))
    medians = exact_quantiles(rows, "duration_min", {"median_min": 0.5}, keys=keys).drop("n")
    named = {c: F.when(F.col("level").isin([level for level, has in TRIP_LEVELS.items() if c in has]), F.col(c)) for c in names}
    return totals.join(medians, keys, "left").select(
        "level", *[value.alias(c) for c, value in named.items()], "trips", "trucks", "median_min", "mean_km")


def congestion_grid(tracks: DataFrame, zone: str = "Asia/Kolkata") -> DataFrame:
    """Speed and share of congested pings per hundredth-degree cell and local
    hour, over the moving pings."""
    def cell(name):
        # Positions have 6 decimals; whole millionths keep cell edges exact.
        return F.floor(F.round(F.col(name) * 1e6) / 1e4).cast("int")

    jammed = F.count_if(F.col("substate") == "congestion")
    return tracks.where(F.col("state") == ON_THE_MOVE).groupBy(
        cell("latitude").alias("cell_lat"), cell("longitude").alias("cell_lon"),
        hour_of("gpsTime", zone).cast("int").alias("hour"),
    ).agg(
        F.count(F.lit(1)).alias("pings"),
        F.count_distinct("deviceId").alias("devices"),
        F.avg("deviceSpeed").alias("mean_speed"),
        jammed.alias("congested"),
        (jammed / F.count(F.lit(1))).alias("congested_share"),
    )


def poi_type_stops(substates: DataFrame, segment_rows: int = SEGMENT_ROWS) -> DataFrame:
    """Pings, devices and seconds idling and stopping per type of the nearest
    point of interest.

    Two consecutive pings of a device in the same standing state add the time
    between them to the type of the earlier one.
    """
    pings = substates.select("deviceId", "gpsTime", "latitude", "longitude", "deviceSpeed", "state", "poi_type")
    legs = lag_along_track(segment_tracks(pings, max_rows=segment_rows), ["gpsTime", "state", "poi_type"])

    def standing(state):
        both = (F.col("state") == state) & (F.col("prev_state") == state)
        return F.sum(F.when(both, seconds_between("prev_gpsTime", "gpsTime")))

    seconds = legs.groupBy(F.col("prev_poi_type").alias("poi_type")).agg(
        standing(IDLING).alias("idling_secs"), standing(STOPPING).alias("stopping_secs"))
    return pings.groupBy("poi_type").agg(
        F.count(F.lit(1)).alias("pings"), F.count_distinct("deviceId").alias("devices"),
    ).join(seconds, "poi_type", "left").select(
        "poi_type", "pings", "devices", F.coalesce("idling_secs", F.lit(0.0)).alias("idling_secs"),
        F.coalesce("stopping_secs", F.lit(0.0)).alias("stopping_secs"))

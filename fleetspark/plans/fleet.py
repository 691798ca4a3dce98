"""Fleet jobs: ingest, target matching, cleaning and motion-state labelling.

Every job takes a Spark session and the folder that holds the tables
(``<name>.parquet``) and returns a DataFrame.  Jobs that produce a stage
table write it under the session's shared checkpoint folder and continue
from the written copy, so downstream work restarts from there after a
failure and a rerun on the same input replaces the earlier output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetspark.operators import clean, places, states
from fleetspark.operators import direction as direction_op
from fleetspark.operators import reports as reports_op
from fleetspark.operators import substates as substates_op
from fleetspark.operators.runs import long_tracks_apart
from fleetspark.operators.util import is_empty
from fleetspark.sources.tables import load_places, read_table, select_days
from fleetspark.sources.workspace import Workspace

STATE_COLUMNS = [
    "deviceId", "gpsTime", "latitude", "longitude", "deviceSpeed", "ignition", "orientation",
    "vehicleClass", "data_source", "Target", "state", "duration_secs", "time_period",
]


def ingest_daily_pings(spark: SparkSession, tables_dir: str, first_day=None, last_day=None,
                       workspace: Workspace | None = None, fresh: bool = True) -> DataFrame:
    """Merged ping table of the daily files in an inclusive day range (all days
    by default), read with the declared schema; rows pass through unchanged."""
    ws = workspace or Workspace(spark, tables_dir)
    return ws.stage(
        "merged",
        lambda: select_days(read_table(spark, tables_dir, "pings"), first_day, last_day),
        params={"days": [first_day, last_day]}, reuse=not fresh)


def match_targets(spark: SparkSession, tables_dir: str, radius_m: float = 5_000.0,
                  pings: DataFrame | None = None, workspace: Workspace | None = None,
                  fresh: bool = True, params=None) -> DataFrame:
    """Raw pings of devices that came within ``radius_m`` of a target, with the
    device's first target in target order."""
    ws = workspace or Workspace(spark, tables_dir)
    raw = pings if pings is not None else read_table(spark, tables_dir, "pings")
    _, targets = load_places(spark, tables_dir)
    if pings is None:
        params = {"input": "pings", "radius_m": radius_m}
    return ws.stage("matched", lambda: places.match_targets(raw, targets, radius_m),
                    params=params, reuse=not fresh)


def _track_cutoffs(ws: Workspace, raw: DataFrame) -> DataFrame:
    """Written per-device track cutoffs of the validated pings (a small table)."""
    return ws.save("track_cutoffs", clean.track_cutoffs(clean.validate_pings(raw, convert_time=False)))


def clean_tracks(spark: SparkSession, tables_dir: str, pings: DataFrame | None = None,
                 workspace: Workspace | None = None, stage: str = "cleaned",
                 fresh: bool = True, params=None) -> DataFrame:
    """Validated, jump-filtered heavy-truck pings."""
    ws = workspace or Workspace(spark, tables_dir)
    raw = pings if pings is not None else read_table(spark, tables_dir, "pings")
    return ws.stage(stage, lambda: clean.clean_tracks(raw, cutoffs=_track_cutoffs(ws, raw)),
                    params=params, reuse=not fresh)


def preprocess_fleet(spark: SparkSession, tables_dir: str, first_day=None, last_day=None,
                     radius_m: float = 5_000.0, workspace: Workspace | None = None,
                     fresh: bool = True) -> DataFrame:
    """Merge daily files, match devices to targets on the raw pings, then clean.

    Matching sees uncleaned pings, so a device can be matched through a ping
    that cleaning later drops.  Without targets the match is skipped and
    ``Target`` is null.  The merged, matched and preprocessed pings are each
    written as a stage, and each step reads the stage before it; with
    ``fresh`` all are rebuilt and replaced.
    """
    ws = workspace or Workspace(spark, tables_dir)
    params = {"days": [first_day, last_day], "radius_m": radius_m}
    if not fresh and ws.is_current("preprocessed", params):
        return ws.load("preprocessed")
    merged = ingest_daily_pings(spark, tables_dir, first_day, last_day, workspace=ws, fresh=fresh)
    _, targets = load_places(spark, tables_dir)
    if is_empty(targets):
        matched = merged.withColumn("Target", F.lit(None).cast("string"))
    else:
        matched = match_targets(spark, tables_dir, radius_m, pings=merged, workspace=ws, fresh=fresh,
                                params={"input": "merged", **params})
    cleaned = clean.clean_tracks(matched, cutoffs=_track_cutoffs(ws, matched))
    return ws.save("preprocessed", cleaned, signature=ws.signature("preprocessed", params))


def label_states(spark: SparkSession, tables_dir: str, workspace: Workspace | None = None,
                 fresh: bool = True) -> DataFrame:
    """Preprocessed pings labelled on-the-move, idling or stopping, with run
    duration and four-hour time period; written as the states table."""
    ws = workspace or Workspace(spark, tables_dir)
    pre = preprocess_fleet(spark, tables_dir, workspace=ws, fresh=False)
    return ws.stage("states", lambda: long_tracks_apart(
        pre, lambda tracks, rows: states.label_states(tracks, segment_rows=rows)).select(*STATE_COLUMNS), reuse=not fresh)


def stop_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per slow run of each preprocessed device track."""
    return states.stop_segments(preprocess_fleet(spark, tables_dir, fresh=False))


def calendar_features(spark: SparkSession, tables_dir: str, zone: str = "UTC") -> DataFrame:
    """Date, hour, day of week (Monday = 0), day type and time period of each cleaned ping."""
    return reports_op.calendar_features(clean_tracks(spark, tables_dir, fresh=False), zone)


def normalize_timestamps(spark: SparkSession, tables_dir: str, unit: str = "ms",
                         table: str | None = None, column: str = "gpsTime") -> DataFrame:
    """Raw time values as text beside their timestamp; bad values give null."""
    from fleetspark.functions.temporal import epoch_ms_to_timestamp, epoch_s_to_timestamp, parse_wall_clock_utc

    table = table or ("site_pings" if unit == "text" else "pings")
    raw = read_table(spark, tables_dir, table).select(F.col(column).alias("_v"))
    if unit == "ms":
        ts = epoch_ms_to_timestamp(F.col("_v").cast("bigint"))
    elif unit == "s":
        ts = epoch_s_to_timestamp(F.col("_v").cast("bigint"))
    elif unit == "text":
        ts = parse_wall_clock_utc(F.col("_v").cast("string"))
    else:
        raise ValueError(f"unknown time unit {unit!r}; use 'ms', 's' or 'text'")
    return raw.select(F.col("_v").cast("string").alias("raw"), ts.alias("ts"))


def label_substates(spark: SparkSession, tables_dir: str, workspace: Workspace | None = None,
                    fresh: bool = True) -> DataFrame:
    """Labelled pings refined into logistics substates by the nearest point of
    interest, with substate run durations; written as the substates table."""
    ws = workspace or Workspace(spark, tables_dir)
    st = label_states(spark, tables_dir, workspace=ws, fresh=False)
    pois, _ = load_places(spark, tables_dir)
    return ws.stage(
        "substates",
        lambda: long_tracks_apart(st, lambda tracks, rows: substates_op.label_substates(
            tracks, pois, segment_rows=rows)).select(*substates_op.SUBSTATE_COLUMNS),
        reuse=not fresh)


def state_speed_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports_op.state_speed_stats(label_states(spark, tables_dir, fresh=False))


def state_duration_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports_op.state_duration_stats(label_states(spark, tables_dir, fresh=False))


def state_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports_op.value_counts(label_states(spark, tables_dir, fresh=False), "state")


def substate_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports_op.substate_distribution(label_substates(spark, tables_dir, fresh=False))


def state_substate_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports_op.value_counts(label_substates(spark, tables_dir, fresh=False), "state", "substate")


def top_substates(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    return reports_op.top_substates(label_substates(spark, tables_dir, fresh=False), n)


def hourly_substates(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    return reports_op.hourly_substates(label_substates(spark, tables_dir, fresh=False), n)


def substate_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    eps = substates_op.substate_episodes(label_substates(spark, tables_dir, fresh=False))
    return eps.select("deviceId", "episode_no", "gpsTime", "substate", "state", "duration_secs",
                      "substate_duration_sec")


def episode_duration_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports_op.episode_duration_stats(substate_episodes(spark, tables_dir))


def episode_filter_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    ws = Workspace(spark, tables_dir)
    subs = label_substates(spark, tables_dir, workspace=ws, fresh=False)
    return reports_op.episode_filter_audit(subs, substates_op.substate_episodes(subs))


def transition_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    ws = Workspace(spark, tables_dir)
    matrix = reports_op.transition_matrix(label_substates(spark, tables_dir, workspace=ws, fresh=False))
    return ws.save("transition_matrix", matrix)


def vehicle_class_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    ws = Workspace(spark, tables_dir)
    whole = ws.is_current("merged", {"days": [None, None]})
    pings = ws.load("merged") if whole else select_days(read_table(spark, tables_dir, "pings"))
    return reports_op.vehicle_class_distribution(pings)


def weekday_weekend_counts(spark: SparkSession, tables_dir: str, n: int = 4) -> DataFrame:
    return reports_op.weekday_weekend_counts(label_substates(spark, tables_dir, fresh=False), n)


def weekday_weekend_shares(spark: SparkSession, tables_dir: str, n: int = 4) -> DataFrame:
    return reports_op.weekday_weekend_shares(weekday_weekend_counts(spark, tables_dir, n))


def curfew_violations(spark: SparkSession, tables_dir: str, window=("06:00:00", "22:00:00"),
                      min_points: int = 2, threshold: float = 0.5, box=reports_op.WORLD_BOX, zone: str = "UTC") -> DataFrame:
    """Share of trucks whose normal-driving pings in ``box`` fall mostly in the banned
    window of ``zone``'s time of day; the per-device table is written beside it."""
    ws = Workspace(spark, tables_dir)
    summary, per_device = reports_op.curfew_violations(
        label_substates(spark, tables_dir, workspace=ws, fresh=False), window, min_points=min_points, threshold=threshold,
        box=box, zone=zone)
    ws.save("curfew_devices", per_device)
    return summary


def peak_window_violations(spark: SparkSession, tables_dir: str, box=reports_op.WORLD_BOX, zone: str = "UTC") -> DataFrame:
    """As ``curfew_violations``, over the two peak windows and trucks with at least three pings."""
    ws = Workspace(spark, tables_dir)
    summary, per_device = reports_op.peak_window_violations(
        label_substates(spark, tables_dir, workspace=ws, fresh=False), box=box, zone=zone)
    ws.save("peak_window_devices", per_device)
    return summary


def analysis_readiness(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, targets = load_places(spark, tables_dir)
    return reports_op.analysis_readiness(label_substates(spark, tables_dir, fresh=False), targets)


def duration_heat_points(spark: SparkSession, tables_dir: str, substate: str = "resting") -> DataFrame:
    return reports_op.duration_heat_points(label_substates(spark, tables_dir, fresh=False), substate)


def trajectory_direction(spark: SparkSession, tables_dir: str, workspace: Workspace | None = None) -> DataFrame:
    ws = workspace or Workspace(spark, tables_dir)
    _, targets = load_places(spark, tables_dir)
    return direction_op.trajectory_direction(label_states(spark, tables_dir, workspace=ws, fresh=False), targets)


def attach_direction(spark: SparkSession, tables_dir: str, fresh: bool = True) -> DataFrame:
    """Labelled pings with their device's direction; the direction table and
    the joined table are written."""
    ws = Workspace(spark, tables_dir)
    st = label_states(spark, tables_dir, workspace=ws, fresh=False)
    _, targets = load_places(spark, tables_dir)
    dirs = ws.stage("directions", lambda: direction_op.trajectory_direction(st, targets), reuse=not fresh)
    return ws.stage("with_direction", lambda: direction_op.attach_direction(st, dirs), reuse=not fresh)


def direction_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return direction_op.direction_distribution(attach_direction(spark, tables_dir, fresh=False))


def direction_by_daypart(spark: SparkSession, tables_dir: str) -> DataFrame:
    return direction_op.direction_by_daypart(attach_direction(spark, tables_dir, fresh=False))


def direction_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return direction_op.direction_by_hour(attach_direction(spark, tables_dir, fresh=False))


def peak_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    return direction_op.peak_hours(direction_by_hour(spark, tables_dir))


def direction_samples(spark: SparkSession, tables_dir: str, n: int = 1000, seed: int = 42) -> DataFrame:
    return direction_op.direction_samples(attach_direction(spark, tables_dir, fresh=False), n, seed)


def substate_map_layers(spark: SparkSession, tables_dir: str, top: int = 3, min_count: int = 100,
                        n: int = 1000, seed: int = 42) -> DataFrame:
    """Map layers of the most common substates: up to ``n`` seeded points each."""
    subs = label_substates(spark, tables_dir, fresh=False)
    layers = reports_op.top_substates(subs, top).where(F.col("count") > min_count)
    pts = subs.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).join(
        F.broadcast(layers), "substate", "inner")
    cols = ["deviceId", "gpsTime", "latitude", "longitude"]
    drawn = direction_op.seeded_sample(pts.select("substate", "rank", "count", *cols), "substate", n, seed, cols)
    return drawn.select("substate", "rank", "count", *cols)


def track_polylines(spark: SparkSession, tables_dir: str, max_vehicles: int = 300) -> DataFrame:
    from fleetspark.operators import layers as layers_op

    return layers_op.track_polylines(preprocess_fleet(spark, tables_dir, fresh=False), max_vehicles)


def device_by_index(spark: SparkSession, tables_dir: str, index: int = 0) -> DataFrame:
    from fleetspark.operators import layers as layers_op

    return layers_op.device_by_index(label_states(spark, tables_dir, fresh=False), index)


def jump_filter_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per device, the raw pings and how many cleaning drops as invalid, after
    a track-ending gap or as jumps, and how many it keeps."""
    from fleetspark.operators import summaries

    ws = Workspace(spark, tables_dir)
    raw = read_table(spark, tables_dir, "pings")
    return summaries.jump_filter_audit(raw, cutoffs=_track_cutoffs(ws, raw))


def device_day_summary(spark: SparkSession, tables_dir: str, zone: str = "UTC") -> DataFrame:
    """Per device and day: pings, distance along the cleaned track and time
    in each motion state, from the labelled table."""
    from fleetspark.operators import summaries

    return summaries.device_day_summary(label_states(spark, tables_dir, fresh=False), zone)


def target_dwell_report(spark: SparkSession, tables_dir: str, radius_m: float = 5_000.0) -> DataFrame:
    """Per target site: devices seen within the radius, their pings and the
    time spent near it, from the labelled table."""
    from fleetspark.operators import summaries

    _, targets = load_places(spark, tables_dir)
    return summaries.target_dwell_report(label_states(spark, tables_dir, fresh=False), targets, radius_m)

"""Fleet reports over labelled pings.

All are aggregations: partial aggregation runs before the shuffle, so a hot
device or a dominant state costs no more than any other key.  Percentages and
shares are taken over the small aggregated result.  Top-N lists are computed
once and joined back as a broadcast of at most N rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetspark.functions.bands import round_half_even
from fleetspark.functions.geo import in_box
from fleetspark.functions.temporal import (
    clock_seconds, date_of, day_of_week, day_type, hour_of, in_daily_window, seconds_of_day, time_period,
)
from fleetspark.operators.quantiles import exact_quantiles
from fleetspark.operators.runs import SEGMENT_ROWS, lag_along_track, segment_tracks

# Description of each vehicle class code.
VEHICLE_CLASSES = {
    1: "Light passenger van/minibus",
    2: "Medium truck",
    3: "Heavy truck",
    4: "Bus",
    5: "Ambulance",
    6: "Pick-up",
    7: "Tractor",
    8: "Tricycle",
    9: "Scooter/motorbike",
}

WORLD_BOX = (-90.0, 90.0, -180.0, 180.0)


def _share(df: DataFrame, count_col: str, out: str, scale: float = 100.0, by=None) -> DataFrame:
    w = Window.partitionBy(*(by or []))
    return df.withColumn(out, F.col(count_col) * scale / F.sum(count_col).over(w))


def state_speed_stats(df: DataFrame, state_col: str = "state", speed_col: str = "deviceSpeed") -> DataFrame:
    s = F.col(speed_col)
    return df.groupBy(state_col).agg(
        round_half_even(F.avg(s)).alias("speed_mean"),
        round_half_even(F.var_samp(s)).alias("speed_variance"),
        round_half_even(F.stddev_samp(s)).alias("speed_std"),
        F.count(F.lit(1)).alias("record_count"),
    )


def state_duration_stats(df: DataFrame, state_col: str = "state", duration_col: str = "duration_secs") -> DataFrame:
    """Per state over pings with a duration: a long run counts once per ping.
    The exact median comes from ``exact_quantiles``."""
    d = F.col(duration_col)
    rows = df.where(d.isNotNull())
    agg = rows.groupBy(state_col).agg(
        round_half_even(F.avg(d)).alias("avg_duration_sec"),
        round_half_even(F.stddev_samp(d)).alias("std_duration_sec"),
        F.count(F.lit(1)).alias("segment_count"),
    )
    med = _by_key(agg, exact_quantiles(rows, duration_col, {"_median": 0.5}, [state_col]), [state_col])
    return med.select(
        state_col, "avg_duration_sec", round_half_even(F.col("_median")).alias("median_duration_sec"),
        "std_duration_sec", "segment_count",
        round_half_even(F.col("avg_duration_sec") / 3600).alias("avg_duration_hours"))


def _by_key(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Left join of two per-key aggregates on keys that may be null."""
    r = right.drop("n").select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                               *[c for c in right.columns if c not in keys and c != "n"])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"_r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(r, cond, "left").drop(*[f"_r_{k}" for k in keys])


def value_counts(df: DataFrame, *cols: str) -> DataFrame:
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias("count"))


def substate_distribution(df: DataFrame) -> DataFrame:
    return _share(value_counts(df, "substate"), "count", "percentage")


def top_substates(df: DataFrame, n: int = 5) -> DataFrame:
    """Substates ranked by ping count (ties by name); ranks 1..n."""
    counts = value_counts(df, "substate")
    w = Window.orderBy(F.col("count").desc(), F.col("substate").asc())
    return (
        counts.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= n)
        .select("rank", "substate", "count")
    )


def _keep_top(df: DataFrame, n: int) -> DataFrame:
    top = F.broadcast(top_substates(df, n).select("substate"))
    return df.join(top, "substate", "left_semi")


def hourly_substates(df: DataFrame, n: int = 5, zone: str = "UTC") -> DataFrame:
    kept = _keep_top(df, n).withColumn("hour", hour_of("gpsTime", zone))
    return value_counts(kept, "hour", "substate")


def episode_duration_stats(episodes: DataFrame, duration_col: str = "duration_secs",
                           min_duration_sec: float = 5.0) -> DataFrame:
    d = F.col(duration_col)
    rows = episodes.where(d >= min_duration_sec)
    stats = rows.groupBy("substate").agg(
        F.avg(d).alias("mean"),
        F.stddev_samp(d).alias("std"),
        F.count(F.lit(1)).alias("count"),
        F.sum(d).alias("total"),
    )
    med = exact_quantiles(rows, duration_col, {"median": 0.5}, ["substate"])
    stats = _by_key(stats, med, ["substate"]).select("substate", "mean", "median", "std", "count", "total")
    return stats.orderBy(F.col("count").desc(), F.col("substate").asc())


def episode_filter_audit(substates: DataFrame, episodes: DataFrame, duration_col: str = "duration_secs",
                         min_duration_sec: float = 5.0) -> DataFrame:
    """One row auditing the episode duration cut, from a single aggregate over
    the labelled rows and the episodes tagged apart."""
    tagged = substates.select(F.lit(True).alias("_row"), F.lit(None).cast("double").alias("_d")).unionByName(
        episodes.select(F.lit(False).alias("_row"), F.col(duration_col).cast("double").alias("_d")))
    d, is_row = F.col("_d"), F.col("_row")
    kept = ~is_row & F.coalesce(d >= min_duration_sec, F.lit(False))
    agg = tagged.agg(
        F.count_if(is_row).alias("rows"),
        F.count_if(~is_row).alias("episodes"),
        F.count_if(kept).alias("kept"),
        F.min(F.when(~is_row, d)).alias("min_before"),
        F.max(F.when(~is_row, d)).alias("max_before"),
        F.min(F.when(kept, d)).alias("min_after"),
        F.max(F.when(kept, d)).alias("max_after"),
    )
    removed = F.col("episodes") - F.col("kept")
    return agg.select(
        "rows", "episodes", "kept", removed.alias("removed"),
        F.coalesce(F.try_divide(removed * 100.0, F.col("episodes")), F.lit(0.0)).alias("removed_pct"),
        "min_before", "max_before", "min_after", "max_after",
    )


def transition_matrix(df: DataFrame, segment_rows: int = SEGMENT_ROWS) -> DataFrame:
    """Counts of (substate, next substate) within devices over every ordered
    pair of observed labels, zero-filled.  Each ping after a device's first
    forms one pair with the ping before it."""
    seg = segment_tracks(df.select("deviceId", "gpsTime", "latitude", "longitude", "deviceSpeed", "substate"),
                         max_rows=segment_rows)
    prev = lag_along_track(seg.withColumn("_one", F.lit(1)), ["substate", "_one"])
    pairs = (
        prev.where(F.col("prev__one").isNotNull())
        .groupBy(F.col("prev_substate").alias("from_substate"), F.col("substate").alias("to_substate"))
        .agg(F.count(F.lit(1)).alias("count"))
    )
    # The label vocabulary is small and fixed, so the full grid is built by
    # exploding one collected set of labels twice.
    labels = df.agg(F.array_sort(F.collect_set("substate")).alias("_labels"))
    grid = labels.select(F.explode("_labels").alias("from_substate"), "_labels").select(
        "from_substate", F.explode("_labels").alias("to_substate"))
    return (
        grid.join(pairs, ["from_substate", "to_substate"], "left")
        .select("from_substate", "to_substate", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"))
    )


def vehicle_class_distribution(df: DataFrame) -> DataFrame:
    cls = F.col("vehicleClass").cast("double")
    kept = df.where(cls.isin([float(k) for k in VEHICLE_CLASSES])).withColumn(
        "vehicleClass", cls.cast("int"))
    counts = kept.groupBy("vehicleClass").agg(F.count(F.lit(1)).alias("Count"))
    lookup = F.create_map(*[x for k, v in VEHICLE_CLASSES.items() for x in (F.lit(k), F.lit(v))])
    return _share(counts, "Count", "Percentage").select(
        "vehicleClass", "Count", round_half_even("Percentage").alias("Percentage"),
        lookup[F.col("vehicleClass")].alias("Description"),
    )


def with_day_type(df: DataFrame, zone: str = "UTC") -> DataFrame:
    return df.withColumn("day_type", day_type(day_of_week("gpsTime", zone)))


def weekday_weekend_counts(df: DataFrame, n: int = 4, zone: str = "UTC") -> DataFrame:
    kept = with_day_type(_keep_top(df, n), zone)
    return kept.groupBy("substate").agg(
        F.count(F.when(F.col("day_type") == "Weekday", 1)).alias("weekday_count"),
        F.count(F.when(F.col("day_type") == "Weekend", 1)).alias("weekend_count"),
    ).select(
        "substate",
        F.when(F.col("weekday_count") > 0, F.col("weekday_count")).alias("weekday_count"),
        F.when(F.col("weekend_count") > 0, F.col("weekend_count")).alias("weekend_count"),
    )


def weekday_weekend_shares(counts: DataFrame) -> DataFrame:
    w = Window.partitionBy()
    return counts.select(
        "substate",
        (F.col("weekday_count") / F.sum("weekday_count").over(w)).alias("weekday_share"),
        (F.col("weekend_count") / F.sum("weekend_count").over(w)).alias("weekend_share"),
    )


def device_violations(df: DataFrame, windows, substate: str = "normal_driving",
                      box=WORLD_BOX, zone: str = "UTC") -> DataFrame:
    """Per device: ``total_points`` of the substate inside the box and
    ``banned_points`` whose time of day lies in any banned window."""
    sod = seconds_of_day("gpsTime", zone)
    banned = None
    for start, end in windows:
        cond = in_daily_window(sod, clock_seconds(start), clock_seconds(end))
        banned = cond if banned is None else (banned | cond)
    sel = df.where((F.col("substate") == substate) & in_box("latitude", "longitude", *box))
    return sel.groupBy("deviceId").agg(
        F.count(F.lit(1)).alias("total_points"),
        F.count_if(banned).alias("banned_points"),
    )


def violation_summary(per_device: DataFrame, min_points: int = 2, threshold: float = 0.5) -> DataFrame:
    q = per_device.where(F.col("total_points") >= min_points)
    agg = q.agg(
        F.count(F.lit(1)).alias("total_vehicles"),
        F.count_if(F.col("banned_points") / F.col("total_points") > threshold).alias("violators"),
    )
    return agg.select(
        "total_vehicles", "violators",
        F.coalesce(F.try_divide(F.col("violators").cast("double"), F.col("total_vehicles")),
                   F.lit(0.0)).alias("violation_ratio"),
    )


def curfew_violations(df: DataFrame, window=("06:00:00", "22:00:00"), substate: str = "normal_driving",
                      min_points: int = 2, threshold: float = 0.5, box=WORLD_BOX, zone: str = "UTC"):
    """Returns ``(summary, per_device)``."""
    per_device = device_violations(df, [window], substate, box, zone)
    return violation_summary(per_device, min_points, threshold), per_device


def peak_window_violations(df: DataFrame, windows=(("08:00:00", "11:00:00"), ("17:00:00", "21:00:00")),
                           substate: str = "normal_driving", min_points: int = 3, threshold: float = 0.5,
                           box=WORLD_BOX, zone: str = "UTC"):
    per_device = device_violations(df, list(windows), substate, box, zone)
    return violation_summary(per_device, min_points, threshold), per_device


def calendar_features(df: DataFrame, zone: str = "UTC") -> DataFrame:
    dow = day_of_week("gpsTime", zone)
    hour = hour_of("gpsTime", zone)
    return df.select(
        "deviceId", "gpsTime",
        date_of("gpsTime", zone).alias("date"),
        hour.alias("hour"),
        dow.alias("day_of_week"),
        day_type(dow).alias("day_type"),
        time_period(hour).alias("time_period"),
    )


def analysis_readiness(substates: DataFrame, targets: DataFrame, zone: str = "UTC") -> DataFrame:
    """Which fleet reports can run, from one aggregate over the labelled rows
    and the target rows tagged apart."""
    dow = day_of_week("gpsTime", zone)
    rows = substates.select(
        F.lit(True).alias("_row"), date_of("gpsTime", zone).alias("_date"), dow.alias("_dow"),
        "substate", (F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).alias("_pos"),
        F.col("Target").isNotNull().alias("_tgt"),
    )
    tagged = rows.unionByName(targets.select(F.lit(False).alias("_row")), allowMissingColumns=True)
    is_row = F.col("_row")
    stats = tagged.agg(
        F.count_if(is_row).alias("rows"),
        F.count_distinct(F.when(is_row, F.col("_date"))).alias("dates"),
        F.count_if(is_row & (F.col("_dow") < 5)).alias("weekday_rows"),
        F.count_if(is_row & (F.col("_dow") >= 5)).alias("weekend_rows"),
        F.count_distinct(F.when(is_row, F.col("substate"))).alias("substates"),
        F.count_if(is_row & F.col("_pos")).alias("position_rows"),
        F.count_if(is_row & F.col("_tgt")).alias("target_rows"),
        F.count_if(~is_row).alias("n_targets"),
    )
    r = F.col("rows")
    return stats.select(
        r.alias("rows"),
        ((r >= 10) & (F.col("dates") >= 2) & (F.col("weekday_rows") > 0) & (F.col("weekend_rows") > 0)
         & (F.col("substates") >= 2)).alias("temporal"),
        ((r >= 10) & (F.col("position_rows") > 0)).alias("violation"),
        ((r >= 10) & (F.col("target_rows") > 0) & (F.col("n_targets") > 0)).alias("direction"),
        ((r >= 50) & (F.col("position_rows") > 0)).alias("map"),
    )


def duration_heat_points(df: DataFrame, substate: str = "resting", box=WORLD_BOX) -> DataFrame:
    sel = df.where((F.col("substate") == substate) & F.col("duration_secs").isNotNull()
                   & in_box("latitude", "longitude", *box))
    weight = F.col("duration_secs") / 60.0
    return sel.select("deviceId", "gpsTime", "latitude", "longitude", weight.alias("weight_min"),
                      (4 + F.log1p(weight)).alias("marker_size"))

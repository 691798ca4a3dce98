"""Study of one port site: visitors, dwell clusters, geofence crossings.

* ``area_visitors``: whole tracks of devices seen inside a small site box.
* ``dwell_clusters``: DBSCAN of near-stationary pings per device and day.
  Repeated positions are first merged into weights by a Spark aggregation,
  so each Python group holds the distinct positions of one device-day, not
  its pings; the labels are joined back to every ping.
* ``geofence_zones`` / ``geofence_crossings``: in, near or far, and entries and
  exits between adjacent pings of one device on one day.
* Crossing statistics: histograms, kernel density, box-plot figures and
  per-hour means, all as aggregations over the crossings table.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetspark.functions.bands import dwell_color, minutes_label
from fleetspark.functions.geo import in_box, within_geodesic
from fleetspark.functions.temporal import date_of, day_of_week, day_type, hour_of, seconds_between
from fleetspark.operators.dbscan import dbscan_labels
from fleetspark.operators.layers import parse_site_pings
from fleetspark.operators.quantiles import exact_quantiles
from fleetspark.operators.runs import SEGMENT_ROWS, lag_along_track, segment_tracks

# Small site box that defines a visit and keeps a dwell.
SITE_BOX = (22.534, 22.546, 88.294, 88.308)
# Study rectangle, site centre and circle radius of the geofence.
STUDY_RECT = (22.52, 22.56, 88.28, 88.32)
SITE_CENTRE = (22.54238, 88.304)
SITE_RADIUS_M = 1_600.0

SITE_COLUMNS = ["deviceId", "gpsTime", "latitude", "longitude", "deviceSpeed"]
SITE_ORDER = ["gpsTime", "latitude", "longitude", "deviceSpeed"]


def area_visitors(site: DataFrame, box=SITE_BOX) -> DataFrame:
    """All valid rows of devices with any valid row inside ``box``."""
    valid = parse_site_pings(site.select(*SITE_COLUMNS))
    visitors = valid.where(in_box("latitude", "longitude", *box)).select("deviceId").distinct()
    return valid.join(visitors, "deviceId", "left_semi").select(*SITE_COLUMNS)


def geofence_zones(df: DataFrame, rect=STUDY_RECT, centre=SITE_CENTRE, radius_m: float = SITE_RADIUS_M) -> DataFrame:
    inside = in_box("latitude", "longitude", *rect)
    near = F.coalesce(
        within_geodesic(F.col("latitude"), F.col("longitude"), F.lit(centre[0]), F.lit(centre[1]), radius_m),
        F.lit(False))
    return df.select(
        *SITE_COLUMNS, inside.alias("inside_area"), near.alias("within_radius"),
        F.when(inside, "in").when(near, "near").otherwise("far").alias("zone"))


def geofence_crossings(zones: DataFrame, segment_rows: int = SEGMENT_ROWS) -> DataFrame:
    """``far`` then ``in`` is an entry, ``in`` then ``far`` an exit, between
    adjacent pings of one device on one calendar day.  Device-days longer
    than ``segment_rows`` are split into time segments (see ``segment_tracks``)."""
    keys = ("deviceId", "date")
    d = zones.withColumn("date", date_of("gpsTime", ntz=True))
    seg = segment_tracks(d, keys=keys, max_rows=segment_rows)
    prev = lag_along_track(seg, ["zone", "gpsTime"], keys=keys, order=SITE_ORDER)
    typed = prev.select(
        "deviceId", "date", "gpsTime", "zone",
        F.col("prev_zone").alias("_pz"), F.col("prev_gpsTime").alias("from_time"),
    ).withColumn(
        "type",
        F.when((F.col("_pz") == "far") & (F.col("zone") == "in"), "entry")
        .when((F.col("_pz") == "in") & (F.col("zone") == "far"), "exit"))
    return typed.where(F.col("type").isNotNull()).select(
        "deviceId", "date", "type", "from_time", F.col("gpsTime").alias("to_time"),
        seconds_between("from_time", "gpsTime").alias("duration_seconds"))


_CLUSTER_SCHEMA = T.StructType([
    T.StructField("deviceId", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("cluster", T.IntegerType()),
])


def _cluster_group(eps: float, min_samples: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        if pdf["w"].sum() < min_samples:
            return pd.DataFrame(columns=[f.name for f in _CLUSTER_SCHEMA.fields])
        pdf = pdf.sort_values(["first_t", "latitude", "longitude"], kind="mergesort")
        labels = dbscan_labels(pdf["latitude"].to_numpy(), pdf["longitude"].to_numpy(),
                               pdf["w"].to_numpy(), eps, min_samples)
        out = pdf[["deviceId", "date", "latitude", "longitude"]].copy()
        out["cluster"] = labels.astype("int32")
        return out[out["cluster"] >= 0]

    return run


def dwell_clusters(visitors: DataFrame, speed_max: float = 1.0, eps: float = 0.0003,
                   min_samples: int = 5) -> DataFrame:
    """Clustered near-stationary rows: DBSCAN per (device, day) on raw degrees."""
    still = (
        visitors.where(F.col("deviceSpeed").isNotNull() & (F.col("deviceSpeed") < speed_max))
        .withColumn("date", date_of("gpsTime", ntz=True))
    )
    positions = still.groupBy("deviceId", "date", "latitude", "longitude").agg(
        F.count(F.lit(1)).alias("w"), F.min("gpsTime").alias("first_t"))
    labelled = positions.groupBy("deviceId", "date").applyInPandas(
        _cluster_group(eps, min_samples), _CLUSTER_SCHEMA)
    return still.join(labelled, ["deviceId", "date", "latitude", "longitude"], "inner").select(
        "deviceId", "date", "gpsTime", "latitude", "longitude", "deviceSpeed", "cluster")


def dwell_summary(clusters: DataFrame, box=SITE_BOX) -> DataFrame:
    """One dwell per (device, day, cluster), kept when its centre is in ``box``."""
    agg = clusters.groupBy("deviceId", "date", "cluster").agg(
        F.min("gpsTime").alias("start_time"), F.max("gpsTime").alias("end_time"),
        F.avg("latitude").alias("latitude"), F.avg("longitude").alias("longitude"))
    return agg.where(in_box("latitude", "longitude", *box)).select(
        "deviceId", "date", "cluster", "start_time", "end_time", "latitude", "longitude",
        (seconds_between("start_time", "end_time") / 60.0).alias("duration_minutes"),
        hour_of("start_time", ntz=True).alias("hour"))


def dwell_hours(summary: DataFrame) -> list[int]:
    """The start hours that occur (at most 24 values)."""
    return sorted(r["hour"] for r in summary.select("hour").distinct().collect())


def dwell_by_hour_pivot(summary: DataFrame, hours: list[int] | None = None) -> DataFrame:
    """Wide table: one row per device, one dwell-minutes column per start hour."""
    hours = dwell_hours(summary) if hours is None else hours
    return summary.groupBy("deviceId").pivot("hour", hours).agg(F.sum("duration_minutes")).na.fill(0.0)


def dwell_by_hour(summary: DataFrame, hours: list[int] | None = None) -> DataFrame:
    """Long table of dwell minutes per device and start hour, zero-filled over
    the hours that occur; a dwell counts wholly in its start hour."""
    hours = dwell_hours(summary) if hours is None else hours
    if not hours:
        return summary.select("deviceId", F.col("hour").cast("int"), F.lit(0.0).alias("dwell_minutes")).limit(0)
    wide = dwell_by_hour_pivot(summary, hours)
    stack = ", ".join(f"{h}, `{h}`" for h in hours)
    return wide.selectExpr("deviceId", f"stack({len(hours)}, {stack}) as (hour, dwell_minutes)").select(
        "deviceId", F.col("hour").cast("int"), F.col("dwell_minutes").cast("double"))


def dwell_bands(summary: DataFrame) -> DataFrame:
    m = F.col("duration_minutes")
    return summary.select("deviceId", "date", "cluster", "duration_minutes",
                          dwell_color(m).alias("color"), minutes_label(m).alias("label"))


def _crossing_parts(crossings: DataFrame) -> DataFrame:
    return crossings.withColumn("hour", hour_of("from_time", ntz=True)).withColumn(
        "day_type", day_type(day_of_week("from_time", ntz=True)))


def crossing_hourly_stats(crossings: DataFrame) -> DataFrame:
    d = F.col("duration_seconds")
    return _crossing_parts(crossings).groupBy("hour", "type").agg(
        F.count(F.lit(1)).alias("n"), F.avg(d).alias("mean_duration"), F.stddev_samp(d).alias("std_duration"))


def crossing_daytype_stats(crossings: DataFrame) -> DataFrame:
    d = F.col("duration_seconds")
    return _crossing_parts(crossings).groupBy("day_type", "hour", "type").agg(
        F.count(F.lit(1)).alias("n"), F.avg(d).alias("mean_duration"), F.stddev_samp(d).alias("std_duration"))


def crossing_box_stats(crossings: DataFrame) -> DataFrame:
    """Quartiles (linear interpolation), 1.5 IQR whiskers and outlier counts
    per start hour and type.  The quartile table (at most 48 rows) is
    broadcast back onto the crossings for the whisker pass."""
    d = F.col("duration_seconds")
    parts = _crossing_parts(crossings).select("hour", "type", "duration_seconds")
    q = exact_quantiles(parts, "duration_seconds", {"q1": 0.25, "median": 0.5, "q3": 0.75}, ["hour", "type"])
    q = q.withColumn("iqr", F.col("q3") - F.col("q1"))
    lo = F.col("q1") - 1.5 * F.col("iqr")
    hi = F.col("q3") + 1.5 * F.col("iqr")
    j = parts.join(F.broadcast(q), ["hour", "type"])
    w = j.groupBy("hour", "type").agg(
        F.min(F.when(d >= lo, d)).alias("whisker_low"),
        F.max(F.when(d <= hi, d)).alias("whisker_high"))
    out = q.join(w, ["hour", "type"])
    outliers = j.join(w, ["hour", "type"]).groupBy("hour", "type").agg(
        F.count_if((d < F.col("whisker_low")) | (d > F.col("whisker_high"))).alias("outliers"))
    return out.join(outliers, ["hour", "type"]).select(
        "hour", "type", "n", "q1", "median", "q3", "iqr", "whisker_low", "whisker_high", "outliers")


def _histogram_view(crossings: DataFrame, view: str, bins: int, max_duration: float | None) -> DataFrame:
    d = F.col("duration_seconds")
    sel = crossings.select("type", "duration_seconds").where(d.isNotNull())
    if max_duration is not None:
        sel = sel.where(d <= max_duration)
    # The shared range is two scalars of one aggregate row.
    lo, hi = sel.agg(F.min(d), F.max(d)).first()
    if lo is None:
        return sel.select(F.lit(view).alias("view"), "type", F.lit(1).alias("bin"),
                          F.lit(0.0).alias("bin_start"), F.lit(0.0).alias("bin_end"),
                          F.lit(0).cast("bigint").alias("count")).limit(0)
    step = (hi - lo) / bins

    def edge(k):
        return F.when(k >= bins, F.lit(float(hi))).otherwise(F.lit(float(lo)) + k * F.lit(step))

    if hi == lo:
        bin_no = F.lit(1)
    else:
        i0 = F.least(F.floor((d - lo) * (bins / (hi - lo))), F.lit(bins - 1)).cast("int")
        bin_no = (
            i0 - F.when(d < edge(i0), 1).otherwise(0)
            + F.when((d >= edge(i0 + 1)) & (i0 != bins - 1), 1).otherwise(0) + 1
        )
    counts = sel.withColumn("bin", bin_no).groupBy("type", "bin").agg(F.count(F.lit(1)).alias("count"))
    grid = sel.select("type").distinct().withColumn("bin", F.explode(F.sequence(F.lit(1), F.lit(bins))))
    grid = grid.withColumn("bin_start", edge(F.col("bin") - 1)).withColumn("bin_end", edge(F.col("bin")))
    return grid.join(counts, ["type", "bin"], "left").select(
        F.lit(view).alias("view"), "type", F.col("bin").cast("int"), "bin_start", "bin_end",
        F.coalesce("count", F.lit(0)).cast("bigint").alias("count"))


def crossing_histogram(crossings: DataFrame, bins_all: int = 40, bins_short: int = 30,
                       short_max: float = 2_500.0) -> DataFrame:
    """Equal-width bins shared by both types: ``all`` and ``short`` views."""
    return _histogram_view(crossings, "all", bins_all, None).unionByName(
        _histogram_view(crossings, "short", bins_short, short_max))


def crossing_density(crossings: DataFrame, points: int = 200) -> DataFrame:
    """Gaussian kernel density per type with Scott's bandwidth on a grid of
    ``points`` values from min - 3h to max + 3h.  Durations are first counted
    per distinct value, so the grid is evaluated once per distinct value."""
    d = F.col("duration_seconds")
    sel = crossings.where(d.isNotNull()).select("type", "duration_seconds")
    stats = sel.groupBy("type").agg(
        F.count(F.lit(1)).alias("n"), F.stddev_samp(d).alias("sd"), F.min(d).alias("lo"), F.max(d).alias("hi"))
    stats = stats.where((F.col("n") >= 2) & (F.col("sd") > 0)).withColumn(
        "h", F.col("sd") * F.pow(F.col("n").cast("double"), F.lit(-0.2)))
    stats = stats.withColumn("g0", F.col("lo") - 3 * F.col("h")).withColumn("g1", F.col("hi") + 3 * F.col("h"))
    values = sel.groupBy("type", "duration_seconds").agg(F.count(F.lit(1)).alias("c"))
    j = values.join(F.broadcast(stats), "type").withColumn(
        "point", F.explode(F.sequence(F.lit(0), F.lit(points - 1))))
    x = F.col("g0") + F.col("point") * (F.col("g1") - F.col("g0")) / (points - 1)
    z = (x - d) / F.col("h")
    pdf = F.exp(-0.5 * z * z) / (F.col("h") * math.sqrt(2 * math.pi))
    return j.withColumn("x", x).groupBy("type", "point", "x", "n").agg(
        F.sum(F.col("c") * pdf).alias("_s")).select(
        "type", F.col("point").cast("int"), "x", (F.col("_s") / F.col("n")).alias("density"))

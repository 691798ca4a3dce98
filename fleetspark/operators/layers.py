"""Tables behind the fleet activity dashboard and the track maps.

Each operator is a plain DataFrame transformation: the dashboard area scan,
device and hour filters, track end flags, stationary pings and stay points,
heat-map weights, three-point track pieces, headline figures, filter lists
and the map centre.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetspark.functions.bands import minutes_label, stay_color
from fleetspark.functions.geo import in_box
from fleetspark.functions.temporal import hour_of, parse_wall_clock, seconds_between
from fleetspark.operators.quantiles import exact_quantiles
from fleetspark.operators.runs import (
    SEGMENT_ROWS,
    lag_along_track,
    row_number_along_track,
    running_sum_along_track,
    segment_tracks,
    segment_window,
)
from fleetspark.sources.workspace import shared_root

# Dashboard area: latitude 22.50-22.54, longitude 88.29-88.32, inclusive.
DASHBOARD_BOX = (22.50, 22.54, 88.29, 88.32)

INBOUND = "INBOUND"
OUTBOUND = "OUTBOUND"
OUT = "OUT"


def parse_site_pings(site: DataFrame) -> DataFrame:
    """Parse wall-clock text times and drop rows with a bad time or position."""
    return (
        site.withColumn("gpsTime", parse_wall_clock("gpsTime"))
        .where(F.col("gpsTime").isNotNull() & F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    )


def site_area_scan(site: DataFrame, box=DASHBOARD_BOX) -> DataFrame:
    """Site pings inside the dashboard box with parsed times and an hour column."""
    cols = ["deviceId", "gpsTime", "latitude", "longitude", "deviceSpeed"]
    return (
        parse_site_pings(site.select(*cols))
        .where(in_box("latitude", "longitude", *box))
        .withColumn("hour", hour_of("gpsTime", ntz=True))
    )


def device_hour_filter(df: DataFrame, devices=None, hours=None) -> DataFrame:
    """Keep chosen devices and hours; ``None``, an empty list or ``'All'`` keeps all."""
    def active(choice):
        if choice is None or choice == "All":
            return None
        values = [v for v in choice if v != "All"]
        if len(values) < len(list(choice)) or not values:
            return None
        return values

    out = df
    dev = active(devices)
    if dev is not None:
        out = out.where(F.col("deviceId").isin(dev))
    hrs = active(hours)
    if hrs is not None:
        out = out.where(F.col("hour").isin([int(h) for h in hrs]))
    return out


def endpoint_flags(df: DataFrame, segment_rows: int = SEGMENT_ROWS) -> DataFrame:
    """``io_flag``: a device's last ping ``OUTBOUND``, else its first ``INBOUND``,
    else ``OUT``; a single ping is ``OUTBOUND``.

    First and last rows are found per track segment (see ``segment_tracks``);
    the last segment of each long track comes from a table bounded by
    ``rows / segment_rows``.
    """
    seg = segment_tracks(df, max_rows=segment_rows)
    w = segment_window()
    last_seg = seg.where(F.col("_long")).groupBy("deviceId").agg(F.max("_seg").alias("_last_seg"))
    marked = (
        seg.withColumn("_start", F.lag(F.lit(1)).over(w).isNull())
        .withColumn("_end", F.lead(F.lit(1)).over(w).isNull())
        .join(F.broadcast(last_seg), "deviceId", "left")
    )
    first = F.col("_start") & (F.col("_seg") == 0)
    last = F.col("_end") & (F.col("_last_seg").isNull() | (F.col("_seg") == F.col("_last_seg")))
    flag = F.when(last, F.lit(OUTBOUND)).when(first, F.lit(INBOUND)).otherwise(F.lit(OUT))
    return marked.select("deviceId", "gpsTime", "latitude", "longitude", "deviceSpeed", flag.alias("io_flag"))


def stationary_flags(df: DataFrame, atol: float = 1e-5, rtol: float = 1e-5,
                     segment_rows: int = SEGMENT_ROWS) -> DataFrame:
    """``is_stationary``: zero speed at the previous ping's position within
    ``atol + rtol * |previous|`` on each coordinate; false on a first ping."""
    seg = segment_tracks(df, max_rows=segment_rows)
    prev = lag_along_track(seg, ["latitude", "longitude"])
    plat, plon = F.col("prev_latitude"), F.col("prev_longitude")
    close = (
        (F.abs(F.col("latitude") - plat) <= atol + rtol * F.abs(plat))
        & (F.abs(F.col("longitude") - plon) <= atol + rtol * F.abs(plon))
    )
    flag = F.coalesce((F.col("deviceSpeed") == 0) & close, F.lit(False))
    return prev.select("deviceId", "gpsTime", "latitude", "longitude", "deviceSpeed", flag.alias("is_stationary"))


def stay_points(flags: DataFrame, segment_rows: int = SEGMENT_ROWS) -> DataFrame:
    """One stay per run of consecutive stationary pings of a device.

    A stay starts at a stationary ping whose previous ping is not stationary;
    the running count of starts along the track numbers the stays from 1, and
    each stay is one group of a partial aggregation.
    """
    seg = segment_tracks(flags, max_rows=segment_rows)
    prev = lag_along_track(seg, ["is_stationary"])
    stat = F.coalesce(F.col("is_stationary"), F.lit(False))
    starts = stat & ~F.coalesce(F.col("prev_is_stationary"), F.lit(False))
    numbered = running_sum_along_track(prev, starts, "stay_no").where(stat)
    order = F.struct("gpsTime", "latitude", "longitude", "deviceSpeed")
    pos = F.struct("latitude", "longitude")
    stays = numbered.groupBy("deviceId", "stay_no").agg(
        F.min("gpsTime").alias("start_time"),
        F.max("gpsTime").alias("end_time"),
        F.min_by(pos, order).alias("_first"),
    )
    minutes = seconds_between("start_time", "end_time") / 60.0
    return stays.select(
        "deviceId", F.col("stay_no").cast("bigint").alias("stay_no"), "start_time", "end_time",
        F.col("_first.latitude").alias("latitude"), F.col("_first.longitude").alias("longitude"),
        minutes.alias("duration_min"),
        stay_color(minutes).alias("color"),
        minutes_label(minutes).alias("label"),
    )


def speed_heat_points(df: DataFrame, cap: float = 20.0, floor_speed: float = 0.1) -> DataFrame:
    """Moving pings weighted ``min(cap / max(speed, floor), cap)``."""
    s = F.col("deviceSpeed")
    return df.where(s > 0).select(
        "deviceId", "gpsTime", "latitude", "longitude",
        F.least(F.lit(cap) / F.greatest(s, F.lit(floor_speed)), F.lit(cap)).alias("weight"))


def track_segments(df: DataFrame, size: int = 3, segment_rows: int = SEGMENT_ROWS) -> DataFrame:
    """Disjoint pieces of ``size`` consecutive points per device; the short
    last piece is dropped.  Rows are numbered along the track, and each piece
    is one group of ``size`` rows."""
    seg = segment_tracks(df, max_rows=segment_rows)
    numbered = row_number_along_track(seg, "_rn")
    pieces = numbered.groupBy("deviceId", ((F.col("_rn") - 1) / size).cast("bigint").alias("segment")).agg(
        F.array_sort(F.collect_list(F.struct(F.col("_rn"), F.struct("latitude", "longitude").alias("p"))))
        .alias("_pts"))
    return pieces.where(F.size("_pts") == size).select(
        "deviceId", "segment", F.transform("_pts", lambda x: x["p"]).alias("points"))


def fleet_kpis(df: DataFrame, stays: DataFrame) -> DataFrame:
    """Records, vehicles, stay points and mean moving speed in one row."""
    tagged = df.select(F.lit(True).alias("_ping"), "deviceId", "deviceSpeed").unionByName(
        stays.select(F.lit(False).alias("_ping")), allowMissingColumns=True)
    p = F.col("_ping")
    return tagged.agg(
        F.count_if(p).alias("records"),
        F.count_distinct(F.when(p, F.col("deviceId"))).alias("vehicles"),
        F.count_if(~p).alias("stay_points"),
        F.avg(F.when(p & (F.col("deviceSpeed") > 0), F.col("deviceSpeed"))).alias("mean_speed"),
    )


def sorted_positions(df: DataFrame, order, out: str = "pos", num_partitions: int | None = None) -> DataFrame:
    """Add ``out``: the 0-based position of each row in ascending ``order``.

    No task sees all rows: the rows are range-partitioned and sorted, take an
    increasing id (partition index in the high bits, position within the
    partition in the low bits) and are checkpointed, so ids and partition
    sizes come from one physical layout.  Each row then adds the row count of
    the partitions before its own, from a table with one row per partition.
    """
    spark = df.sparkSession
    shared_root(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    ids = ranged.withColumn("_id", F.monotonically_increasing_id()).checkpoint(eager=True)
    part = F.shiftright(F.col("_id"), 33)
    sizes = ids.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    local = F.col("_id").bitwiseAND(F.lit((1 << 33) - 1))
    return (
        ids.withColumn("_part", part)
        .join(F.broadcast(offsets), "_part")
        .withColumn(out, (F.col("_offset") + local).cast("bigint"))
        .drop("_id", "_part", "_offset")
    )


def filter_domains(df: DataFrame) -> DataFrame:
    """Sorted distinct devices and hours for the dashboard filters.

    Devices (as many as there are trackers) are numbered by
    ``sorted_positions``; hours (at most 24 values) by a window."""
    devices = df.select(F.col("deviceId").alias("value")).distinct()
    device_pos = sorted_positions(devices, ["value"]).select(F.lit("device").alias("kind"), "pos", "value")
    hours = df.select(F.col("hour")).distinct()
    hour_pos = hours.select(
        F.lit("hour").alias("kind"),
        (F.row_number().over(Window.orderBy("hour")) - 1).cast("bigint").alias("pos"),
        F.col("hour").cast("string").alias("value"))
    return device_pos.unionByName(hour_pos)


def spatial_centre(df: DataFrame) -> DataFrame:
    """Exact median and mean of latitude and longitude, in one row.

    Both coordinates are stacked under an axis key, so one ``exact_quantiles``
    pass and one aggregate give both medians and both means."""
    axes = df.select(F.explode(F.array(
        F.struct(F.lit("lat").alias("axis"), F.col("latitude").cast("double").alias("x")),
        F.struct(F.lit("lon").alias("axis"), F.col("longitude").cast("double").alias("x")))).alias("_a")
    ).select("_a.*")
    med = exact_quantiles(axes, "x", {"median": 0.5}, ["axis"]).select(
        "axis", F.col("median").alias("_m"), F.lit(None).cast("double").alias("_x"))
    both = med.unionByName(axes.select("axis", F.lit(None).cast("double").alias("_m"), F.col("x").alias("_x")))
    a = F.col("axis")
    return both.agg(
        F.max(F.when(a == "lat", F.col("_m"))).alias("median_lat"),
        F.max(F.when(a == "lon", F.col("_m"))).alias("median_lon"),
        F.avg(F.when(a == "lat", F.col("_x"))).alias("mean_lat"),
        F.avg(F.when(a == "lon", F.col("_x"))).alias("mean_lon"))


def track_polylines(df: DataFrame, max_vehicles: int = 300, label_chars: int = 8) -> DataFrame:
    """Ordered coordinates of the first ``max_vehicles`` devices by id, without
    one-ping tracks.  The id list is at most ``max_vehicles`` rows and is
    broadcast into a semi-join."""
    ids = df.select("deviceId").distinct().orderBy("deviceId").limit(max_vehicles)
    chosen = df.join(F.broadcast(ids), "deviceId", "left_semi")
    key = F.struct("gpsTime", "latitude", "longitude", "deviceSpeed")
    tracks = chosen.groupBy("deviceId").agg(
        F.array_sort(F.collect_list(F.struct(key.alias("k"), F.struct("latitude", "longitude").alias("p")))).alias("_t"))
    return tracks.where(F.size("_t") > 1).select(
        "deviceId", F.substring("deviceId", 1, label_chars).alias("label"),
        F.transform("_t", lambda x: x["p"]).alias("points"))


def device_by_index(states: DataFrame, index: int = 0) -> DataFrame:
    """Per-state ping counts of the ``index``-th device (0-based, sorted ids).

    Raises ``IndexError`` when there is no such device.
    """
    if index < 0:
        raise IndexError(f"device index {index} is out of range")
    picked = states.select("deviceId").distinct().orderBy("deviceId").offset(index).limit(1).collect()
    if not picked:
        raise IndexError(f"device index {index} is out of range")
    device = picked[0]["deviceId"]
    return (
        states.where(F.col("deviceId") == device)
        .groupBy("deviceId", "state").agg(F.count(F.lit(1)).alias("count"))
    )

"""Travel direction of each device relative to its target site.

A device's track is ``Inbound`` when it ends closer to its target than it
started (WGS-84 distance), else ``Outbound``.  The per-device table is one
row per (device, target); pings get it by a left join on the device id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetspark.functions.bands import round_half_even
from fleetspark.functions.geo import geodesic_m
from fleetspark.functions.temporal import DAYPARTS, daypart, hour_of
from fleetspark.operators.util import broadcast_if_small

INBOUND = "Inbound"
OUTBOUND = "Outbound"


def trajectory_direction(states: DataFrame, targets: DataFrame) -> DataFrame:
    order = F.struct("gpsTime", "latitude", "longitude", "deviceSpeed")
    pos = F.struct(F.col("latitude").alias("lat"), F.col("longitude").alias("lon"))
    ends = (
        states.where(F.col("Target").isNotNull())
        .groupBy("deviceId", "Target")
        .agg(F.min_by(pos, order).alias("s"), F.max_by(pos, order).alias("e"))
    )
    t = broadcast_if_small(targets.select("Target", F.col("latitude").alias("t_lat"),
                                          F.col("longitude").alias("t_lon")))
    j = ends.join(t, "Target", "inner")
    d_start = geodesic_m(F.col("s.lat"), F.col("s.lon"), F.col("t_lat"), F.col("t_lon"))
    d_end = geodesic_m(F.col("e.lat"), F.col("e.lon"), F.col("t_lat"), F.col("t_lon"))
    return (
        j.withColumn("_ds", d_start).withColumn("_de", d_end)
        .select(
            "deviceId", "Target",
            F.col("s.lat").alias("Start_Lat"), F.col("s.lon").alias("Start_Lon"),
            F.col("e.lat").alias("End_Lat"), F.col("e.lon").alias("End_Lon"),
            round_half_even("_ds", 2).alias("Start_Distance"),
            round_half_even("_de", 2).alias("End_Distance"),
            F.when(F.col("_de") < F.col("_ds"), F.lit(INBOUND)).otherwise(F.lit(OUTBOUND)).alias("Direction"),
        )
    )


def attach_direction(states: DataFrame, directions: DataFrame) -> DataFrame:
    """Left join on the device id alone: a device with two target rows repeats."""
    d = directions.select("deviceId", "Direction")
    return states.join(d, "deviceId", "left").select(
        "deviceId", "gpsTime", "latitude", "longitude", "deviceSpeed", "state", "Target", "Direction")


def _directed(df: DataFrame) -> DataFrame:
    return df.where(F.col("Direction").isNotNull())


def direction_distribution(df: DataFrame) -> DataFrame:
    counts = _directed(df).groupBy("Direction").agg(F.count(F.lit(1)).alias("ping_count"))
    return counts.withColumn("percentage", F.col("ping_count") * 100.0 / F.sum("ping_count").over(Window.partitionBy()))


def direction_by_daypart(df: DataFrame, zone: str = "UTC") -> DataFrame:
    """Pings per daypart and direction over all seven dayparts, zero-filled."""
    d = _directed(df).withColumn("daypart", daypart(hour_of("gpsTime", zone)))
    counts = d.groupBy("daypart", "Direction").agg(F.count(F.lit(1)).alias("ping_count"))
    dirs = d.agg(F.array_sort(F.collect_set("Direction")).alias("_d"))
    grid = dirs.select(F.explode(F.array(*[F.lit(n) for n, _, _ in DAYPARTS])).alias("daypart"), "_d") \
        .select("daypart", F.explode("_d").alias("Direction"))
    return grid.join(counts, ["daypart", "Direction"], "left").select(
        "daypart", "Direction", F.coalesce("ping_count", F.lit(0)).cast("bigint").alias("ping_count"))


def direction_by_hour(df: DataFrame, zone: str = "UTC") -> DataFrame:
    """Pings per observed hour and direction, zero-filled over both."""
    d = _directed(df).withColumn("hour", hour_of("gpsTime", zone))
    counts = d.groupBy("hour", "Direction").agg(F.count(F.lit(1)).alias("ping_count"))
    sets = d.agg(F.array_sort(F.collect_set("hour")).alias("_h"),
                 F.array_sort(F.collect_set("Direction")).alias("_d"))
    grid = sets.select(F.explode("_h").alias("hour"), "_d").select("hour", F.explode("_d").alias("Direction"))
    return grid.join(counts, ["hour", "Direction"], "left").select(
        "hour", "Direction", F.coalesce("ping_count", F.lit(0)).cast("bigint").alias("ping_count"))


def peak_hours(by_hour: DataFrame) -> DataFrame:
    """Busiest hour per direction; the earliest hour wins a tie."""
    w = Window.partitionBy("Direction").orderBy(F.col("ping_count").desc(), F.col("hour").asc())
    return by_hour.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).select(
        "Direction", "hour", "ping_count")


def seeded_sample(df: DataFrame, group_col: str, n: int, seed: int, key_cols: list[str]) -> DataFrame:
    """Exactly ``min(n, rows)`` rows per group, chosen by a seeded hash of the
    row's own values, so the choice does not depend on partitioning.

    The ``row_number() <= n`` filter lets Spark cut each partition to its own
    top ``n`` per group before the shuffle, so no group is gathered whole.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in key_cols])
    w = Window.partitionBy(group_col).orderBy(h, *[F.col(c).asc_nulls_first() for c in key_cols])
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn")


def direction_samples(df: DataFrame, n: int = 1000, seed: int = 42) -> DataFrame:
    cols = ["Direction", "deviceId", "gpsTime", "latitude", "longitude"]
    d = _directed(df).select(*cols)
    return seeded_sample(d, "Direction", n, seed, cols[1:])

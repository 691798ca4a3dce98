"""A board of each truck's latest position, kept up to date as pings arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetspark.functions.temporal import seconds_between
from fleetspark.operators.clean import validate_pings
from fleetspark.operators.places import nearest_place

MOVING_SPEED = 10.0


def latest_positions(pings: DataFrame) -> DataFrame:
    """Latest valid ping and latest moving time per device, of a stream or a table.

    Both are maxima, so late, repeated and reordered pings give the same board.
    The stream's state is one row per device.
    """
    latest = F.max(F.struct("gpsTime", "latitude", "longitude", "deviceSpeed")).alias("_latest")
    moving = F.max(F.when(F.col("deviceSpeed") >= MOVING_SPEED, F.col("gpsTime"))).alias("last_moving")
    return validate_pings(pings).groupBy("deviceId").agg(latest, moving).select("deviceId", "_latest.*", "last_moving")


def follow(pings: DataFrame, board: str, checkpoint: str) -> int | None:
    """Process what the stream ``pings`` holds now; write the board after each
    batch to ``board/<batch>`` and return the last batch's number.

    A restart with the same ``checkpoint`` goes on with the pings that came since.
    """
    def write(rows: DataFrame, batch: int) -> None:
        rows.write.mode("overwrite").parquet(f"{board}/{batch}")

    query = (
        latest_positions(pings).writeStream.outputMode("complete").foreachBatch(write)
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
    query.awaitTermination()
    return query.lastProgress["batchId"] if query.lastProgress else None


def with_standing(board: DataFrame, targets: DataFrame, radius_m: float = 5_000.0) -> DataFrame:
    """Add how long each truck has stood and the nearest target within ``radius_m``."""
    placed = nearest_place(board, targets, radius_m, "target_seq", ["Target"], "latitude", "longitude")
    return placed.select(
        "deviceId", "gpsTime", "latitude", "longitude", "deviceSpeed", "last_moving",
        seconds_between("last_moving", "gpsTime").alias("standing_secs"), F.col("_nearest.Target").alias("Target"))

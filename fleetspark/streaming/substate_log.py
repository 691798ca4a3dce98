"""A log of what each truck has been doing, corrected as pings arrive.

A late ping can change how a track was cleaned and labelled around it.  So every
batch stores its pings and labels the tracks of the trucks in it anew; the tracks
of other trucks stay as logged.  Batches, their order and repeats don't matter.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetspark.operators.runs import SEGMENT_ROWS, row_number_along_track, run_number_along_track, segment_tracks

TRACK_COLUMNS = ["deviceId", "piece_no", "gpsTime", "latitude", "longitude", "deviceSpeed", "substate"]
EPISODE_COLUMNS = ["deviceId", "episode_no", "substate", "start_time", "end_time", "pings"]


def find_episodes(tracks: DataFrame, segment_rows: int = SEGMENT_ROWS) -> DataFrame:
    """Runs of equal substate within each piece of a track, not numbered by device yet."""
    keys = ("deviceId", "piece_no")
    pings = tracks.select(*TRACK_COLUMNS)
    runs = run_number_along_track(segment_tracks(pings, keys=keys, max_rows=segment_rows), "substate", "_run", keys)
    return runs.groupBy(*keys, "_run", "substate").agg(
        F.min("gpsTime").alias("start_time"), F.max("gpsTime").alias("end_time"), F.count(F.lit(1)).alias("pings"))


def number_episodes(found: DataFrame, segment_rows: int = SEGMENT_ROWS) -> DataFrame:
    """``find_episodes`` with ``episode_no``, from 1 per device in time order.

    ``found`` is read more than once, so pass a written table."""
    numbered = row_number_along_track(segment_tracks(found, time_col="start_time", max_rows=segment_rows), "episode_no",
                                      order=("start_time", "piece_no", "_run"))
    return numbered.withColumn("episode_no", F.col("episode_no").cast("long")).select(*EPISODE_COLUMNS)


def episodes(tracks: DataFrame, segment_rows: int = SEGMENT_ROWS) -> DataFrame:
    """``find_episodes`` and ``number_episodes`` in one."""
    return number_episodes(find_episodes(tracks, segment_rows), segment_rows)


def follow(pings: DataFrame, label: Callable[[DataFrame], DataFrame], root: str) -> None:
    """Process what the stream ``pings`` holds now and bring the log under ``root`` up to date.

    ``label`` turns raw pings into labelled continuous tracks.  A restart with
    the same ``root`` goes on with the pings that came since.
    """
    spark = pings.sparkSession

    def written(name: str, df: DataFrame, batch: int) -> DataFrame:
        df.write.mode("overwrite").parquet(f"{root}/{name}/batch={batch}")
        return spark.read.parquet(f"{root}/{name}/batch={batch}")

    def update(rows: DataFrame, batch: int) -> None:
        rows.write.mode("overwrite").parquet(f"{root}/pings/batch={batch}")
        devices = spark.read.parquet(f"{root}/pings/batch={batch}").select("deviceId").distinct()
        devices.write.mode("overwrite").parquet(f"{root}/devices/batch={batch}")
        stored = spark.read.schema(pings.schema).parquet(f"{root}/pings").select(*pings.columns)
        touched = stored.join(spark.read.parquet(f"{root}/devices/batch={batch}"), "deviceId", "left_semi")
        # Each is read several times by the next step, and labelling takes long.
        tracks = written("tracks", label(touched).select(*TRACK_COLUMNS), batch)
        number_episodes(written("episodes", find_episodes(tracks), batch)).write.mode("overwrite").parquet(f"{root}/log/batch={batch}")

    query = pings.writeStream.foreachBatch(update).option("checkpointLocation", f"{root}/checkpoint") \
        .trigger(availableNow=True).start()
    query.awaitTermination()


def current_log(spark: SparkSession, root: str) -> DataFrame:
    """Each device's episodes as of the last batch that held pings of it."""
    last = spark.read.parquet(f"{root}/devices").groupBy("deviceId").agg(F.max("batch").alias("batch"))
    return spark.read.parquet(f"{root}/log").join(last, ["deviceId", "batch"]).select(*EPISODE_COLUMNS)

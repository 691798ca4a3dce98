"""Places where many trucks stop, from the stops of continuous tracks.

Stops are clustered by density over the whole map.  The map is cut into tiles
that overlap by twice the clustering distance, each tile is clustered on its
own, and clusters of different tiles that share a dense stop are one site.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetspark.functions.temporal import seconds_between
from fleetspark.operators.dbscan import dbscan
from fleetspark.operators.quantiles import exact_quantiles
from fleetspark.operators.runs import SEGMENT_ROWS, run_number_along_track, segment_tracks
from fleetspark.operators.states import IDLING, STOPPING
from fleetspark.operators.util import is_empty
from fleetspark.sources.workspace import shared_root

# Side of a tile in degrees, much longer than the clustering distance.
TILE_DEG = 0.02


def find_stops(tracks: DataFrame, segment_rows: int = SEGMENT_ROWS) -> DataFrame:
    """One row per run of consecutive idling or stopping pings of a piece:
    ``deviceId``, position and ``poi_type`` of its first ping, ``minutes``, ``arrive`` and
    ``leave`` (times of its first and last ping) and whether it was all ``idling``."""
    keys = ("deviceId", "piece_no")
    pings = tracks.select(*keys, "gpsTime", "latitude", "longitude", "deviceSpeed", "poi_type",
                          (F.col("state") == IDLING).alias("_idling"), F.col("state").isin(IDLING, STOPPING).alias("_stopped"))
    runs = run_number_along_track(segment_tracks(pings, keys=keys, max_rows=segment_rows), "_stopped", "_run", keys)
    first = F.min(F.struct("gpsTime", "latitude", "longitude", "deviceSpeed", "poi_type")).alias("first")
    return runs.where("_stopped").groupBy(*keys, "_run").agg(
        first, F.max("gpsTime").alias("leave"), F.bool_and("_idling").alias("idling")).select(
        "deviceId", "first.latitude", "first.longitude", "first.poi_type",
        (seconds_between("first.gpsTime", "leave") / 60).alias("minutes"), F.col("first.gpsTime").alias("arrive"), "leave", "idling")


def _cluster_tile(eps: float, min_stops: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Dense positions of one tile, each with the smallest position of its cluster there."""
    def run(tile: pd.DataFrame) -> pd.DataFrame:
        tile = tile.sort_values(["latitude", "longitude"], ignore_index=True)
        labels, core = dbscan(tile["latitude"], tile["longitude"], tile["stops"], eps, min_stops)
        dense = tile.loc[core, ["latitude", "longitude"]]
        least = dense.groupby(labels[core])
        return dense.assign(site_latitude=least["latitude"].transform("first"),
                            site_longitude=least["longitude"].transform("first"))

    return run


def _joined_sites(links: DataFrame) -> DataFrame:
    """``site`` and ``root``, the smallest site reachable by ``links`` (``a``, ``b``).

    Roots spread by one tile in a pass, so the passes number the tiles across the largest site.
    """
    shared_root(links.sparkSession)
    both = links.union(links.select("b", "a")).checkpoint()
    roots = both.select(F.col("a").alias("site"), F.col("a").alias("root")).distinct()
    while True:
        told = both.join(roots, both["b"] == roots["site"]).groupBy(F.col("a").alias("site")).agg(F.min("root").alias("told"))
        spread = roots.join(told, "site").select(
            "site", F.least("root", "told").alias("root"), (F.col("told") < F.col("root")).alias("moved")).checkpoint()
        roots = spread.drop("moved")
        if is_empty(spread.where("moved")):
            return roots


def dense_positions(stops: DataFrame, eps: float, min_stops: int) -> DataFrame:
    """``latitude``, ``longitude`` and ``site`` of all positions with at least
    ``min_stops`` stops within ``eps`` degrees; ``site`` is the smallest position
    reachable over dense positions in steps of at most ``eps``."""
    margin = 2 * eps * (1 + 1e-6)

    def tiles(name: str):
        return F.explode(F.array_distinct(F.array(*[
            F.floor((F.col(name) + m) / TILE_DEG) for m in (-margin, margin)])))

    positions = stops.groupBy("latitude", "longitude").agg(F.count(F.lit(1)).alias("stops"))
    # Tiles are small but take long, so they are dealt to a fixed number of tasks.
    parts = int(stops.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = (
        positions.withColumn("row", tiles("latitude")).withColumn("column", tiles("longitude"))
        .repartition(parts, "row", "column").groupBy("row", "column").applyInPandas(
            _cluster_tile(eps, min_stops), "latitude double, longitude double, site_latitude double, site_longitude double")
    )
    site = F.struct(F.col("site_latitude").alias("latitude"), F.col("site_longitude").alias("longitude"))
    # A position lies in at most four tiles.
    shared_root(stops.sparkSession)
    dense = found.groupBy("latitude", "longitude").agg(F.collect_set(site).alias("sites")).select(
        "latitude", "longitude", F.array_min("sites").alias("site"), "sites").checkpoint()
    links = dense.select(F.col("site").alias("a"), F.explode("sites").alias("b")).where("a != b").distinct()
    if is_empty(links):
        return dense.drop("sites")
    return dense.drop("sites").join(_joined_sites(links), "site", "left").select(
        "latitude", "longitude", F.coalesce("root", "site").alias("site"))


def _placed_stops(tracks: DataFrame, eps: float, min_stops: int) -> DataFrame:
    """Stops at dense places, with ``site``."""
    shared_root(tracks.sparkSession)
    stops = find_stops(tracks).checkpoint()  # read several times
    return stops.join(dense_positions(stops, eps, min_stops), ["latitude", "longitude"])


def _numbered_sites(placed: DataFrame, missing: str = "N/A") -> DataFrame:
    """Per site its ``number``, busiest first, and what its stops tell."""
    sites = placed.groupBy("site").agg(
        F.avg("latitude").alias("latitude"), F.avg("longitude").alias("longitude"), F.count(F.lit(1)).alias("stops"),
        F.count_distinct("deviceId").alias("devices"), F.count_if(F.col("poi_type") == missing).alias("unlisted_stops"))
    busiest = Window.orderBy(F.desc("stops"), "latitude", "longitude")
    return sites.withColumn("number", F.row_number().over(busiest).cast("long"))


def stop_sites(tracks: DataFrame, eps: float = 0.0003, min_stops: int = 5, missing: str = "N/A") -> DataFrame:
    """One row per site where the fleet keeps stopping, busiest first: mean
    position, stops, devices, median minutes of a stop, and the stops that no
    listed point of interest explains.  Stops off the dense places are left out."""
    placed = _placed_stops(tracks, eps, min_stops)
    medians = exact_quantiles(placed, "minutes", {"median_minutes": 0.5}, keys=["site"]).drop("n")
    return _numbered_sites(placed, missing).join(medians, "site").select(
        F.col("number").alias("site"), "latitude", "longitude", "stops", "devices", "median_minutes", "unlisted_stops")


def unusual_idling(tracks: DataFrame, eps: float = 0.0003, min_stops: int = 5, reach: float = 1.5) -> DataFrame:
    """Idling stops that lasted far longer than is usual at their site.

    What is usual ends ``reach`` times the middle half's width above that half,
    measured over the site's own idling stops.  Sites are numbered as in ``stop_sites``.
    """
    placed = _placed_stops(tracks, eps, min_stops)
    idling = placed.where("idling")
    usual = exact_quantiles(idling, "minutes", {"q1": 0.25, "median_minutes": 0.5, "q3": 0.75}, keys=["site"])
    limit = F.col("q3") + reach * (F.col("q3") - F.col("q1"))
    return (
        idling.join(usual.withColumn("limit_minutes", limit), "site").where(F.col("minutes") > F.col("limit_minutes"))
        .join(_numbered_sites(placed).select("site", "number"), "site")
        .select(F.col("number").alias("site"), "deviceId", F.col("arrive").alias("start_time"), "minutes",
                "median_minutes", "limit_minutes")
    )

"""Proximity joins of pings to target sites and points of interest.

A ping is never compared with every place.  Each place is copied into every
grid cell that its search circle can touch (the longitude span widened by
``1 / cos(latitude)``); the copies are grouped into one small candidate array
per cell.  Each ping then takes an equi-join to its own cell and measures the
haversine distance to the few candidates there.  The cell table is built from
the place table alone, so its size is known before the join: it is broadcast
when under a row limit and otherwise joined by a normal shuffle on the cell
key.  Pings are neither duplicated nor shuffled by the broadcast variant.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetspark.functions.geo import EARTH_RADIUS_M, haversine_m
from fleetspark.operators.util import broadcast_if_small, fits_broadcast

# Upper bound on cell-table rows that may be broadcast to every executor.
BROADCAST_CELL_ROWS = 2_000_000

# Where only the nearest place counts, cells are up to this many times finer.
MAX_FINER = 8

_LAT_CELL = "_cell_lat"
_LON_CELL = "_cell_lon"


def _cell_size_deg(radius_m: float) -> float:
    return max(math.degrees(radius_m / EARTH_RADIUS_M), 1e-4)


def place_cells(places: DataFrame, lat_col: str, lon_col: str, radius_m: float,
                payload: list[str], cell_deg: float | None = None) -> tuple[DataFrame, float]:
    """One row per (cell, place) for every cell the place's circle may reach."""
    c = cell_deg or _cell_size_deg(radius_m)
    dlat = math.degrees(radius_m / EARTH_RADIUS_M) * 1.01 + 1e-9
    lat, lon = F.col(lat_col), F.col(lon_col)
    far_lat = F.least(F.greatest(F.abs(lat - dlat), F.abs(lat + dlat)), F.lit(89.0))
    dlon = F.lit(dlat) / F.cos(F.radians(far_lat)) * 1.01
    valid = lat.between(-90.0, 90.0) & lon.between(-180.0, 180.0)
    cells = (
        places.where(valid)
        .withColumn(_LAT_CELL, F.explode(F.sequence(F.floor((lat - dlat) / c), F.floor((lat + dlat) / c))))
        .withColumn(_LON_CELL, F.explode(F.sequence(F.floor((lon - dlon) / c), F.floor((lon + dlon) / c))))
        .select(_LAT_CELL, _LON_CELL, F.struct(lat.alias("plat"), lon.alias("plon"), *payload).alias("p"))
    )
    return cells, c


def _fine_cell_deg(places: DataFrame, radius_m: float) -> float:
    """Side of the smallest cells whose table still stays under the broadcast limit."""
    finer = math.sqrt(BROADCAST_CELL_ROWS / max(1, places.count())) / 2 - 1
    return _cell_size_deg(radius_m) / min(MAX_FINER, max(1, int(finer)))


def _drop_never_nearest(cells: DataFrame, c: float) -> DataFrame:
    """``place_cells`` without places that another one beats everywhere in the cell.

    No point of a cell is farther than half a diagonal from its centre, so a
    place a whole diagonal farther from there than the nearest one never wins.
    """
    diagonal_m = math.radians(c) * math.sqrt(2) * EARTH_RADIUS_M
    off_m = haversine_m((F.col(_LAT_CELL) + 0.5) * c, (F.col(_LON_CELL) + 0.5) * c, F.col("p.plat"), F.col("p.plon"))
    least = F.min("_off_m").over(Window.partitionBy(_LAT_CELL, _LON_CELL))
    # A metre more outweighs any rounding.
    return cells.withColumn("_off_m", off_m).withColumn("_least", least).where(
        F.col("_off_m") <= F.col("_least") + diagonal_m + 1).drop("_off_m", "_least")


def _candidates(df: DataFrame, places: DataFrame, lat_col: str, lon_col: str, radius_m: float,
                payload: list[str], cell_deg: float | None, nearest: bool = False) -> DataFrame:
    """Add ``_cands``: the places that may lie within the radius, or with ``nearest`` may be the nearest there."""
    if nearest and not cell_deg:
        cell_deg = _fine_cell_deg(places, radius_m)
    cells, c = place_cells(places, lat_col, lon_col, radius_m, payload, cell_deg)
    if nearest:
        cells = _drop_never_nearest(cells, c)
    per_cell = cells.groupBy(_LAT_CELL, _LON_CELL).agg(F.collect_list("p").alias("_cands"))
    n_rows = cells.count()
    if n_rows <= BROADCAST_CELL_ROWS:
        per_cell = F.broadcast(per_cell)
    lat, lon = F.col("latitude"), F.col("longitude")
    valid = lat.between(-90.0, 90.0) & lon.between(-180.0, 180.0)
    keyed = (
        df.withColumn(_LAT_CELL, F.when(valid, F.floor(lat / c)))
        .withColumn(_LON_CELL, F.when(valid, F.floor(lon / c)))
    )
    return keyed.join(per_cell, [_LAT_CELL, _LON_CELL], "left").drop(_LAT_CELL, _LON_CELL)


def _within(radius_m: float, fields: list[str]):
    lat, lon = F.col("latitude"), F.col("longitude")

    def measure(p):
        return F.struct(
            haversine_m(lat, lon, p["plat"], p["plon"]).alias("d"),
            *[p[f].alias(f) for f in fields],
        )

    return lambda arr: F.filter(F.transform(arr, measure), lambda x: x["d"] <= radius_m)


def nearest_place(df: DataFrame, places: DataFrame, radius_m: float, order_field: str,
                  fields: list[str], lat_col: str = "lat", lon_col: str = "lng",
                  out: str = "_nearest", cell_deg: float | None = None) -> DataFrame:
    """Add ``out``: a struct (d, order_field, fields...) of the nearest place
    within ``radius_m`` (haversine), ties by the smallest ``order_field``;
    null when none.  ``df`` needs ``latitude`` and ``longitude``."""
    keep = [order_field, *[f for f in fields if f != order_field]]
    joined = _candidates(df, places, lat_col, lon_col, radius_m, keep, cell_deg, nearest=True)
    near = _within(radius_m, keep)(F.col("_cands"))
    return joined.withColumn(out, F.array_min(near)).drop("_cands")


def nearest_poi_type(df: DataFrame, pois: DataFrame, radius_m: float = 2_000.0,
                     missing: str = "N/A") -> DataFrame:
    """``poi_type``: type of the nearest point of interest within ``radius_m``
    (haversine, ties by the lowest ``poi_seq``), else ``missing``."""
    out = nearest_place(df, pois, radius_m, "poi_seq", ["type"], "lat", "lng", "_poi")
    return out.withColumn("poi_type", F.coalesce(F.col("_poi.type"), F.lit(missing))).drop("_poi")


def device_targets(pings: DataFrame, targets: DataFrame, radius_m: float = 5_000.0) -> DataFrame:
    """``deviceId, Target``: for each device, the target with the lowest
    ``target_seq`` that any of its pings came within ``radius_m`` of."""
    slim = pings.select("deviceId", "latitude", "longitude")
    # Any near target will do per ping; the device keeps the lowest sequence.
    joined = _candidates(slim, targets, "latitude", "longitude", radius_m, ["target_seq"], None)
    seqs = F.transform(_within(radius_m, ["target_seq"])(F.col("_cands")),
                       lambda x: x["target_seq"])
    per_ping = joined.select("deviceId", F.array_min(seqs).alias("target_seq"))
    per_device = per_ping.groupBy("deviceId").agg(F.min("target_seq").alias("target_seq"))
    names = broadcast_if_small(targets.select("target_seq", "Target"))
    return per_device.where(F.col("target_seq").isNotNull()).join(names, "target_seq").select("deviceId", "Target")


def match_targets(pings: DataFrame, targets: DataFrame, radius_m: float = 5_000.0) -> DataFrame:
    """All pings of devices that came near some target, plus ``Target``.

    The device table has at most one row per device, so it is broadcast and
    the pings stay where they are; only very many devices need a shuffle join.
    """
    matched = device_targets(pings, targets, radius_m)
    if fits_broadcast(pings.select("deviceId").distinct()):
        matched = F.broadcast(matched)
    return pings.join(matched, "deviceId", "inner")


def places_within(df: DataFrame, places: DataFrame, radius_m: float, fields: list[str],
                  lat_col: str = "latitude", lon_col: str = "longitude", out: str = "_near",
                  cell_deg: float | None = None) -> DataFrame:
    """Add ``out``: an array of structs (d, fields...) for every place within
    ``radius_m`` (haversine) of the ping, empty when none.  ``df`` needs
    ``latitude`` and ``longitude``; the places table uses ``lat_col`` and
    ``lon_col``."""
    joined = _candidates(df, places, lat_col, lon_col, radius_m, list(fields), cell_deg)
    near = _within(radius_m, list(fields))(F.coalesce(F.col("_cands"), F.array()))
    return joined.withColumn(out, near).drop("_cands")

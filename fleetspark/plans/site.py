"""Site-study and dashboard jobs over the raw site pings.

The site study selects the devices that visited the small site box, writes
their tracks, clusters their dwells and finds their geofence crossings; the
dashboard jobs work on the pings of the wider dashboard area.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetspark.operators import layers, site
from fleetspark.sources.tables import read_table
from fleetspark.sources.workspace import Workspace, shared_root


def _site_pings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "site_pings")


def area_visitors(spark: SparkSession, tables_dir: str, workspace: Workspace | None = None,
                  fresh: bool = True) -> DataFrame:
    """Whole tracks of the devices that entered the site box; written as the
    visitor subset table."""
    ws = workspace or Workspace(spark, tables_dir)
    return ws.stage("site_visitors", lambda: site.area_visitors(_site_pings(spark, tables_dir)), reuse=not fresh)


def geofence_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    return site.geofence_zones(area_visitors(spark, tables_dir, fresh=False))


def geofence_crossings(spark: SparkSession, tables_dir: str, workspace: Workspace | None = None,
                       fresh: bool = True) -> DataFrame:
    """Entries and exits of the study rectangle; written as the crossings table."""
    ws = workspace or Workspace(spark, tables_dir)
    visitors = area_visitors(spark, tables_dir, workspace=ws, fresh=False)
    return ws.stage("site_crossings", lambda: site.geofence_crossings(site.geofence_zones(visitors)),
                    reuse=not fresh)


def dwell_clusters(spark: SparkSession, tables_dir: str, workspace: Workspace | None = None) -> DataFrame:
    ws = workspace or Workspace(spark, tables_dir)
    return site.dwell_clusters(area_visitors(spark, tables_dir, workspace=ws, fresh=False))


def dwell_summary(spark: SparkSession, tables_dir: str, workspace: Workspace | None = None,
                  fresh: bool = True) -> DataFrame:
    """One dwell per device, day and cluster; written as the dwell table."""
    ws = workspace or Workspace(spark, tables_dir)
    return ws.stage("site_dwells", lambda: site.dwell_summary(dwell_clusters(spark, tables_dir, workspace=ws)),
                    reuse=not fresh)


def dwell_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return site.dwell_by_hour(dwell_summary(spark, tables_dir, fresh=False))


def dwell_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    return site.dwell_bands(dwell_summary(spark, tables_dir, fresh=False))


def crossing_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return site.crossing_histogram(geofence_crossings(spark, tables_dir, fresh=False))


def crossing_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    return site.crossing_density(geofence_crossings(spark, tables_dir, fresh=False))


def crossing_box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return site.crossing_box_stats(geofence_crossings(spark, tables_dir, fresh=False))


def crossing_hourly_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return site.crossing_hourly_stats(geofence_crossings(spark, tables_dir, fresh=False))


def crossing_daytype_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return site.crossing_daytype_stats(geofence_crossings(spark, tables_dir, fresh=False))


def site_study(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The site study job: writes the visitor subset, the dwell table, the
    dwell-by-hour pivot and the crossings table, and returns their counts."""
    ws = Workspace(spark, tables_dir)
    visitors = area_visitors(spark, tables_dir, workspace=ws)
    dwells = ws.stage("site_dwells", lambda: site.dwell_summary(site.dwell_clusters(visitors)), reuse=False)
    ws.stage("site_dwell_by_hour", lambda: site.dwell_by_hour_pivot(dwells), reuse=False)
    crossings = ws.stage("site_crossings", lambda: site.geofence_crossings(site.geofence_zones(visitors)),
                         reuse=False)
    tagged = (
        visitors.select(F.lit("record").alias("_k"), "deviceId")
        .unionByName(dwells.select(F.lit("dwell").alias("_k"), "deviceId"))
        .unionByName(crossings.select(F.col("type").alias("_k"), "deviceId"))
    )
    k = F.col("_k")
    return tagged.agg(
        F.count_if(k == "record").alias("records"),
        F.count_distinct(F.when(k == "record", F.col("deviceId"))).alias("visitors"),
        F.count_if(k == "dwell").alias("dwells"),
        F.count_if(k == "entry").alias("entries"),
        F.count_if(k == "exit").alias("exits"),
    )


# Dashboard ---------------------------------------------------------------

def site_area_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return layers.site_area_scan(_site_pings(spark, tables_dir))


def device_hour_filter(spark: SparkSession, tables_dir: str, devices=None, hours=None) -> DataFrame:
    return layers.device_hour_filter(site_area_scan(spark, tables_dir), devices, hours)


def endpoint_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return layers.endpoint_flags(device_hour_filter(spark, tables_dir))


def stationary_flags(spark: SparkSession, tables_dir: str, workspace: Workspace | None = None,
                     fresh: bool = True) -> DataFrame:
    """Stationary flags of the dashboard pings; written as a stage that the
    stay points and headline figures read."""
    ws = workspace or Workspace(spark, tables_dir)
    return ws.stage("stationary_flags", lambda: layers.stationary_flags(device_hour_filter(spark, tables_dir)),
                    reuse=not fresh)


def stay_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return layers.stay_points(stationary_flags(spark, tables_dir, fresh=False))


def speed_heat_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return layers.speed_heat_points(device_hour_filter(spark, tables_dir))


def track_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return layers.track_segments(device_hour_filter(spark, tables_dir))


def fleet_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    pings = device_hour_filter(spark, tables_dir)
    return layers.fleet_kpis(pings, stay_points(spark, tables_dir))


def filter_domains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sorted device and hour lists; the device numbering checkpoints into
    the session's shared checkpoint folder."""
    shared_root(spark)
    return layers.filter_domains(site_area_scan(spark, tables_dir))


def spatial_centre(spark: SparkSession, tables_dir: str) -> DataFrame:
    return layers.spatial_centre(device_hour_filter(spark, tables_dir))

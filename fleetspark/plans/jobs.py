"""End-to-end jobs: the whole fleet run and the activity-dashboard tables.

Each job rebuilds its stage tables, writes every report it produces under
the session's shared checkpoint folder and returns a manifest with one row
per written output: its name, the report group it belongs to and its row
count.  Only those counts reach the driver; the reports themselves stay in
the written tables, where a caller reads them with ``Workspace.load``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from fleetspark.operators import layers
from fleetspark.plans import fleet
from fleetspark.plans.model import train_state_model
from fleetspark.sources.tables import read_table
from fleetspark.sources.workspace import Workspace

MANIFEST_SCHEMA = T.StructType([
    T.StructField("output", T.StringType(), False),
    T.StructField("report_group", T.StringType(), False),
    T.StructField("rows", T.LongType(), False),
])

# Reports on the labelled tables that always run, and those that run only
# when the readiness check allows their group.
_ALWAYS = [
    ("state_speed_stats", fleet.state_speed_stats),
    ("state_duration_stats", fleet.state_duration_stats),
    ("state_distribution", fleet.state_distribution),
    ("substate_distribution", fleet.substate_distribution),
    ("state_substate_counts", fleet.state_substate_counts),
    ("top_substates", fleet.top_substates),
    ("substate_episodes", fleet.substate_episodes),
    ("episode_duration_stats", fleet.episode_duration_stats),
    ("episode_filter_audit", fleet.episode_filter_audit),
    ("transition_matrix", fleet.transition_matrix),
    ("vehicle_class_distribution", fleet.vehicle_class_distribution),
]
_BY_GROUP = {
    "temporal": [
        ("hourly_substates", fleet.hourly_substates),
        ("weekday_weekend_counts", fleet.weekday_weekend_counts),
        ("weekday_weekend_shares", fleet.weekday_weekend_shares),
    ],
    "violation": [
        ("curfew_violations", fleet.curfew_violations),
        ("peak_window_violations", fleet.peak_window_violations),
    ],
    "direction": [
        ("direction_distribution", fleet.direction_distribution),
        ("direction_by_daypart", fleet.direction_by_daypart),
        ("direction_by_hour", fleet.direction_by_hour),
        ("peak_hours", fleet.peak_hours),
        ("direction_samples", fleet.direction_samples),
    ],
    "map": [
        ("substate_map_layers", fleet.substate_map_layers),
        ("track_polylines", fleet.track_polylines),
        ("duration_heat_points", fleet.duration_heat_points),
    ],
}


class _Manifest:
    def __init__(self, ws: Workspace):
        self.ws = ws
        self.rows: list[tuple[str, str, int]] = []

    def stage(self, name: str, group: str, df: DataFrame) -> DataFrame:
        """Record an already written stage table."""
        self.rows.append((name, group, df.count()))
        return df

    def write(self, name: str, group: str, df: DataFrame, prefix: str) -> DataFrame:
        """Write a report as its own table and record its size."""
        return self.stage(name, group, self.ws.save(f"{prefix}{name}", df))

    def frame(self) -> DataFrame:
        return self.ws.spark.createDataFrame(self.rows, MANIFEST_SCHEMA)


def fleet_pipeline(spark: SparkSession, tables_dir: str, train_model: bool = True) -> DataFrame:
    """The fleet run: merge and clean the daily pings, label motion states and
    substates, write the reports the readiness check allows, and train the
    state classifier on the labelled table.

    Each stage is rebuilt from the current input; the reports read the
    written labelled tables, so the pings are labelled once however many
    reports follow.
    """
    ws = Workspace(spark, tables_dir)
    out = _Manifest(ws)
    out.stage("preprocessed", "stage", fleet.preprocess_fleet(spark, tables_dir, workspace=ws, fresh=True))
    out.stage("states", "stage", fleet.label_states(spark, tables_dir, workspace=ws, fresh=True))
    out.stage("substates", "stage", fleet.label_substates(spark, tables_dir, workspace=ws, fresh=True))
    ready = fleet.analysis_readiness(spark, tables_dir).first()
    groups = [g for g in _BY_GROUP if ready is not None and ready[g]]
    if "direction" in groups:
        out.stage("with_direction", "direction", fleet.attach_direction(spark, tables_dir, fresh=True))
    for name, job in _ALWAYS:
        out.write(name, "fleet", job(spark, tables_dir), "report_")
    for group in groups:
        for name, job in _BY_GROUP[group]:
            out.write(name, group, job(spark, tables_dir), "report_")
    if train_model:
        out.write("train_state_model", "model", train_state_model(spark, tables_dir), "report_")
    return out.frame()


def site_activity(spark: SparkSession, tables_dir: str, devices=None, hours=None) -> DataFrame:
    """The activity-dashboard tables for a choice of devices and hours (all by
    default): the chosen pings, track end flags, stationary flags, stay points,
    speed heat points, three-point track pieces, headline figures, filter
    lists and map centre, each written as a table.

    The chosen pings are written first and every table is derived from that
    copy; the filter lists come from the whole dashboard area, as the choice
    is made from them.
    """
    ws = Workspace(spark, tables_dir)
    out = _Manifest(ws)
    area = layers.site_area_scan(read_table(spark, tables_dir, "site_pings"))
    pings = out.write("chosen_pings", "activity", layers.device_hour_filter(area, devices, hours), "activity_")
    flags = out.write("stationary_flags", "activity", layers.stationary_flags(pings), "activity_")
    stays = out.write("stay_points", "activity", layers.stay_points(flags), "activity_")
    out.write("endpoint_flags", "activity", layers.endpoint_flags(pings), "activity_")
    out.write("speed_heat_points", "activity", layers.speed_heat_points(pings), "activity_")
    out.write("track_segments", "activity", layers.track_segments(pings), "activity_")
    out.write("fleet_kpis", "activity", layers.fleet_kpis(pings, stays), "activity_")
    out.write("spatial_centre", "activity", layers.spatial_centre(pings), "activity_")
    out.write("filter_domains", "activity", layers.filter_domains(area), "activity_")
    return out.frame()

"""Fleet operators on made-up rows small enough to work out by hand, and how stages are written."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fleetspark.functions.temporal import parse_wall_clock
from fleetspark.operators import clean, direction, reports, runs
from fleetspark.plans import fleet
from fleetspark.sources.workspace import Workspace

MONDAY = dt.datetime(2025, 3, 3)


def _at(hours: float, day: int = 0) -> dt.datetime:
    return MONDAY + dt.timedelta(days=day, hours=hours)


def test_preprocess_writes_each_stage(spark, small_dir, tmp_path):
    ws = Workspace(spark, small_dir, root=str(tmp_path))
    first = fleet.preprocess_fleet(spark, small_dir, workspace=ws)
    merged, matched = ws.load("merged"), ws.load("matched")
    other = Workspace(spark, small_dir, root=str(tmp_path / "other"))
    for written, expected in ((merged, fleet.ingest_daily_pings(spark, small_dir, workspace=other)),
                              (matched, fleet.match_targets(spark, small_dir, workspace=other))):
        columns = expected.columns
        assert written.select(columns).exceptAll(expected).isEmpty()
        assert expected.exceptAll(written.select(columns)).isEmpty()
    assert first.exceptAll(clean.clean_tracks(matched).select(first.columns)).isEmpty()
    before = first.count()
    later = fleet.preprocess_fleet(spark, small_dir, first_day="20250303", last_day="20250303", workspace=ws)
    assert later.count() <= before == first.count()  # the earlier result can still be read
    assert ws.load("merged").count() < merged.count()  # the rerun replaced the stage


def test_text_times(spark):
    rows = [("2025-03-03 10:00:59", True), ("\t2025-03-03 10:00:00\r\n", True), ("2025-03-03 10:00:60", False),
            ("2025-02-30 10:00:00", False), ("2025-03-03T10:00:00", False), ("", False), (None, False)]
    found = spark.createDataFrame(rows, "t string, ok boolean").select("ok", parse_wall_clock("t").alias("ts")).collect()
    assert all((r["ts"] is not None) == r["ok"] for r in found)


def test_direction_reports(spark):
    hours = [0, 5.99, 6, 8, 9, 12, 15, 18, 21, 23.9]
    rows = [("d", _at(h), "Inbound") for h in hours] + [("e", _at(7), "Outbound"), ("f", _at(7), None)]
    pings = spark.createDataFrame(rows, "deviceId string, gpsTime timestamp, Direction string")
    found = {(r["daypart"], r["Direction"]): r["ping_count"] for r in direction.direction_by_daypart(pings).collect()}
    inbound = {"Night (0-6)": 2, "Morning Peak (6-9)": 2, "Late Morning (9-12)": 1, "Noon (12-15)": 1,
               "Afternoon (15-18)": 1, "Evening Peak (18-21)": 1, "Night (21-24)": 2}
    assert found == {(p, "Inbound"): n for p, n in inbound.items()} | {
        (p, "Outbound"): int(p == "Morning Peak (6-9)") for p in inbound}
    shares = {r["Direction"]: r.asDict() for r in direction.direction_distribution(pings).collect()}
    assert set(shares) == {"Inbound", "Outbound"}
    assert 10 in shares["Inbound"].values() and 1 in shares["Outbound"].values()


def test_trajectory_direction_and_attachment(spark):
    rows = [("near", _at(1), 10.0, 20.5, 5.0, "T"), ("near", _at(2), 10.0, 20.1, 5.0, "T"),
            ("away", _at(1), 10.0, 20.1, 5.0, "T"), ("away", _at(2), 10.0, 20.5, 5.0, "T"),
            ("still", _at(1), 10.0, 20.1, 0.0, "T"), ("none", _at(1), 10.0, 20.1, 0.0, None)]
    states = spark.createDataFrame(
        rows, "deviceId string, gpsTime timestamp, latitude double, longitude double, deviceSpeed double, Target string"
    ).withColumn("state", F.lit("idling"))
    targets = spark.createDataFrame([("T", 10.0, 20.0)], "Target string, latitude double, longitude double")
    found = direction.trajectory_direction(states, targets)
    assert {r["deviceId"]: r["Direction"] for r in found.collect()} == {
        "near": "Inbound", "away": "Outbound", "still": "Outbound"}
    joined = direction.attach_direction(states, found).collect()
    assert len(joined) == len(rows)
    assert {r["Direction"] for r in joined if r["deviceId"] == "none"} == {None}


def test_calendar_features(spark):
    pings = spark.createDataFrame([("d", _at(1.5)), ("d", _at(23, day=5))], "deviceId string, gpsTime timestamp")
    found = sorted((r["date"], r["hour"], r["day_of_week"], r["day_type"], r["time_period"])
                   for r in reports.calendar_features(pings).collect())
    assert found == [(dt.date(2025, 3, 3), 1, 0, "Weekday", "22:00-02:00"),
                     (dt.date(2025, 3, 8), 23, 5, "Weekend", "22:00-02:00")]


@pytest.mark.parametrize("count,expected", [(9, (False, False, False, False)), (10, (True, True, True, False)),
                                            (50, (True, True, True, True))])
def test_analysis_readiness(spark, count, expected):
    rows = [(_at(1, day=5 * (i % 2)), "ab"[i % 2], 1.0, 2.0, "T") for i in range(count)]
    labelled = spark.createDataFrame(rows, "gpsTime timestamp, substate string, latitude double, longitude double, Target string")
    row = reports.analysis_readiness(labelled, spark.createDataFrame([("T",)], "Target string")).first()
    assert (row["temporal"], row["violation"], row["direction"], row["map"]) == expected


def test_duration_heat_points(spark):
    rows = [("d", _at(1), 1.0, 2.0, "resting", 600.0), ("d", _at(2), 1.0, 2.0, "resting", None),
            ("d", _at(3), 1.0, 2.0, "queuing", 600.0), ("d", _at(4), None, 2.0, "resting", 600.0)]
    pings = spark.createDataFrame(
        rows, "deviceId string, gpsTime timestamp, latitude double, longitude double, substate string, duration_secs double")
    found = reports.duration_heat_points(pings).collect()
    assert [r["weight_min"] for r in found] == [10.0]
    assert found[0]["marker_size"] == pytest.approx(6.397895)


def test_incomplete_rows_and_ordered_tracks(spark):
    rows = [("b", _at(2), 1.0), ("a", _at(3), 1.0), ("a", _at(1), None), ("b", _at(1), 2.0)]
    pings = spark.createDataFrame(rows, "deviceId string, gpsTime timestamp, latitude double")
    assert clean.drop_incomplete(pings).count() == 3
    assert clean.drop_incomplete(pings, ["gpsTime"]).count() == 4
    full = pings.withColumns({"longitude": F.lit(1.0), "deviceSpeed": F.lit(1.0)})
    ordered = runs.ordered_tracks(full, 1).select("deviceId", "gpsTime").collect()
    assert [(r[0], r[1].hour) for r in ordered] == [("a", 1), ("a", 3), ("b", 1), ("b", 2)]

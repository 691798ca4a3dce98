"""Counts, samples, site figures and classifier tables recomputed from the tables they summarise."""

from __future__ import annotations

import datetime
from collections import Counter

import pytest

from fleetspark.operators import reports, site
from fleetspark.plans import fleet
from fleetspark.plans import site as site_plans


@pytest.fixture(scope="module")
def labelled(spark, small_dir):
    return fleet.label_substates(spark, small_dir, fresh=False).collect()


def test_state_and_substate_counts(spark, small_dir, labelled):
    assert {r["state"]: r[1] for r in fleet.state_distribution(spark, small_dir).collect()} == Counter(r["state"] for r in labelled)
    assert {(r["state"], r["substate"]): r[2] for r in fleet.state_substate_counts(spark, small_dir).collect()} == \
        Counter((r["state"], r["substate"]) for r in labelled)


def test_peak_window_violations_by_zone_and_box(spark):
    def pings(device, times, lat=22.5):  # made-up driving pings at UTC times
        return [(device, datetime.datetime.fromisoformat(f"2025-03-03 {t}"), lat, 88.3, "normal_driving") for t in times]

    rows = pings("both", ["08:00:00", "21:00:00", "12:00:00"]) + pings("free", ["12:00:00", "13:00:00", "08:30:00"]) \
        + pings("few", ["08:00:00", "09:00:00"]) + pings("away", ["08:00:00"] * 3, lat=10.0)
    df = spark.createDataFrame(rows, "deviceId string, gpsTime timestamp, latitude double, longitude double, substate string")
    assert tuple(reports.peak_window_violations(df)[0].first()) == (3, 2, pytest.approx(2 / 3))
    assert tuple(reports.peak_window_violations(df, box=(22, 23, 88, 89))[0].first()) == (2, 1, 0.5)
    # In India 12:00 and 13:00 UTC are 17:30 and 18:30.
    late = reports.peak_window_violations(df, box=(22, 23, 88, 89), zone="Asia/Kolkata")[1]
    assert {r["deviceId"]: r["banned_points"] for r in late.collect()} == {"both": 1, "free": 2, "few": 0}


def test_device_by_index(spark, small_dir, labelled):
    devices = sorted({r["deviceId"] for r in labelled})
    for index in (0, len(devices) - 1):
        found = fleet.device_by_index(spark, small_dir, index).collect()
        expected = Counter(r["state"] for r in labelled if r["deviceId"] == devices[index])
        assert {r["deviceId"] for r in found} == {devices[index]} and {r["state"]: r["count"] for r in found} == expected
    with pytest.raises(IndexError):
        fleet.device_by_index(spark, small_dir, len(devices))


def test_samples_hold_at_most_n_rows_of_each_group(spark, small_dir, labelled):
    directed = Counter(r["Direction"] for r in fleet.attach_direction(spark, small_dir, fresh=False).collect() if r["Direction"])
    drawn = fleet.direction_samples(spark, small_dir).collect()
    assert Counter(r["Direction"] for r in drawn) == {d: min(n, 1000) for d, n in directed.items()}
    rows = Counter((r["substate"], r["deviceId"], r["gpsTime"], r["latitude"], r["longitude"]) for r in labelled)
    substates = Counter(r["substate"] for r in labelled)
    layers = fleet.substate_map_layers(spark, small_dir, n=20).collect()
    assert Counter(r["substate"] for r in layers) == {s: 20 for s, n in substates.most_common(3) if n > 100}
    assert all(rows[r["substate"], r["deviceId"], r["gpsTime"], r["latitude"], r["longitude"]] for r in layers)
    assert all(r["count"] == substates[r["substate"]] for r in layers)
    assert sorted(map(str, layers)) == sorted(map(str, fleet.substate_map_layers(spark, small_dir, n=20).collect()))


def test_dwell_by_hour_fills_the_hours_that_occur(spark):
    summary = spark.createDataFrame([("a", 8, 30.0), ("a", 8, 12.5), ("b", 23, 400.0)], "deviceId string, hour int, duration_minutes double")
    assert sorted(map(tuple, site.dwell_by_hour(summary).collect())) == [("a", 8, 42.5), ("a", 23, 0.0), ("b", 8, 0.0), ("b", 23, 400.0)]
    assert site.dwell_by_hour(summary.limit(0)).count() == 0


def test_site_study_counts_its_tables(spark, small_dir):
    visitors = site_plans.area_visitors(spark, small_dir)
    crossings = Counter(r["type"] for r in site_plans.geofence_crossings(spark, small_dir).collect())
    assert tuple(site_plans.site_study(spark, small_dir).first()) == (
        visitors.count(), visitors.select("deviceId").distinct().count(), site_plans.dwell_summary(spark, small_dir).count(),
        crossings["entry"], crossings["exit"])

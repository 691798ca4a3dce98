"""Operator tests on small hand-built tables.

All pings, places and device ids below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetspark.functions.geo import geodesic_np, geodesic_scalar, haversine_scalar
from fleetspark.functions.temporal import time_period
from fleetspark.operators import clean, dbscan, layers, places, reports, site, states, substates

T0 = 1_741_000_000_000  # epoch ms of the first made-up ping

PING_COLS = ("deviceId string, gpsTime bigint, latitude double, longitude double, deviceSpeed double, "
             "ignition boolean, orientation double, vehicleClass int, makerDescription string, "
             "modelDescription string, data_source string")


def pings(spark, rows):
    """Rows of (device, seconds, lat, lon, speed[, ignition]) as a raw ping table."""
    full = []
    for r in rows:
        dev, sec, lat, lon, speed = r[:5]
        ign = r[5] if len(r) > 5 else True
        full.append((dev, T0 + int(sec * 1000), lat, lon, speed, ign, 0.0, 3, None, None, "gps_20250305.csv"))
    return spark.createDataFrame(full, PING_COLS)


def timed(spark, rows):
    """Cleaned-style pings with timestamps."""
    return clean.validate_pings(pings(spark, rows))


def test_validate_keeps_inclusive_speed_range(spark):
    df = pings(spark, [("a", i, 22.5, 88.3, s) for i, s in enumerate([-1.0, 0.0, 150.0, 150.1, None])])
    got = sorted(r.deviceSpeed for r in clean.validate_pings(df).collect())
    assert got == [0.0, 150.0]


def test_jump_filter_stops_after_a_long_gap(spark):
    df = clean.validate_pings(pings(spark, [("a", s, 22.5, 88.3, 5.0) for s in (0, 1800, 3601, 3660)]),
                              convert_time=False)
    kept = sorted((r.gpsTime - T0) // 1000 for r in clean.remove_jumps(df).collect())
    assert kept == [0, 1800]


def test_jump_filter_skips_a_far_point(spark):
    rows = [("a", 0, 22.5, 88.3, 5.0), ("a", 60, 22.68, 88.3, 5.0), ("a", 120, 22.5, 88.3, 5.0)]
    df = clean.validate_pings(pings(spark, rows), convert_time=False)
    kept = sorted((r.gpsTime - T0) // 1000 for r in clean.remove_jumps(df).collect())
    assert kept == [0, 120]


def _brute_jumps(rows, max_d=10_000.0, max_gap=1800.0):
    out = []
    by_dev = {}
    for r in sorted(rows, key=lambda r: (r[0], r[1], r[2], r[3], r[4])):
        by_dev.setdefault(r[0], []).append(r)
    for track in by_dev.values():
        anchor = track[0]
        out.append(anchor)
        for r in track[1:]:
            if r[1] - anchor[1] > max_gap:
                break
            if geodesic_scalar(anchor[2], anchor[3], r[2], r[3]) <= max_d:
                out.append(r)
                anchor = r
    return sorted(out)


def _brute_cutoffs(rows, max_gap=1800.0):
    by_dev = {}
    for r in rows:
        by_dev.setdefault(r[0], []).append(T0 + int(r[1] * 1000))
    out = {}
    for dev, times in by_dev.items():
        times.sort()
        for a, b in zip(times, times[1:]):
            if b - a > max_gap * 1000:
                out[dev] = b
                break
    return out


def test_track_cutoffs_find_the_first_long_gap(spark):
    rnd = random.Random(11)
    rows = []
    for d in range(8):
        t = rnd.randint(0, 4000)
        for _ in range(60):
            rows.append((f"dev{d}", t, 22.5, 88.3, 5.0))
            t += rnd.choice([0, 1, 60, 1799, 1800, 1801, 3599, 3600, 7200]) if rnd.random() < 0.3 else 20
    rows += [("edge", 0, 22.5, 88.3, 5.0), ("edge", 1800, 22.5, 88.3, 5.0), ("edge", 3600.001, 22.5, 88.3, 5.0)]
    rows += [("lone", 5, 22.5, 88.3, 5.0)]
    df = clean.validate_pings(pings(spark, rows), convert_time=False)
    got = {r.deviceId: r.track_cutoff for r in clean.track_cutoffs(df).collect()}
    assert got == _brute_cutoffs(rows)
    assert got["edge"] == T0 + 3_600_001


def test_jump_filter_joins_after_the_shuffle_when_tables_are_large(spark, monkeypatch):
    rows = [("a", s, 22.5, 88.3, 5.0) for s in (0, 60, 1900, 1960, 5000)]
    rows += [("b", s, 22.5, 88.3, 5.0) for s in (0, 60, 120)]
    rows += [("c", 0, 22.5, 88.3, 5.0)]
    df = clean.validate_pings(pings(spark, rows), convert_time=False)
    devices = spark.createDataFrame([("a", "T1"), ("b", "T2")], "deviceId string, Target string")
    monkeypatch.setattr(clean, "fits_broadcast", lambda side, max_rows=0: False)
    late = sorted((r.deviceId, (r.gpsTime - T0) // 1000, r.Target)
                  for r in clean.remove_jumps(df, devices=devices, num_partitions=2).collect())
    monkeypatch.undo()
    early = sorted((r.deviceId, (r.gpsTime - T0) // 1000, r.Target)
                   for r in clean.remove_jumps(df, devices=devices, num_partitions=2).collect())
    assert late == early == [("a", 0, "T1"), ("a", 60, "T1"), ("b", 0, "T2"), ("b", 60, "T2"), ("b", 120, "T2")]


def test_jump_filter_matches_a_plain_loop_across_batches(spark):
    rnd = random.Random(7)
    rows = []
    for d in range(6):
        t, lat, lon = 0, 22.5, 88.3
        for _ in range(120):
            t += rnd.choice([5, 30, 60, 300, 900, 2000]) if rnd.random() < 0.97 else 0
            jump = 0.2 if rnd.random() < 0.15 else 0.01
            lat += rnd.uniform(-jump, jump)
            lon += rnd.uniform(-jump, jump)
            rows.append((f"dev{d}", t, round(lat, 6), round(lon, 6), float(rnd.randint(0, 60))))
    rows += rows[:10]  # exact repeats
    old = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        df = clean.validate_pings(pings(spark, rows), convert_time=False)
        got = sorted((r.deviceId, (r.gpsTime - T0) // 1000, r.latitude, r.longitude, r.deviceSpeed)
                     for r in clean.remove_jumps(df, num_partitions=3).collect())
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", old)
    assert got == _brute_jumps(rows)


@pytest.mark.parametrize("seed", [1, 2])
def test_jump_filter_of_long_tracks_in_segments_matches_a_plain_loop(spark, seed):
    """Several trucks report under one id, so that its pings jump between them."""
    rnd = random.Random(seed)
    rows = []
    for dev, trucks in (("shared", 4), ("sparse", 2), ("alone", 1)):
        for truck in range(trucks):
            t, lat, lon = rnd.randint(9_000, 12_000), 22.5 + 0.12 * truck, 88.3
            while t < 200_000:
                t += rnd.choice([60, 300, 900] if dev != "sparse" else [300, 900, 1750])
                lat += rnd.uniform(-0.03, 0.03)
                lon += rnd.uniform(-0.03, 0.03)
                rows.append((dev, t, round(lat, 6), round(lon, 6), float(rnd.randint(0, 60))))
    rows += rows[:20] + [("short", 5, 22.5, 88.3, 1.0)]
    df = clean.validate_pings(pings(spark, rows), convert_time=False)
    old = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    try:
        kept = clean.remove_jumps(df, segment_rows=100)
        assert kept.columns == df.columns
        got = sorted((r.deviceId, (r.gpsTime - T0) // 1000, r.latitude, r.longitude, r.deviceSpeed) for r in kept.collect())
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", old)
    want = _brute_jumps(rows)
    assert got == want
    # The kept track runs through many segments.
    assert max(t for dev, t, *_ in want if dev == "alone") > 100_000


def test_time_period_edges(spark):
    df = spark.createDataFrame([(1,), (2,), (22,), (5,), (6,)], "h int")
    got = [r.p for r in df.select(time_period(F.col("h")).alias("p")).collect()]
    assert got == ["22:00-02:00", "02:00-06:00", "22:00-02:00", "02:00-06:00", "06:00-10:00"]


def _states(spark, rows):
    out = states.label_states(timed(spark, rows)).orderBy("gpsTime").collect()
    return [(r.state, r.duration_secs) for r in out]


def test_slow_run_duration_threshold(spark):
    short = _states(spark, [("a", 0, 22.5, 88.3, 0.0, False), ("a", 299, 22.5, 88.3, 0.0, False)])
    assert short == [("on-the-move", 299.0)] * 2
    long_ = _states(spark, [("a", 0, 22.5, 88.3, 0.0, False), ("a", 300, 22.5, 88.3, 0.0, False)])
    assert long_ == [("stopping", 300.0)] * 2


def test_speed_variance_makes_idling(spark):
    got = _states(spark, [("a", 0, 22.5, 88.3, 0.0, False), ("a", 300, 22.5, 88.3, 2.0, False)])
    assert {s for s, _ in got} == {"idling"}


@pytest.mark.parametrize("on, expected", [(7, "stopping"), (8, "idling")])
def test_ignition_ratio_threshold(spark, on, expected):
    rows = [("a", 60 * i, 22.5, 88.3, 0.0, i < on) for i in range(10)]
    assert {s for s, _ in _states(spark, rows)} == {expected}


def test_fast_run_has_no_duration_and_null_speed_is_not_slow(spark):
    df = timed(spark, [("a", 0, 22.5, 88.3, 50.0), ("a", 60, 22.5, 88.3, 60.0)])
    assert [r.duration_secs for r in states.label_states(df).collect()] == [None, None]
    runs = states.motion_runs(spark.createDataFrame(
        [("a", dt.datetime(2025, 3, 5, 0, 0, 0), 22.5, 88.3, None)],
        "deviceId string, gpsTime timestamp, latitude double, longitude double, deviceSpeed double"))
    assert runs.first().non_move is False


def test_equal_timestamps_give_the_same_runs_in_any_order(spark):
    rows = [("a", 0, 22.5, 88.3, s) for s in (0.0, 20.0, 5.0, 30.0)] + [("a", 10, 22.5, 88.3, 0.0)]
    a = states.motion_runs(timed(spark, rows)).select("deviceSpeed", "state_group").collect()
    b = states.motion_runs(timed(spark, list(reversed(rows))).repartition(3)).select(
        "deviceSpeed", "state_group").collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_low_speed_flag(spark):
    df = spark.createDataFrame([(0.0,), (0.1,), (23.0,), (23.1,), (None,)], "s double")
    got = [r.f for r in df.select(substates.low_speed_flag("s").alias("f")).collect()]
    assert got == [False, True, True, False, False]


@pytest.mark.parametrize("poi, duration, expected", [
    ("N/A", 18_000.0, "resting"), ("N/A", 18_001.0, "loading_unloading"), ("parking", 18_001.0, "resting"),
    ("warehouse", 18_001.0, "loading_unloading"), ("ferry_terminal", 10.0, "loading_unloading"),
])
def test_stopping_rules(spark, poi, duration, expected):
    df = spark.createDataFrame([("stopping", False, poi, duration)], "st string, low boolean, poi string, d double")
    rule = substates.substate_rule(F.col("st"), F.col("low"), F.col("poi"), F.col("d"))
    assert df.select(rule.alias("r")).first().r == expected


@pytest.mark.parametrize("state, low, poi, duration, expected", [
    ("on-the-move", True, "transit_depot", None, "searching"),
    ("on-the-move", True, "parking", None, "congestion"),
    ("on-the-move", False, "transit_depot", 100.0, "normal_driving"),
    ("idling", False, "N/A", 18_001.0, "loading_unloading"),
    ("idling", False, "railway_station", 400.0, "loading_unloading"),
    ("idling", False, "parking", 400.0, "queuing"),
])
def test_moving_and_idling_rules(spark, state, low, poi, duration, expected):
    df = spark.createDataFrame([(state, low, poi, duration)], "st string, low boolean, poi string, d double")
    rule = substates.substate_rule(F.col("st"), F.col("low"), F.col("poi"), F.col("d"))
    assert df.select(rule.alias("r")).first().r == expected


def _pois(spark, rows):
    return spark.createDataFrame(rows, "poi_seq long, lat double, lng double, type string")


def test_nearest_place_equals_a_plain_search_among_crowded_places(spark):
    r = random.Random(2)
    spots = [(i, 22.5 + r.random() / 10, 88.3 + r.random() / 10) for i in range(150)]
    spots += [(150 + i, *spots[i][1:]) for i in range(10)]  # the same position twice
    at = [(i, 22.48 + r.random() * 0.14, 88.28 + r.random() * 0.14) for i in range(400)] + [(400 + i, *s[1:]) for i, s in enumerate(spots)]
    found = places.nearest_place(
        spark.createDataFrame(at, "id long, latitude double, longitude double"),
        spark.createDataFrame(spots, "seq long, lat double, lng double"), 1_000.0, "seq", ["seq"])
    got = {row.id: row.seq for row in found.select("id", "_nearest.seq").collect()}
    for i, lat, lon in at:
        d, seq = min((haversine_scalar(lat, lon, b, c), a) for a, b, c in spots)
        assert got[i] == (seq if d <= 1_000 else None)


def test_nearest_poi_prefers_the_closer_one(spark):
    lat0, lon0 = 22.5, 88.3

    def dlat(metres):
        return metres / 111_195.0  # metres to degrees of latitude on the test sphere
    p = _pois(spark, [(1, lat0 + dlat(1900), lon0, "parking"), (2, lat0 - dlat(500), lon0, "transit_depot")])
    df = spark.createDataFrame([("a", lat0, lon0)], "deviceId string, latitude double, longitude double")
    assert places.nearest_poi_type(df, p).first().poi_type == "transit_depot"
    far = _pois(spark, [(1, lat0 + dlat(2100), lon0, "parking")])
    assert places.nearest_poi_type(df, far).first().poi_type == "N/A"


def test_grid_join_matches_all_pairs(spark):
    rnd = np.random.default_rng(3)
    plat = rnd.uniform(22.3, 22.8, 120)
    plon = rnd.uniform(88.0, 88.6, 120)
    types = [f"t{i % 7}" for i in range(120)]
    # two places on one spot with different types: the lower sequence wins
    plat[5], plon[5] = plat[4], plon[4]
    p = _pois(spark, [(i, float(a), float(b), t) for i, (a, b, t) in enumerate(zip(plat, plon, types))])
    qlat = rnd.uniform(22.3, 22.8, 1500)
    qlon = rnd.uniform(88.0, 88.6, 1500)
    qlat[0], qlon[0] = plat[4] + 0.0001, plon[4]
    df = spark.createDataFrame([(i, float(a), float(b)) for i, (a, b) in enumerate(zip(qlat, qlon))],
                               "id long, latitude double, longitude double")
    got = {r.id: r.poi_type for r in places.nearest_poi_type(df, p).collect()}
    a, b = np.radians(qlat)[:, None], np.radians(plat)[None]
    half = np.sin((a - b) / 2) ** 2 + np.cos(a) * np.cos(b) * np.sin(np.radians(qlon[:, None] - plon[None]) / 2) ** 2
    d = 2 * 6_371_000.0 * np.arcsin(np.sqrt(half))
    d = np.where(d <= 2000, d, np.inf)
    best = np.argmin(d, axis=1)
    want = {i: (types[best[i]] if np.isfinite(d[i, best[i]]) else "N/A") for i in range(len(qlat))}
    assert got == want


def test_target_match_uses_target_order_not_distance(spark):
    targets = spark.createDataFrame([(1, "First", 22.50, 88.30), (2, "Second", 22.52, 88.30)],
                                    "target_seq long, Target string, latitude double, longitude double")
    df = pings(spark, [("near_both", 0, 22.519, 88.30, 5.0), ("far", 0, 23.5, 88.30, 5.0)])
    got = {(r.deviceId, r.Target) for r in places.match_targets(df, targets).collect()}
    assert got == {("near_both", "First")}


def test_substate_durations_and_transitions(spark):
    base = dt.datetime(2025, 3, 5, 0, 0, 0)
    rows = [("a", base + dt.timedelta(seconds=s), 22.5, 88.3, 1.0, lab)
            for s, lab in [(0, "a"), (60, "a"), (120, "b"), (180, "a")]]
    df = spark.createDataFrame(rows, "deviceId string, gpsTime timestamp, latitude double, longitude double, "
                                     "deviceSpeed double, substate string")
    got = [r.substate_duration_sec for r in substates.substate_durations(df).orderBy("gpsTime").collect()]
    assert got == [60.0, 60.0, 0.0, 0.0]
    m = {(r.from_substate, r.to_substate): r["count"] for r in reports.transition_matrix(df).collect()}
    assert m == {("a", "a"): 1, ("a", "b"): 1, ("b", "a"): 1, ("b", "b"): 0}


def test_curfew_example(spark):
    def at(h, m, s):
        return dt.datetime(2025, 3, 5, h, m, s, tzinfo=dt.timezone.utc)

    rows = [("d1", at(6, 0, 0)), ("d1", at(22, 0, 0)), ("d2", at(12, 0, 0)), ("d2", at(22, 0, 1)), ("d3", at(9, 0, 0))]
    df = spark.createDataFrame([(d, t, 22.5, 88.3, "normal_driving") for d, t in rows],
                               "deviceId string, gpsTime timestamp, latitude double, longitude double, substate string")
    summary, _ = reports.curfew_violations(df)
    r = summary.first()
    assert (r.total_vehicles, r.violators, r.violation_ratio) == (2, 1, 0.5)
    empty, _ = reports.curfew_violations(df.limit(0))
    assert tuple(empty.first()) == (0, 0, 0.0)


def _brute_dbscan(x, y, eps, min_samples):
    n = len(x)
    d = np.hypot(x[:, None] - x[None, :], y[:, None] - y[None, :]) <= eps
    core = d.sum(axis=1) >= min_samples
    labels = np.full(n, -1)
    k = 0
    for i in range(n):
        if labels[i] != -1 or not core[i]:
            continue
        stack = [i]
        labels[i] = k
        while stack:
            j = stack.pop()
            if not core[j]:
                continue
            for v in np.flatnonzero(d[j]):
                if labels[v] == -1:
                    labels[v] = k
                    stack.append(v)
        k += 1
    return labels


def test_dbscan_matches_textbook_expansion():
    rnd = np.random.default_rng(11)
    centres = rnd.uniform(0, 0.01, (6, 2))
    pts = np.concatenate([c + rnd.normal(0, 0.00015, (40, 2)) for c in centres] + [rnd.uniform(0, 0.01, (60, 2))])
    pts = np.round(pts, 6)
    pts = np.concatenate([pts, pts[:15]])  # repeated positions
    x, y = pts[:, 0], pts[:, 1]
    want = _brute_dbscan(x, y, 0.0003, 5)
    # group equal positions in first-seen order with weights
    keys, first, inverse, counts = np.unique(pts, axis=0, return_index=True, return_inverse=True, return_counts=True)
    order = np.argsort(first, kind="stable")
    rank = np.empty_like(order)
    rank[order] = np.arange(len(order))
    labels = dbscan.dbscan_labels(keys[order, 0], keys[order, 1], counts[order], 0.0003, 5)
    got = labels[rank[inverse.ravel()]]
    assert np.array_equal(got, want)


def _site(spark, rows):
    return spark.createDataFrame(rows, "deviceId string, gpsTime string, latitude double, longitude double, "
                                       "deviceSpeed double")


def test_dwell_needs_five_pings_and_spans_time_away(spark):
    four = _site(spark, [("a", f"2025-03-05 08:0{i}:00", 22.54, 88.30, 0.0) for i in range(4)])
    assert site.dwell_clusters(site.area_visitors(four)).count() == 0
    ten = _site(spark, [("a", f"2025-03-05 08:0{i}:00", 22.54, 88.30, 0.0) for i in range(5)]
                + [("a", f"2025-03-05 17:0{i}:00", 22.54, 88.30, 0.0) for i in range(5)])
    summary = site.dwell_summary(site.dwell_clusters(site.area_visitors(ten))).collect()
    assert [(r.cluster, r.duration_minutes) for r in summary] == [(0, 544.0)]


def test_zone_near_needs_a_wider_circle(spark):
    df = _site(spark, [("a", "2025-03-05 08:00:00", 22.54238, 88.322, 0.0)])
    v = layers.parse_site_pings(df)
    assert site.geofence_zones(v).first().zone == "far"
    assert site.geofence_zones(v, radius_m=3000).first().zone == "near"


def test_crossings(spark):
    rows = [("a", "2025-03-05 08:00:00", 22.50, 88.30, 1.0), ("a", "2025-03-05 08:01:00", 22.54, 88.30, 1.0),
            ("a", "2025-03-05 08:03:00", 22.50, 88.30, 1.0),
            ("b", "2025-03-05 23:59:00", 22.50, 88.30, 1.0), ("b", "2025-03-06 00:01:00", 22.54, 88.30, 1.0)]
    zones = site.geofence_zones(layers.parse_site_pings(_site(spark, rows)))
    got = sorted((r.deviceId, r.type, r.duration_seconds) for r in site.geofence_crossings(zones).collect())
    assert got == [("a", "entry", 60.0), ("a", "exit", 120.0)]


def test_endpoint_flags_single_ping(spark):
    df = layers.site_area_scan(_site(spark, [("a", "2025-03-05 08:00:00", 22.52, 88.30, 1.0)]))
    assert layers.endpoint_flags(df).first().io_flag == "OUTBOUND"


def test_stay_starts_at_second_ping(spark):
    rows = [("a", f"2025-03-05 08:0{m}:00", 22.52, 88.30, 0.0) for m in range(4)]
    df = layers.site_area_scan(_site(spark, rows))
    stays = layers.stay_points(layers.stationary_flags(df)).collect()
    assert [(r.duration_min, r.label, r.color, r.start_time.minute) for r in stays] == [(2.0, "2.0 min", "green", 1)]


def test_track_segments_drop_leftovers(spark):
    rows = [("a", f"2025-03-05 08:0{m}:00", 22.52, 88.30 + m / 10000, 1.0) for m in range(7)]
    segs = layers.track_segments(layers.site_area_scan(_site(spark, rows))).orderBy("segment").collect()
    assert [r.segment for r in segs] == [0, 1]
    assert [p.longitude for p in segs[1].points] == [88.3003, 88.3004, 88.3005]


def test_band_edges(spark):
    df = spark.createDataFrame([(30.0,), (0.25,)], "m double")
    from fleetspark.functions.bands import dwell_color, minutes_label, stay_color
    got = df.select(dwell_color("m").alias("d"), stay_color("m").alias("s"), minutes_label("m").alias("l")).collect()
    assert (got[0].d, got[0].s, got[0].l) == ("yellow", "green", "30.0 min")
    assert got[1].l == "0.2 min"


def test_histogram_and_density_follow_numpy(spark):
    rnd = np.random.default_rng(5)
    d = np.round(rnd.exponential(600, 200)).tolist()
    base = dt.datetime(2025, 3, 5, 8, 0, 0)
    rows = [("a", "entry" if i % 3 else "exit", base, float(v)) for i, v in enumerate(d)]
    df = spark.createDataFrame(rows, "deviceId string, type string, from_time timestamp_ntz, duration_seconds double")
    hist = site.crossing_histogram(df).where("view = 'all'").collect()
    edges = np.linspace(min(d), max(d), 41)
    for typ in ("entry", "exit"):
        vals = [v for i, v in enumerate(d) if ("entry" if i % 3 else "exit") == typ]
        want, _ = np.histogram(vals, bins=edges)
        got = [r["count"] for r in sorted((r for r in hist if r.type == typ), key=lambda r: r.bin)]
        assert got == want.tolist()
    dens = {(r.type, r.point): r.density for r in site.crossing_density(df).collect()}
    vals = np.array([v for i, v in enumerate(d) if i % 3])
    h = vals.std(ddof=1) * len(vals) ** -0.2
    grid = np.linspace(vals.min() - 3 * h, vals.max() + 3 * h, 200)
    want = np.exp(-0.5 * ((grid[:, None] - vals[None, :]) / h) ** 2).sum(axis=1) / (len(vals) * h * np.sqrt(2 * np.pi))
    got = np.array([dens[("entry", i)] for i in range(200)])
    assert np.allclose(got, want, rtol=1e-9)


def test_geodesic_spark_matches_numpy(spark):
    rows = [(22.5, 88.3, 22.6, 88.4), (22.5, 88.3, 22.5, 88.3), (10.0, 70.0, 30.0, 95.0)]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double")
    from fleetspark.functions.geo import geodesic_m
    got = [r.g for r in df.select(geodesic_m("a", "b", "c", "d").alias("g")).collect()]
    arr = np.array(rows)
    assert np.allclose(got, geodesic_np(arr[:, 0], arr[:, 1], arr[:, 2], arr[:, 3]), rtol=1e-12, atol=1e-9)
    assert got[1] == 0.0


def _site_tracks(spark):
    """Made-up dashboard tracks: one long device, short ones, repeats, null speeds."""
    rnd = random.Random(5)
    base = dt.datetime(2025, 3, 3, 6, 0, 0)
    rows = []
    for d, n in (("long", 400), ("mid", 37), ("one", 1), ("two", 2)):
        t, lat, lon = 0, 22.52, 88.30
        for _ in range(n):
            t += rnd.choice([0, 1, 10, 30, 600])
            if rnd.random() < 0.5:
                lat += rnd.choice([0.0, 0.000001, 0.00005, 0.001])
            speed = 0.0 if rnd.random() < 0.6 else rnd.choice([None, 3.0, 20.0])
            rows.append((d, base + dt.timedelta(seconds=t), round(lat, 6), lon, speed))
    rows += rows[100:110] + rows[:1]  # exact repeats, including the first row
    rnd.shuffle(rows)
    schema = "deviceId string, gpsTime timestamp_ntz, latitude double, longitude double, deviceSpeed double"
    return spark.createDataFrame(rows, schema)


def _multiset(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("segment_rows", [1, 7, 50])
def test_dashboard_tracks_are_the_same_when_split_into_segments(spark, segment_rows):
    df = _site_tracks(spark)
    for op in (layers.endpoint_flags, layers.stationary_flags, layers.track_segments):
        assert _multiset(op(df, segment_rows=segment_rows)) == _multiset(op(df)), op.__name__
    flags = layers.stationary_flags(df)
    assert _multiset(layers.stay_points(flags, segment_rows=segment_rows)) == _multiset(layers.stay_points(flags))


def test_endpoint_flags_mark_one_first_and_one_last_ping(spark):
    got = layers.endpoint_flags(_site_tracks(spark), segment_rows=5)
    counts = {(r.deviceId, r.io_flag): r["count"] for r in got.groupBy("deviceId", "io_flag").count().collect()}
    assert counts[("one", "OUTBOUND")] == 1 and ("one", "INBOUND") not in counts
    for dev in ("long", "mid", "two"):
        assert counts[(dev, "INBOUND")] == 1 and counts[(dev, "OUTBOUND")] == 1


def test_stays_are_numbered_from_one_per_device(spark):
    stays = layers.stay_points(layers.stationary_flags(_site_tracks(spark)), segment_rows=3).collect()
    by_dev = {}
    for r in stays:
        by_dev.setdefault(r.deviceId, []).append(r.stay_no)
    for nums in by_dev.values():
        assert sorted(nums) == list(range(1, len(nums) + 1))


def test_sorted_positions_number_rows_in_order_across_partitions(spark):
    rnd = random.Random(3)
    values = sorted({f"{rnd.randint(0, 10**6):07d}" for _ in range(500)})
    shuffled = values[:]
    rnd.shuffle(shuffled)
    df = spark.createDataFrame([(v,) for v in shuffled], "value string")
    got = sorted((r.pos, r.value) for r in layers.sorted_positions(df, ["value"], num_partitions=7).collect())
    assert got == list(enumerate(values))


@pytest.mark.parametrize("segment_rows", [1, 9])
def test_geofence_crossings_are_the_same_when_days_are_split(spark, segment_rows):
    rnd = random.Random(9)
    base = dt.datetime(2025, 3, 3, 22, 0, 0)
    rows = []
    for d in ("u1", "u2"):
        t = 0
        for _ in range(150):
            t += rnd.choice([0, 20, 300, 1200])
            lat = rnd.choice([22.54, 22.60, 22.53])  # inside the study rectangle or far from it
            rows.append((d, base + dt.timedelta(seconds=t), lat, 88.30, 0.0))
    rows += rows[5:9]  # exact repeats
    df = spark.createDataFrame(rows, "deviceId string, gpsTime timestamp_ntz, latitude double, "
                                     "longitude double, deviceSpeed double")
    zones = site.geofence_zones(df)
    got = _multiset(site.geofence_crossings(zones, segment_rows=segment_rows))
    assert got == _multiset(site.geofence_crossings(zones))
    assert len(got) > 10


def _fleet_tracks(spark):
    """Made-up cleaned pings with a random substate, repeats and null speeds."""
    rnd = random.Random(21)
    rows = []
    for d, n in (("t1", 300), ("t2", 45), ("t3", 1)):
        t = 0
        for _ in range(n):
            t += rnd.choice([0, 5, 60, 400])
            speed = rnd.choice([0.0, 0.0, 4.0, 9.9, 10.0, 35.0, None])
            rows.append((d, t, 22.5 + rnd.random() / 100, 88.3, speed, rnd.random() < 0.8))
    rows += rows[50:54]
    df = timed(spark, rows)
    return df.withColumn("substate", F.element_at(
        F.array(*[F.lit(x) for x in substates.SUBSTATES]), (F.abs(F.hash("gpsTime", "deviceSpeed")) % 6 + 1).cast("int")))


@pytest.mark.parametrize("segment_rows", [1, 11])
def test_fleet_runs_are_the_same_when_tracks_are_split(spark, segment_rows):
    df = _fleet_tracks(spark)
    split = states.label_states(df, publish=False, segment_rows=segment_rows)
    whole = states.label_states(df, publish=False)
    assert _multiset(split) == _multiset(whole)
    assert _multiset(substates.substate_durations(df, segment_rows=segment_rows)) == \
        _multiset(substates.substate_durations(df))
    assert _multiset(substates.substate_episodes(df, segment_rows=segment_rows)) == \
        _multiset(substates.substate_episodes(df))
    assert _multiset(reports.transition_matrix(df, segment_rows=segment_rows)) == \
        _multiset(reports.transition_matrix(df))


def test_transition_pairs_count_each_ping_after_the_first(spark):
    df = _fleet_tracks(spark)
    total = sum(r["count"] for r in reports.transition_matrix(df, segment_rows=7).collect())
    assert total == df.count() - df.select("deviceId").distinct().count()


def test_within_geodesic_agrees_with_the_full_geodesic(spark):
    from fleetspark.functions.geo import geodesic_m, within_geodesic

    rnd = random.Random(17)
    centre = (22.54238, 88.304)
    rows = []
    for _ in range(400):
        # Made-up points at 0.5 to 1.5 times the radius, many close to the edge.
        d = 1600.0 * rnd.choice([rnd.uniform(0.5, 1.5), rnd.uniform(0.995, 1.005)])
        bearing = rnd.uniform(0, 2 * np.pi)
        lat = centre[0] + d * np.cos(bearing) / 111_000.0
        lon = centre[1] + d * np.sin(bearing) / (111_000.0 * np.cos(np.radians(centre[0])))
        rows.append((float(lat), float(lon)))
    rows.append((None, 88.3))
    df = spark.createDataFrame(rows, "lat double, lon double")
    c = (F.lit(centre[0]), F.lit(centre[1]))
    got = df.select(within_geodesic("lat", "lon", *c, 1600.0).alias("fast"),
                    (geodesic_m("lat", "lon", *c) <= 1600.0).alias("full")).collect()
    assert all(r.fast == r.full for r in got)
    assert sum(1 for r in got if r.fast) > 50 and sum(1 for r in got if r.fast is False) > 50


def test_row_wise_geodesic_equals_the_expression(spark):
    from fleetspark.functions.geo import geodesic_m, with_geodesic

    rnd = random.Random(23)
    # Made-up pairs across the service area, plus coincident and null points.
    rows = [(rnd.uniform(6, 37.5), rnd.uniform(68, 97.5), rnd.uniform(6, 37.5), rnd.uniform(68, 97.5))
            for _ in range(300)]
    rows += [(22.5, 88.3, 22.5, 88.3), (None, 88.3, 22.5, 88.3)]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double")
    out = with_geodesic(df.withColumn("expr", geodesic_m("a", "b", "c", "d")), "a", "b", "c", "d", "rows")
    got = out.collect()
    assert out.columns == ["a", "b", "c", "d", "expr", "rows"]
    for r in got:
        if r.expr is None:
            assert r.rows is None
        else:
            assert r.rows == pytest.approx(r.expr, rel=1e-13, abs=1e-9)
            assert r.rows == pytest.approx(geodesic_scalar(r.a, r.b, r.c, r.d), rel=1e-9, abs=1e-6)


@pytest.mark.parametrize("seed", [1, 2, 3, 4, 5])
def test_grid_dbscan_matches_textbook_on_dense_spots_and_borders(seed):
    rnd = np.random.default_rng(seed)
    # Made-up fixes: a dense parked spot, looser clusters, a thin chain and scattered noise.
    parts = [np.array([0.005, 0.005]) + rnd.normal(0, 0.00008, (1500, 2))]
    parts += [c + rnd.normal(0, 0.0002, (60, 2)) for c in rnd.uniform(0, 0.01, (5, 2))]
    parts += [np.stack([np.linspace(0.001, 0.004, 25), np.full(25, 0.009)], axis=1)]
    parts += [rnd.uniform(0, 0.01, (150, 2))]
    pts = np.round(np.concatenate(parts), 6)
    x, y = pts[:, 0], pts[:, 1]
    min_samples = int(rnd.integers(2, 8))
    want = _brute_dbscan(x, y, 0.0003, min_samples)
    got = dbscan.dbscan_labels(x, y, np.ones(len(x), dtype=int), 0.0003, min_samples)
    assert np.array_equal(got, want)


def test_grid_dbscan_is_linear_in_a_dense_spot():
    import time

    rnd = np.random.default_rng(0)
    # Made-up jittered fixes of a parked truck: 20,000 distinct positions within about 20 m.
    x, y = 22.54 + rnd.normal(0, 0.0001, 20_000), 88.30 + rnd.normal(0, 0.0001, 20_000)
    start = time.perf_counter()
    labels = dbscan.dbscan_labels(x, y, np.ones(20_000, dtype=int), 0.0003, 5)
    assert time.perf_counter() - start < 20
    assert set(labels.tolist()) == {0}

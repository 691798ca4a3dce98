"""Device, day and site summaries against plain-Python loops, and exact
quantiles against Spark's own percentile.

All pings, sites and device ids below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from fleetspark.functions.geo import geodesic_scalar, haversine_scalar
from fleetspark.operators import summaries
from fleetspark.plans import fleet
from fleetspark.sources.tables import read_table

T0 = 1_741_000_000_000  # epoch ms of the first made-up ping
UTC = dt.timezone.utc

PING_COLS = ("deviceId string, gpsTime bigint, latitude double, longitude double, deviceSpeed double, "
             "ignition boolean, orientation double, vehicleClass int, makerDescription string, "
             "modelDescription string, data_source string")
STATE_COLS = "deviceId string, gpsTime timestamp, latitude double, longitude double, deviceSpeed double, state string"


def _raw(spark, rows):
    return spark.createDataFrame(
        [(d, T0 + int(s * 1000), la, lo, sp, True, 0.0, vc, None, None, "gps_20250305.csv")
         for d, s, la, lo, sp, vc in rows], PING_COLS)


def _ts(sec):
    return dt.datetime.fromtimestamp(T0 / 1000 + sec, UTC).replace(tzinfo=None)


def _valid(r):
    _, _, la, lo, sp, _ = r
    return (la is not None and lo is not None and sp is not None
            and 6.0 <= la <= 37.5 and 68.0 <= lo <= 97.5 and 0.0 <= sp <= 150.0)


def _brute_audit(rows):
    out = {}
    for dev in sorted({r[0] for r in rows}):
        mine = [r for r in rows if r[0] == dev]
        valid = sorted((r for r in mine if _valid(r)), key=lambda r: (r[1], r[2], r[3], r[4]))
        cutoff = next((b[1] for a, b in zip(valid, valid[1:]) if b[1] - a[1] > 1800), None)
        after = sum(1 for r in valid if cutoff is not None and r[1] >= cutoff)
        kept = []
        for r in valid:
            if not kept:
                kept.append(r)
                continue
            a = kept[-1]
            if r[1] - a[1] > 1800:
                break
            if geodesic_scalar(a[2], a[3], round(r[2], 6), round(r[3], 6)) <= 10_000.0:
                kept.append(r)
        out[dev] = (len(mine), len(mine) - len(valid), len(valid), after,
                    len(valid) - after - len(kept), len(kept), sum(1 for r in kept if r[5] == 3))
    return out


def test_jump_filter_audit_matches_a_plain_loop(spark):
    rnd = random.Random(5)
    rows = []
    for d in range(5):
        t, lat, lon = 0.0, 22.5, 88.3
        for _ in range(80):
            t += rnd.choice([10, 60, 600, 1799, 1800, 1801, 4000]) if rnd.random() < 0.2 else 30
            jump = 0.3 if rnd.random() < 0.1 else 0.005
            lat, lon = round(lat + rnd.uniform(-jump, jump), 6), round(lon + rnd.uniform(-jump, jump), 6)
            speed = rnd.choice([None, 151.0, -1.0]) if rnd.random() < 0.05 else float(rnd.randint(0, 80))
            rows.append((f"dev{d}", t, lat, lon, speed, rnd.choice([3, 3, 2])))
    rows += [("bad", 0, 50.0, 88.3, 5.0, 3), ("bad", 10, 22.5, 120.0, 5.0, 3)]  # all out of range
    rows += [("one", 0, 22.5, 88.3, 0.0, 3)]
    rows += rows[:6]  # exact repeats
    got = {r.deviceId: tuple(r)[1:] for r in summaries.jump_filter_audit(_raw(spark, rows)).collect()}
    assert got == _brute_audit(rows)
    for pings_in, invalid, valid, after, jumps, kept, _ in got.values():
        assert pings_in == invalid + after + jumps + kept and valid == pings_in - invalid


def _state_rows():
    rnd = random.Random(9)
    rows = []
    for d in range(3):
        sec, lat, lon = 0.0, 22.5, 88.3
        for _ in range(40):
            sec += rnd.choice([0, 30, 300, 20_000])
            lat, lon = round(lat + rnd.uniform(-0.01, 0.01), 6), round(lon + rnd.uniform(-0.01, 0.01), 6)
            speed = None if rnd.random() < 0.05 else float(rnd.randint(0, 60))
            rows.append((f"dev{d}", sec, lat, lon, speed, rnd.choice(["on-the-move", "idling", "stopping"])))
    rows.append(("lone", 0.0, 22.6, 88.4, 5.0, "on-the-move"))
    return rows


def _brute_days(rows):
    key = {}
    for r in rows:
        key.setdefault((r[0], _ts(r[1]).date()), []).append(r)
    out = {}
    names = {"on-the-move": 0, "idling": 1, "stopping": 2}
    for k, day in key.items():
        day.sort(key=lambda r: (r[1], r[2], r[3], -1 if r[4] is None else r[4]))
        dist, secs = 0.0, [0.0, 0.0, 0.0]
        for a, b in zip(day, day[1:]):
            dist += geodesic_scalar(a[2], a[3], b[2], b[3])
            secs[names[a[5]]] += b[1] - a[1]
        speeds = [r[4] for r in day if r[4] is not None]
        out[k] = (len(day), round(dist, 3), *[round(s, 3) for s in secs],
                  round(sum(speeds) / len(speeds), 6) if speeds else None)
    return out


@pytest.mark.parametrize("segment_rows", [2_000_000, 4])
def test_device_day_summary_matches_a_plain_loop(spark, segment_rows):
    rows = _state_rows()
    df = spark.createDataFrame([(d, _ts(s), la, lo, sp, st) for d, s, la, lo, sp, st in rows], STATE_COLS)
    got = {
        (r.deviceId, r.date): (r.pings, round(r.distance_m, 3), round(r.moving_s, 3), round(r.idling_s, 3),
                               round(r.stopping_s, 3), None if r.mean_speed is None else round(r.mean_speed, 6))
        for r in summaries.device_day_summary(df, segment_rows=segment_rows).collect()
    }
    assert got == _brute_days(rows)


def _brute_sites(rows, sites, radius):
    by_dev = {}
    for r in rows:
        by_dev.setdefault(r[0], []).append(r)
    out = {seq: [set(), 0, 0, 0.0] for seq, *_ in sites}
    for track in by_dev.values():
        track.sort(key=lambda r: (r[1], r[2], r[3], r[4]))
        near = [{seq for seq, _, la, lo in sites if haversine_scalar(r[2], r[3], la, lo) <= radius} for r in track]
        for i, r in enumerate(track):
            for seq in near[i]:
                out[seq][0].add(r[0])
                out[seq][1] += 1
                out[seq][2] += r[5] in ("idling", "stopping")
                if i > 0 and seq in near[i - 1]:
                    out[seq][3] += r[1] - track[i - 1][1]
    return {seq: (len(v[0]), v[1], v[2], round(v[3], 3)) for seq, v in out.items()}


@pytest.mark.parametrize("segment_rows", [2_000_000, 3])
def test_target_dwell_report_matches_all_pairs(spark, segment_rows):
    sites = [(1, "North Gate", 22.50, 88.30), (2, "Yard", 22.52, 88.30), (3, "Far Depot", 25.0, 90.0)]
    rnd = random.Random(3)
    rows = []
    for d in range(4):
        sec = 0.0
        for _ in range(30):
            sec += rnd.choice([20, 60, 600])
            rows.append((f"dev{d}", sec, round(22.48 + rnd.uniform(0, 0.06), 6), round(88.28 + rnd.uniform(0, 0.04), 6),
                         float(rnd.randint(0, 40)), rnd.choice(["on-the-move", "idling", "stopping"])))
    targets = spark.createDataFrame(sites, "target_seq long, Target string, latitude double, longitude double")
    df = spark.createDataFrame([(d, _ts(s), la, lo, sp, st) for d, s, la, lo, sp, st in rows], STATE_COLS)
    radius = 1_500.0
    got = {r.target_seq: (r.devices, r.pings, r.stopped_pings, round(r.time_near_s, 3))
           for r in summaries.target_dwell_report(df, targets, radius, segment_rows=segment_rows).collect()}
    assert got == _brute_sites(rows, sites, radius)
    assert got[3] == (0, 0, 0, 0.0)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_summaries_add_up_to_the_stage_tables(spark, data_root, folder):
    tables_dir = str(data_root / folder)
    audit = fleet.jump_filter_audit(spark, tables_dir).agg(F.sum("pings_in"), F.sum("kept_class")).first()
    assert audit[0] == read_table(spark, tables_dir, "pings").count()
    assert audit[1] == fleet.clean_tracks(spark, tables_dir).count()
    states = fleet.label_states(spark, tables_dir, fresh=False)
    days = fleet.device_day_summary(spark, tables_dir).agg(F.sum("pings")).first()[0] or 0
    assert days == states.where(F.col("gpsTime").isNotNull()).count()
    sites = fleet.target_dwell_report(spark, tables_dir)
    assert sites.count() == read_table(spark, tables_dir, "targets").count()
    assert sites.where(F.col("pings") < F.col("stopped_pings")).count() == 0


@pytest.mark.parametrize("parts", [1, 3, 7])
def test_exact_quantiles_equal_spark_percentile(spark, parts):
    from fleetspark.operators.quantiles import exact_quantiles

    rnd = random.Random(parts)
    rows = [(rnd.choice(["a", "b", "c"]), rnd.choice([None, float(rnd.randint(0, 30)), rnd.uniform(-5, 5)]))
            for _ in range(400)]
    rows += [("solo", 2.5), ("pair", 1.0), ("pair", 4.0), ("nulls", None)]
    df = spark.createDataFrame(rows, "k string, x double")
    probs = {"q1": 0.25, "median": 0.5, "q3": 0.75, "top": 1.0, "bottom": 0.0}
    got = {r.k: tuple(r)[1:] for r in exact_quantiles(df, "x", probs, ["k"], num_partitions=parts).collect()}
    want = {r.k: (r.n, *r.q) for r in df.where(F.col("x").isNotNull()).groupBy("k").agg(
        F.count("x").alias("n"), F.percentile("x", list(probs.values())).alias("q")).collect()}
    assert got.keys() == want.keys()
    for k in got:
        assert got[k][0] == want[k][0]
        assert got[k][1:] == pytest.approx(want[k][1:], rel=1e-12, abs=1e-12), k
    whole = exact_quantiles(df, "x", {"median": 0.5}, num_partitions=parts).first()
    assert whole.median == pytest.approx(df.agg(F.median("x")).first()[0], rel=1e-12)
    empty = exact_quantiles(df.where(F.lit(False)), "x", {"median": 0.5}).collect()
    assert [tuple(r) for r in empty] == [(0, None)]

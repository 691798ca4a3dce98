"""Continuous tracks, trips and the live board against plain loops."""

from __future__ import annotations

import datetime
import math
import random

import pytest

from fleetspark.functions.geo import geodesic_scalar, haversine_scalar
from fleetspark.operators import clean
from fleetspark.sources.tables import read_table


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    return str(data_root / request.param)


def in_order(rows):
    return sorted(rows, key=lambda r: (r["deviceId"], r["gpsTime"], r["latitude"], r["longitude"], r["deviceSpeed"]))


def test_pieces_equal_a_plain_loop(spark):
    r = random.Random(3)
    rows = []  # made-up tracks: steps and gaps on both sides of the limits
    for device in "abc":
        t, lat = 1_700_000_000_000, 20.0
        for _ in range(300):
            t += r.choice([0, 60_000, 900_000, 1_000_000, 1_800_000, 1_800_001, 4_000_000])
            lat = round(20.0 + r.choice([0, 0.01, 0.05, 0.089, 0.2]), 6)
            rows.append((device, t, lat, 80.0, 30.0))
    df = spark.createDataFrame(rows, "deviceId string, gpsTime long, latitude double, longitude double, deviceSpeed double")
    expected, last = [], {}
    for device, t, lat, lon, _ in sorted(rows):
        before = last.get(device)
        gap = before is not None and t - before[0] > 1_800_000
        if before is None or gap or geodesic_scalar(before[1], 80.0, lat, lon) <= 10_000:
            piece = before[2] + gap if before else 1
            last[device] = (t, lat, piece)
            expected.append((device, piece, t, lat))
    kept = clean.remove_jumps_by_piece(df.repartition(7))
    found = clean.number_pieces(kept).select("deviceId", "piece_no", "gpsTime", "latitude")
    assert sorted(map(tuple, found.collect())) == sorted(expected)


@pytest.mark.parametrize("segment_rows", [2_000_000, 500])
def test_interleaved_tracks_equal_a_plain_loop(spark, segment_rows):
    r = random.Random(7)
    rows, t = [], 1_700_000_000_000
    for _ in range(6_000):  # made-up units in several places that send under one id without a long gap
        t += r.choice([0, 10_000, 60_000, 600_000, 1_799_000])
        rows.append(("shared", t, round(20.0 + r.choice([0, 0, 0.3, 0.6, 0.9]) + r.random() / 50, 6), 80.0, 30.0))
    df = spark.createDataFrame(rows, "deviceId string, gpsTime long, latitude double, longitude double, deviceSpeed double")
    expected, last, piece = [], None, 0
    for _, t, lat, lon, _ in sorted(rows):
        gap = last is None or t - last[0] > 1_800_000
        if gap or geodesic_scalar(last[1], 80.0, lat, lon) <= 10_000:
            piece += gap
            last = (t, lat)
            expected.append((piece, t, lat))
    kept = clean.remove_jumps_by_piece(df.repartition(5), segment_rows=segment_rows)
    found = clean.number_pieces(kept).select("piece_no", "gpsTime", "latitude")
    assert piece > 100 and sorted(map(tuple, found.collect())) == sorted(expected)


def test_short_tracks_are_the_same_beside_a_long_one(spark):
    r = random.Random(5)
    rows = []  # made-up trucks, one of which sends most pings
    for device, n in [("busy", 3_000), *((f"truck {i}", 100) for i in range(10))]:
        t = 1_700_000_000_000
        for _ in range(n):
            t += r.choice([10_000, 60_000, 600_000, 1_900_000])
            rows.append((device, t, round(20.0 + r.choice([0, 0.05, 0.3]), 6), 80.0, 30.0))
    df = spark.createDataFrame(rows, "deviceId string, gpsTime long, latitude double, longitude double, deviceSpeed double")
    whole, cut = (
        sorted(map(tuple, clean.number_pieces(clean.remove_jumps_by_piece(df.repartition(6), segment_rows=n)).collect()))
        for n in (2_000_000, 1_000))
    assert whole == cut


def nearest_target(targets, lat, lon):
    near = [(haversine_scalar(lat, lon, t["latitude"], t["longitude"]), t["target_seq"], t["Target"]) for t in targets
            if t["latitude"] is not None and t["longitude"] is not None]
    best = min(near, default=(math.inf, 0, None))
    return best[2] if best[0] <= 5_000 else None

"""Stop sites against a plain search over all pairs of stops."""

from __future__ import annotations

import math
import random
import statistics

from pyspark.sql import functions as F

from fleetspark.operators import stop_sites


def plain_sites(stops, eps=0.0003, least=5):
    def near(a):
        return [b for b in range(len(stops)) if math.hypot(stops[a][1] - stops[b][1], stops[a][2] - stops[b][2]) <= eps]

    dense = {i: n for i in range(len(stops)) if len(n := near(i)) >= least}
    groups, seen = [], set()
    for start in dense:
        waiting, group = [start], []
        while waiting:
            i = waiting.pop()
            if i in dense and i not in seen:
                seen.add(i)
                group.append(stops[i])
                waiting += dense[i]
        if group:
            groups.append(group)
    return sorted((-len(g), round(statistics.mean(s[1] for s in g), 8), round(statistics.mean(s[2] for s in g), 8),
                   len({s[0] for s in g}), round(statistics.median(s[4] for s in g), 8), sum(s[3] == "N/A" for s in g))
                  for g in groups)


def rounded(sites):
    return [(-s.stops, round(s.latitude, 8), round(s.longitude, 8), s.devices, round(s.median_minutes, 8), s.unlisted_stops)
            for s in sorted(sites)]


def test_sites_across_tiles_equal_a_plain_search(spark, monkeypatch):
    """Made-up stops: lines of stops that cross several tiles, crowds on one spot, and single stops."""
    r = random.Random(5)
    spots = [(20.0 + 0.00021 * i, 80.0 + 0.00013 * i) for i in range(60)] * 3
    spots += [(20.02 - 0.00005, 80.05)] * 4 + [(20.02 + 0.0001, 80.05)] * 3 + [(20.03, 80.03)] * 4
    spots += [(20.0 + r.random() / 300, 80.06 + r.random() / 300) for _ in range(250)]
    tracks = []
    for n, (lat, lon) in enumerate(spots):  # each stop is a piece of its own: drive, stand, drive
        length = r.randint(1, 50)
        for minute, state in ((0, "on-the-move"), (1, "idling"), (1 + length, "stopping"), (60, "on-the-move")):
            tracks.append((f"d{n % 7}", n, minute * 60, round(lat, 6), round(lon, 6), 0.0, state, r.choice(["N/A", "Port"])))
    df = spark.createDataFrame(tracks, "deviceId string, piece_no long, seconds long, latitude double, longitude double, "
                                       "deviceSpeed double, state string, poi_type string") \
        .withColumn("gpsTime", F.timestamp_seconds("seconds")).drop("seconds")
    stops = [tuple(s) for s in stop_sites.find_stops(df).collect()]
    assert len(stops) == len(spots)
    monkeypatch.setattr(stop_sites, "TILE_DEG", 0.002)
    found = stop_sites.stop_sites(df).collect()
    assert rounded(found) == plain_sites(stops)
    assert [s.site for s in sorted(found)] == list(range(1, len(found) + 1))

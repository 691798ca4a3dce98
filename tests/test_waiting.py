"""Queues, subtotals, unusual stops, restated days, unit tracks and the substate log against plain loops."""

from __future__ import annotations

import datetime
import random
import statistics

import numpy as np
import pytest
from pyspark.sql import functions as F
from fleetspark.operators import changes, queues, stop_sites
from fleetspark.sources.tables import read_table
from fleetspark.streaming import substate_log


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    return str(data_root / request.param)


@pytest.mark.parametrize("segment_rows", [2_000_000, 40])
def test_queues_equal_comparing_all_pairs(spark, segment_rows):
    r = random.Random(1)
    start, rows = datetime.datetime(2025, 3, 3), []
    for target in (1, 2):
        for device in "abcdefgh":  # made-up stays that touch, meet for a moment and return within another's stay
            minute = r.randrange(30)
            for _ in range(12):
                leave = minute + r.choice([0, 5, 10, 90, 200])
                rows.append((target, f"T{target}", device, start + datetime.timedelta(minutes=minute),
                             start + datetime.timedelta(minutes=leave), float(leave - minute)))
                minute = leave + r.choice([0, 5, 10, 60])
    waits = spark.createDataFrame(rows, "target_seq long, Target string, deviceId string, arrive timestamp, leave timestamp, minutes double")
    expected = []
    for target, name, device, arrive, leave, minutes in rows:
        others = [x for x in rows if x[0] == target and x[2] != device]
        expected.append((target, name, device, arrive, leave, minutes, len({x[2] for x in others if x[3] < arrive <= x[4]}),
                         len({x[2] for x in others if x[3] <= leave and x[4] >= arrive})))
    assert sorted(map(tuple, queues.target_queues(waits, segment_rows).collect())) == sorted(expected)


def test_unusual_idling_by_site(spark):
    start = datetime.datetime(2025, 3, 3)
    rows = []  # made-up stops: one site with one very long stay, one where all stay alike
    for site, minutes in ((20.0, [10, 11, 12, 13, 14, 90]), (21.0, [30] * 6)):
        for n, m in enumerate(minutes):
            for t in range(0, m + 1):
                rows.append((f"d{site}{n}", 1, start + datetime.timedelta(minutes=t), site, 80.0, 0.0, "idling", "N/A"))
    tracks = spark.createDataFrame(rows, "deviceId string, piece_no long, gpsTime timestamp, latitude double, longitude double, "
                                         "deviceSpeed double, state string, poi_type string")
    (found,) = stop_sites.unusual_idling(tracks).collect()
    q1, median, q3 = np.percentile([10, 11, 12, 13, 14, 90], [25, 50, 75])
    assert tuple(found) == (1, "d20.05", start, 90.0, median, q3 + 1.5 * (q3 - q1))
    assert stop_sites.unusual_idling(tracks.withColumn("state", F.lit("stopping"))).count() == 0


def test_changes_count_repeats_and_nulls(spark):
    schema = "day int, value string"
    before = spark.createDataFrame([(1, "a"), (1, "a"), (1, "a"), (1, None), (2, "b")], schema)
    after = spark.createDataFrame([(1, "a"), (1, "a"), (1, None), (1, "c"), (3, "b")], schema)
    found = changes.count_changes(before, after, {"day": F.col("day")}).collect()
    assert sorted(map(tuple, found)) == [(1, 3, 1, 1), (2, 0, 1, 0), (3, 0, 0, 1)]


def test_substate_log_labels_each_batch_once(spark, tmp_path):
    seen = spark.sparkContext.accumulator(0)

    def label(pings):
        def count(batches):
            for batch in batches:
                seen.add(batch.num_rows)
                yield batch

        tracks = pings.select("deviceId", F.lit(1).alias("piece_no"), F.timestamp_millis("gpsTime").alias("gpsTime"), "latitude",
                              "longitude", "deviceSpeed", F.lit("resting").alias("substate"))
        return tracks.mapInArrow(count, tracks.schema)

    pings = spark.range(20).select(F.lit("a").alias("deviceId"), (F.col("id") * 1000).alias("gpsTime"),
                                   *[F.lit(1.0).alias(c) for c in ("latitude", "longitude", "deviceSpeed")])
    pings.write.parquet(f"{tmp_path}/arriving")
    substate_log.follow(spark.readStream.schema(pings.schema).parquet(f"{tmp_path}/arriving"), label, f"{tmp_path}/log")
    (row,) = substate_log.current_log(spark, f"{tmp_path}/log").collect()
    assert (row["episode_no"], row["pings"], seen.value) == (1, 20, 20)

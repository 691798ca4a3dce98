"""CSV scans and sinks, daily file selection and the declared-schema table scan.

All files, pings and device ids below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from fleetspark import schema as S
from fleetspark.operators import clean
from fleetspark.sources import tables

HEADER = ["deviceId", "gpsTime", "latitude", "longitude", "deviceSpeed", "ignition", "orientation",
          "vehicleClass", "makerDescription", "modelDescription"]


def _write(path, header, rows):
    lines = [",".join(header)] + [",".join("" if v is None else str(v) for v in r) for r in rows]
    path.write_text("\n".join(lines) + "\n")


def _day_files(folder):
    folder.mkdir()
    base = 1_741_132_800_000  # 2025-03-05 00:00 UTC in epoch ms
    row = lambda dev, k: [dev, base + k * 60_000, 22.5 + k * 1e-4, 88.3, 12.5, "true", 90.0, 3, "N/A", None]
    _write(folder / "gps_20250305.csv", HEADER, [row("dev1", k) for k in range(3)])
    # Same columns in another order: they must bind by name.
    order = list(reversed(HEADER))
    _write(folder / "gps_20250306.csv", order, [list(reversed(row("dev2", k))) for k in range(2)])
    _write(folder / "gps_20250309.csv", HEADER, [row("dev3", 0)])
    _write(folder / "notes_20250305.csv", HEADER, [row("stray", 0)])
    return folder


def test_daily_files_bind_by_name_and_select_days(spark, tmp_path):
    folder = _day_files(tmp_path / "daily")
    got = tables.read_daily_csv_dir(spark, str(folder), "2025-03-05", "2025-03-06")
    rows = sorted((r.deviceId, r.data_source, r.latitude, r.vehicleClass, r.makerDescription) for r in got.collect())
    assert [r[0] for r in rows] == ["dev1"] * 3 + ["dev2"] * 2
    assert {r[1] for r in rows} == {"gps_20250305.csv", "gps_20250306.csv"}
    assert all(r[3] == 3 for r in rows) and rows[0][4] == "N/A"
    everything = tables.read_daily_csv_dir(spark, str(folder))
    assert everything.count() == 6
    assert tables.day_range_of_names([f.name for f in folder.iterdir()]) == (
        dt.date(2025, 3, 5), dt.date(2025, 3, 9))


def test_csv_sink_round_trip_feeds_cleaning(spark, tmp_path):
    folder = _day_files(tmp_path / "daily")
    merged = tables.read_daily_csv_dir(spark, str(folder))
    out = str(tmp_path / "merged_csv")
    tables.write_csv(merged, out)
    back = tables.read_pings_csv(spark, out)
    key = ["deviceId", "gpsTime", "latitude", "longitude", "deviceSpeed", "data_source"]
    assert sorted(back.select(*key).collect()) == sorted(merged.select(*key).collect())
    cleaned = clean.clean_tracks(back)
    assert cleaned.count() == 6
    assert dict(cleaned.dtypes)["gpsTime"] == "timestamp"


def test_select_days_prunes_by_file_name(spark, small_dir):
    pings = tables.read_table(spark, small_dir, "pings")
    names = [r.data_source for r in pings.select("data_source").distinct().collect()]
    span = tables.day_range_of_names(names)
    assert span is not None
    first, last = span
    one = tables.select_days(pings, first, first)
    assert one.count() == pings.where(F.col("data_source") == tables.daily_file_name(first)).count()
    assert tables.select_days(pings).count() == pings.where(
        F.col("data_source").rlike(tables.DAILY_FILE_PATTERN)).count()
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "data_source" in plan


def test_declared_schema_scan(spark, small_dir):
    assert tables.read_table(spark, small_dir, "pings").schema == S.PINGS


def test_extra_columns_are_dropped_and_python_booleans_parse(spark, tmp_path):
    path = tmp_path / "processed.csv"
    header = ["deviceId", "gpsTime", "latitude", "longitude", "deviceSpeed", "ignition", "orientation",
              "vehicleClass", "is_cleaned", "data_source"]
    _write(path, header, [["made-up-1", 1_000_000_000_000, 10.25, 20.5, 61.5, "True", 12.0, 7, "False", "one.csv"],
                          ["made-up-2", 1_000_000_090_000, 11.75, 21.0, 17.0, "False", 99.0, 2, "False", "one.csv"]])
    df = tables.read_pings_csv(spark, str(path))
    assert df.schema == S.PINGS
    rows = sorted(df.collect())
    assert [r.ignition for r in rows] == [True, False]
    assert {r.data_source for r in rows} == {"one.csv"} and rows[0].makerDescription is None

"""Physical-plan checks and invariance properties of the per-ping jobs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fleetspark.operators import clean, places, runs, states, substates
from fleetspark.plans import fleet
from fleetspark.sources.tables import load_places, read_table

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas")


def _executed_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def _python_nodes(plan: str) -> set[str]:
    return {n for n in PYTHON_NODES if n in plan}


def test_labelling_runs_in_the_jvm_with_one_device_exchange(spark, small_dir):
    pre = fleet.preprocess_fleet(spark, small_dir, fresh=False)
    pois, _ = load_places(spark, small_dir)
    st_plan = _executed_plan(states.label_states(pre))
    assert _python_nodes(st_plan) == set()
    assert "SinglePartition" not in st_plan
    assert st_plan.count("Exchange hashpartitioning") == 1
    sub_plan = _executed_plan(substates.label_substates(fleet.label_states(spark, small_dir, fresh=False), pois))
    assert _python_nodes(sub_plan) == set()
    assert "SinglePartition" not in sub_plan


def test_cutting_long_tracks_reads_all_pings_once(spark, small_dir):
    pings = clean.validate_pings(read_table(spark, small_dir, "pings"), convert_time=False)
    plan = _executed_plan(clean.remove_jumps_by_piece(pings, segment_rows=300))
    assert "_stretch" in plan and plan.count("Scan parquet") == 1


def test_naming_units_drops_devices_without_receipts_first(spark):
    pings = spark.createDataFrame([("a", 1, 22.5, 88.3), ("b", 1, 22.5, 88.3), (None, 1, 22.5, 88.3)],
                                  "deviceId string, gpsTime long, latitude double, longitude double")
    receipts = spark.createDataFrame([("a", 7, 1, 22.5, 88.3), ("b", None, 1, 22.5, 88.3)],
                                     "deviceId string, unit_no long, gpsTime long, latitude double, longitude double")
    named = clean.name_units(pings, receipts)
    assert [tuple(r) for r in named.collect()] == [("a", 1, 22.5, 88.3, 7)]
    assert "BroadcastHashJoin [deviceId" in _executed_plan(named) and "LeftSemi" in _executed_plan(named)


def test_matching_targets_shuffles_no_pings(spark, small_dir):
    _, targets = load_places(spark, small_dir)
    plan = _executed_plan(places.match_targets(read_table(spark, small_dir, "pings"), targets))
    assert "BroadcastHashJoin [deviceId" in plan and "SortMergeJoin" not in plan


def test_python_only_in_the_jump_filter(spark, small_dir):
    plan = _executed_plan(clean.clean_tracks(read_table(spark, small_dir, "pings")))
    assert _python_nodes(plan) == {"MapInArrow"}


def test_target_join_reads_three_columns_and_broadcasts_the_cells(spark, small_dir):
    _, targets = load_places(spark, small_dir)
    plan = _executed_plan(places.device_targets(read_table(spark, small_dir, "pings"), targets))
    assert "ReadSchema: struct<deviceId:string,latitude:double,longitude:double>" in plan
    assert "BroadcastHashJoin" in plan


def _multiset(df):
    def key(row):
        return tuple((v is None, 0 if v is None else v) for v in row)
    return sorted((tuple(r) for r in df.collect()), key=key)


def test_labels_ignore_input_order_and_partitioning(spark, small_dir):
    pre = fleet.preprocess_fleet(spark, small_dir, fresh=False)
    shuffled = pre.repartition(7, F.rand(3)).sortWithinPartitions(F.rand(5))
    cols = ["deviceId", "gpsTime", "latitude", "longitude", "deviceSpeed", "state", "duration_secs"]
    base = states.label_states(pre).select(*cols)
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = states.label_states(shuffled).select(*cols)
        assert _multiset(again) == _multiset(base)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert base.count() == pre.count()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_jump_filter_is_idempotent(spark, data_root, folder):
    raw = read_table(spark, str(data_root / folder), "pings")
    once = clean.remove_jumps(clean.validate_pings(raw, convert_time=False))
    twice = clean.remove_jumps(once)
    assert _multiset(twice) == _multiset(once)


def _numbered(pings):
    return runs.long_tracks_apart(pings, lambda tracks, _: tracks.withColumn("no", F.row_number().over(runs.track_window())))


@pytest.mark.parametrize("step", [_numbered, clean.remove_jumps_by_piece])
def test_a_task_sorts_few_pings_however_well_they_compress(spark, monkeypatch, step):
    monkeypatch.setattr(runs, "TASK_ROWS", 250, raising=False)
    pings = spark.range(4_000).select(
        (F.col("id") % 200).cast("string").alias("deviceId"), (F.col("id") * 1_000).alias("gpsTime"),
        F.lit(22.5).alias("latitude"), F.lit(88.3).alias("longitude"), F.lit(30.0).alias("deviceSpeed"))
    done = step(pings)
    assert done.count() == 4_000
    assert done.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0] < 800

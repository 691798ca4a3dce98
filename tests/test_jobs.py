"""End-to-end jobs: each written output has the rows of the query it stands for."""

from __future__ import annotations

from fleetspark.plans import fleet, jobs, site


def _manifest(df):
    return {r["output"]: (r["report_group"], r["rows"]) for r in df.collect()}


def test_fleet_pipeline_matches_standalone_reports(spark, small_dir):
    got = _manifest(jobs.fleet_pipeline(spark, small_dir, train_model=False))
    assert [k for k in ("preprocessed", "states", "substates") if k not in got] == []
    ready = fleet.analysis_readiness(spark, small_dir).first()
    for name, fn in jobs._ALWAYS:
        assert got[name] == ("fleet", fn(spark, small_dir).count()), name
    for group, reports in jobs._BY_GROUP.items():
        for name, fn in reports:
            if ready[group]:
                assert got[name] == (group, fn(spark, small_dir).count()), name
            else:
                assert name not in got
    assert got["substates"][1] == got["states"][1] == got["preprocessed"][1]


def test_site_activity_matches_dashboard_queries(spark, small_dir):
    got = _manifest(jobs.site_activity(spark, small_dir))
    assert got["chosen_pings"][1] == site.device_hour_filter(spark, small_dir).count()
    assert got["stay_points"][1] == site.stay_points(spark, small_dir).count()
    assert got["track_segments"][1] == site.track_segments(spark, small_dir).count()
    assert got["endpoint_flags"][1] == site.endpoint_flags(spark, small_dir).count()
    assert got["filter_domains"][1] == site.filter_domains(spark, small_dir).count()
    assert got["fleet_kpis"][1] == 1 and got["spatial_centre"][1] == 1


def test_site_activity_device_and_hour_choice(spark, small_dir):
    area = site.site_area_scan(spark, small_dir)
    first = area.select("deviceId", "hour").orderBy("deviceId", "hour").first()
    got = _manifest(jobs.site_activity(spark, small_dir, devices=[first["deviceId"]], hours=[first["hour"]]))
    expected = area.where((area.deviceId == first["deviceId"]) & (area.hour == first["hour"])).count()
    assert got["chosen_pings"][1] == expected
    assert got["filter_domains"][1] == site.filter_domains(spark, small_dir).count()

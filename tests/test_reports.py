"""Fleet reports recomputed in pandas from the labelled stage tables.

The Spark reports and these plain pandas versions share only the input
table, so a difference points at the report logic.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from fleetspark.plans import fleet

@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, spark, data_root):
    tables_dir = str(data_root / request.param)
    subs = fleet.label_substates(spark, tables_dir, fresh=False).toPandas()
    return tables_dir, subs


def _track_sorted(pdf):
    # Spark sorts nulls first in ascending order.
    key = pdf.assign(_null_speed=~pdf["deviceSpeed"].isna())
    return key.sort_values(["deviceId", "gpsTime", "latitude", "longitude", "_null_speed", "deviceSpeed"],
                           kind="mergesort").drop(columns="_null_speed")


def _rows(df, key):
    return {tuple(r[k] for k in key): r for r in (x.asDict() for x in df.collect())}


def _top(subs, n):
    counts = subs.groupby("substate").size().reset_index(name="c")
    counts = counts.sort_values(["c", "substate"], ascending=[False, True], kind="mergesort")
    return list(counts["substate"][:n])


def test_state_speed_stats(spark, tables):
    tables_dir, subs = tables
    got = _rows(fleet.state_speed_stats(spark, tables_dir), ["state"])
    for state, g in subs.groupby("state"):
        r = got[(state,)]
        s = g["deviceSpeed"].dropna()
        assert r["record_count"] == len(g)
        assert r["speed_mean"] == pytest.approx(np.rint(s.mean() * 100) / 100)
        if len(s) > 1:
            assert r["speed_variance"] == pytest.approx(np.rint(s.var(ddof=1) * 100) / 100)
            assert r["speed_std"] == pytest.approx(np.rint(s.std(ddof=1) * 100) / 100)
        else:
            assert r["speed_variance"] is None and r["speed_std"] is None
    assert len(got) == subs["state"].nunique()


def test_substate_distribution(spark, tables):
    tables_dir, subs = tables
    got = _rows(fleet.substate_distribution(spark, tables_dir), ["substate"])
    want = subs.groupby("substate").size()
    assert {k[0]: r["count"] for k, r in got.items()} == want.to_dict()
    for k, r in got.items():
        assert r["percentage"] == pytest.approx(100.0 * want[k[0]] / len(subs))


def test_transition_matrix(spark, tables):
    tables_dir, subs = tables
    s = _track_sorted(subs)
    nxt = s.groupby("deviceId")["substate"].shift(-1)
    not_last = s.duplicated("deviceId", keep="last")
    pairs = pd.DataFrame({"f": s["substate"], "t": nxt})[not_last]
    counts = pairs.groupby(["f", "t"], dropna=False).size().to_dict()
    labels = sorted(subs["substate"].dropna().unique())
    got = {(r["from_substate"], r["to_substate"]): r["count"] for r in
           (x.asDict() for x in fleet.transition_matrix(spark, tables_dir).collect())}
    assert set(got) == {(a, b) for a in labels for b in labels}
    for key, c in got.items():
        assert c == counts.get(key, 0), key
    assert sum(got.values()) == len(subs) - subs["deviceId"].nunique()


def _day_types(subs):
    dow = pd.to_datetime(subs["gpsTime"]).dt.dayofweek
    return np.where(dow >= 5, "Weekend", "Weekday")


def test_weekday_weekend_counts_and_shares(spark, tables):
    tables_dir, subs = tables
    top = _top(subs, 4)
    kept = subs[subs["substate"].isin(top)].assign(day_type=_day_types(subs[subs["substate"].isin(top)]))
    want = kept.groupby(["substate", "day_type"]).size()
    got = _rows(fleet.weekday_weekend_counts(spark, tables_dir), ["substate"])
    assert sorted(k[0] for k in got) == sorted(top)
    for (sub,), r in got.items():
        assert r["weekday_count"] == want.get((sub, "Weekday"))
        assert r["weekend_count"] == want.get((sub, "Weekend"))
    shares = _rows(fleet.weekday_weekend_shares(spark, tables_dir), ["substate"])
    for col, day in (("weekday_share", "Weekday"), ("weekend_share", "Weekend")):
        total = sum(want.get((sub, day), 0) for sub in top)
        for (sub,), r in shares.items():
            c = want.get((sub, day))
            assert (r[col] is None) if c is None else r[col] == pytest.approx(c / total)


def test_hourly_substates(spark, tables):
    tables_dir, subs = tables
    kept = subs[subs["substate"].isin(_top(subs, 5))]
    want = kept.groupby([pd.to_datetime(kept["gpsTime"]).dt.hour, "substate"]).size().to_dict()
    got = {(r["hour"], r["substate"]): r["count"] for r in
           (x.asDict() for x in fleet.hourly_substates(spark, tables_dir).collect())}
    assert got == want


def test_curfew_violations(spark, tables):
    tables_dir, subs = tables
    nd = subs[subs["substate"] == "normal_driving"]
    t = pd.to_datetime(nd["gpsTime"])
    sec = t.dt.hour * 3600 + t.dt.minute * 60 + t.dt.second + t.dt.microsecond / 1e6
    banned = (sec >= 6 * 3600) & (sec <= 22 * 3600)
    per = pd.DataFrame({"d": nd["deviceId"], "b": banned}).groupby("d")["b"].agg(["size", "sum"])
    per = per[per["size"] >= 2]
    violators = int((per["sum"] / per["size"] > 0.5).sum())
    r = fleet.curfew_violations(spark, tables_dir).first()
    assert (r["total_vehicles"], r["violators"]) == (len(per), violators)
    assert r["violation_ratio"] == pytest.approx(violators / len(per) if len(per) else 0.0)


def test_episode_filter_audit(spark, tables):
    tables_dir, subs = tables
    s = _track_sorted(subs)
    prev = s.groupby("deviceId")["substate"].shift(1)
    first = s["deviceId"].ne(s["deviceId"].shift(1))
    starts = s[first | (s["substate"].fillna("\0") != prev.fillna("\0"))]
    d = starts["duration_secs"]
    kept = d[d >= 5]
    r = fleet.episode_filter_audit(spark, tables_dir).first().asDict()
    assert (r["rows"], r["episodes"], r["kept"], r["removed"]) == (
        len(subs), len(starts), len(kept), len(starts) - len(kept))
    assert r["removed_pct"] == pytest.approx(100.0 * (len(starts) - len(kept)) / len(starts) if len(starts) else 0.0)
    assert r["min_before"] == pytest.approx(d.min()) and r["max_before"] == pytest.approx(d.max())
    assert r["min_after"] == pytest.approx(kept.min()) and r["max_after"] == pytest.approx(kept.max())


def _half_even(x):
    return np.rint(x * 100) / 100


def test_state_duration_stats(spark, tables):
    tables_dir, subs = tables
    got = _rows(fleet.state_duration_stats(spark, tables_dir), ["state"])
    timed = subs[subs["duration_secs"].notna()]
    assert len(got) == timed["state"].nunique()
    for state, g in timed.groupby("state"):
        r, d = got[(state,)], g["duration_secs"]
        assert r["segment_count"] == len(g)
        assert r["avg_duration_sec"] == pytest.approx(_half_even(d.mean()))
        assert r["median_duration_sec"] == pytest.approx(_half_even(d.median()))
        assert r["avg_duration_hours"] == pytest.approx(_half_even(_half_even(d.mean()) / 3600))
        if len(d) > 1:
            assert r["std_duration_sec"] == pytest.approx(_half_even(d.std(ddof=1)))


def test_episode_duration_stats_and_top_substates(spark, tables):
    tables_dir, subs = tables
    s = _track_sorted(subs)
    prev = s.groupby("deviceId")["substate"].shift(1)
    first = s["deviceId"].ne(s["deviceId"].shift(1))
    starts = s[first | (s["substate"].fillna("\0") != prev.fillna("\0"))]
    kept = starts[starts["duration_secs"] >= 5]
    got = [r.asDict() for r in fleet.episode_duration_stats(spark, tables_dir).collect()]
    want = kept.groupby("substate")["duration_secs"].agg(["mean", "median", "count", "sum"])
    want = want.reset_index().sort_values(["count", "substate"], ascending=[False, True], kind="mergesort")
    assert [(r["substate"], r["count"]) for r in got] == list(zip(want["substate"], want["count"]))
    for r, (_, w) in zip(got, want.iterrows()):
        assert (r["mean"], r["median"], r["total"]) == pytest.approx((w["mean"], w["median"], w["sum"]))
    top = [(r["rank"], r["substate"], r["count"]) for r in fleet.top_substates(spark, tables_dir).orderBy("rank").collect()]
    names = _top(subs, 5)
    assert top == [(i + 1, n, int((subs["substate"] == n).sum())) for i, n in enumerate(names)]


def test_track_polylines(spark, tables):
    tables_dir, _ = tables
    pre = fleet.preprocess_fleet(spark, tables_dir, fresh=False).toPandas()
    ids = sorted(pre["deviceId"].unique(), key=lambda v: v.encode())[:300]
    got = {r["deviceId"]: r for r in (x.asDict(recursive=True) for x in fleet.track_polylines(spark, tables_dir).collect())}
    want = {}
    for dev in ids:
        g = _track_sorted(pre[pre["deviceId"] == dev])
        if len(g) > 1:
            want[dev] = [{"latitude": a, "longitude": b} for a, b in zip(g["latitude"], g["longitude"])]
    assert set(got) == set(want)
    for dev, r in got.items():
        assert r["label"] == dev[:8] and r["points"] == want[dev]


def test_direction_by_hour_and_peak_hours(spark, tables):
    tables_dir, _ = tables
    dirs = fleet.attach_direction(spark, tables_dir, fresh=False).toPandas()
    dirs = dirs[dirs["Direction"].notna()]
    hours = pd.to_datetime(dirs["gpsTime"]).dt.hour
    counts = dirs.groupby([hours, dirs["Direction"]]).size().to_dict()
    grid = {(h, d): counts.get((h, d), 0) for h in hours.unique() for d in dirs["Direction"].unique()}
    got = {(r["hour"], r["Direction"]): r["ping_count"] for r in
           (x.asDict() for x in fleet.direction_by_hour(spark, tables_dir).collect())}
    assert got == grid
    peaks = {r["Direction"]: (r["hour"], r["ping_count"]) for r in fleet.peak_hours(spark, tables_dir).collect()}
    for d in dirs["Direction"].unique():
        best = max(grid[(h, d)] for h in hours.unique())
        assert peaks[d] == (min(h for h in hours.unique() if grid[(h, d)] == best), best)

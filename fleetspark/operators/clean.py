"""Cleaning of raw fleet pings: field checks, jump removal, vehicle class.

``clean_tracks`` = ``validate_pings`` -> ``remove_jumps`` -> ``keep_vehicle_class``.

The jump filter is sequential within a device: each ping is judged against
the last ping that was *kept*.  It runs on executors over partitions that are
hash-partitioned by device and sorted by time, streaming Arrow batches and
carrying the last kept ping from one batch to the next, so a device with a
very long track is processed in bounded memory.  Once a ping is more than the
allowed gap after the last kept one, no later ping of that device can be kept,
and the rest of the track is skipped without looking at it row by row.

One device is one task, so a device holding a large share of all pings would
be shuffled and sorted by a single task.  Before the shuffle each track is
therefore cut at its first gap between consecutive pings that is longer than
the allowed gap: the filter provably stops there.  The cut points come from
per-device, per-gap-length time buckets (a partial aggregation that splits
any device across tasks) and a window over the buckets of each device, whose
size is bounded by the time span, not by the number of pings.

A device that still has very many pings is cut into time segments that are
filtered in parallel.  Which ping is kept next depends on the last kept one
only, so each segment can tell in advance, for every ping by which the kept
track might enter it, by which ping it enters the next segment.  Following
these steps from the first ping gives each segment's true entry.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pyspark.sql import Window

from fleetspark.functions.bands import round_half_even
from fleetspark.functions.geo import geodesic_scalar
from fleetspark.functions.temporal import MAX_EPOCH_MS, MIN_EPOCH_MS, epoch_ms_to_timestamp
from fleetspark.operators.runs import SEGMENT_ROWS, deal_out
from fleetspark.operators.util import broadcast_if_small, fits_broadcast, is_empty
from fleetspark.schema import TRACK_ORDER, require_columns
from fleetspark.sources.workspace import shared_root

# Inclusive bounds of a plausible fix in the fleet's service area.
LAT_RANGE = (6.0, 37.5)
LON_RANGE = (68.0, 97.5)
SPEED_RANGE = (0.0, 150.0)

HEAVY_TRUCK_CLASS = 3

# The spherical distance is within 0.6% of the ellipsoidal one, so pairs
# clearly inside or outside the limit are decided without the full geodesic.
_SPHERE_R = 6_371_008.8
_SPHERE_MARGIN = 0.01
# A degree of latitude is nowhere shorter.
_LATITUDE_DEGREE_M = 110_000.0

# Stretches are dealt out by these, in another order than the keys of the join before.  For equal keys Spark
# would keep that join's partitions, which it can split, and a stretch would be filtered in parts.
STRETCH_KEYS = ["_stretch", "deviceId"]

# Segments of a long track span this many times the allowed gap.
SEGMENT_GAPS = 8


def drop_incomplete(df: DataFrame, subset=None) -> DataFrame:
    """Drop rows with a null (or NaN) in the given columns, or in any column."""
    return df.na.drop(how="any", subset=subset)


def valid_ping(lat_range=LAT_RANGE, lon_range=LON_RANGE, speed_range=SPEED_RANGE) -> F.Column:
    """True for a raw ping (epoch-millisecond ``gpsTime``) that passes the
    field and range checks of ``validate_pings``; false, never null, otherwise."""
    return F.coalesce(
        F.col("deviceId").isNotNull()
        & F.col("gpsTime").between(MIN_EPOCH_MS, MAX_EPOCH_MS)
        & F.col("latitude").between(*lat_range)
        & F.col("longitude").between(*lon_range)
        & F.col("deviceSpeed").between(*speed_range),
        F.lit(False),
    )


def validate_pings(df: DataFrame, lat_range=LAT_RANGE, lon_range=LON_RANGE,
                   speed_range=SPEED_RANGE, convert_time: bool = True) -> DataFrame:
    """Keep well-formed pings and normalise them.

    Needs non-null id, time, position and speed; latitude, longitude and speed
    within inclusive ranges; a time inside the timestamp range.  Positions are
    rounded half to even to 6 decimals.  With ``convert_time`` the epoch
    milliseconds become a ``TIMESTAMP``.
    """
    require_columns(df, ["deviceId", "gpsTime", "latitude", "longitude", "deviceSpeed"], "pings")
    out = (
        df.where(valid_ping(lat_range, lon_range, speed_range))
        .withColumn("latitude", round_half_even("latitude", 6))
        .withColumn("longitude", round_half_even("longitude", 6))
    )
    if convert_time:
        out = out.withColumn("gpsTime", epoch_ms_to_timestamp("gpsTime"))
    return out


def _within(max_distance_m: float):
    """Test whether two positions are at most ``max_distance_m`` apart (WGS-84)."""
    lo_cut = max_distance_m * (1 - _SPHERE_MARGIN)
    hi_cut = max_distance_m * (1 + _SPHERE_MARGIN)
    reach = max_distance_m / _LATITUDE_DEGREE_M

    def within(lat1, lon1, lat2, lon2):
        if abs(lat1 - lat2) > reach:
            return False
        p1, p2 = math.radians(lat1), math.radians(lat2)
        a = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2
        d = 2 * _SPHERE_R * math.asin(math.sqrt(min(a, 1.0)))
        if d <= lo_cut:
            return True
        if d > hi_cut:
            return False
        return geodesic_scalar(lat1, lon1, lat2, lon2) <= max_distance_m

    return within


def _jump_filter_batches(max_distance_m: float, max_gap_ms: int, restart: bool = False):
    """Filter of sorted Arrow batches, for each device or, if there is a column
    ``_stretch``, for each stretch of a device.  A long gap ends the track, or with
    ``restart`` starts its next piece and ``_piece`` is added: from 1 per stretch, or
    from 0 where ``_opens`` is false and the stretch goes on with the piece before."""
    within = _within(max_distance_m)

    def run(batches):
        cur = None          # device, and stretch if any, of the carried state
        anchor = None       # (time, lat, lon) of the last kept ping
        stopped = False     # a gap ended this device's track
        piece = 1
        for batch in batches:
            n = batch.num_rows
            if n == 0:
                continue
            dev = batch.column("deviceId").to_numpy(zero_copy_only=False)
            t = batch.column("gpsTime").to_numpy(zero_copy_only=False).astype(np.int64).tolist()
            lat = batch.column("latitude").to_numpy(zero_copy_only=False).tolist()
            lon = batch.column("longitude").to_numpy(zero_copy_only=False).tolist()
            keep = np.zeros(n, dtype=bool)
            pieces = np.zeros(n, dtype=np.int64)
            cut = "_stretch" in batch.schema.names
            stretch = batch.column("_stretch").to_numpy() if cut else np.zeros(n, dtype=np.int64)
            opens = batch.column("_opens").to_pylist() if "_opens" in batch.schema.names else None
            bounds = np.flatnonzero((dev[1:] != dev[:-1]) | (stretch[1:] != stretch[:-1])) + 1
            starts = [0, *bounds.tolist()]
            ends = [*bounds.tolist(), n]
            for s, e in zip(starts, ends):
                d = (dev[s], stretch[s])
                if d != cur:
                    cur, anchor, stopped, piece = d, None, False, int(not opens or opens[s])
                if stopped:
                    continue
                j = s
                if anchor is None:
                    keep[j] = True
                    pieces[j] = piece
                    anchor = (t[j], lat[j], lon[j])
                    j += 1
                ta, la, lo = anchor
                while j < e:
                    gap = t[j] - ta > max_gap_ms
                    if gap and not restart:
                        stopped = True
                        break
                    piece += gap
                    if gap or within(la, lo, lat[j], lon[j]):
                        keep[j] = True
                        pieces[j] = piece
                        ta, la, lo = t[j], lat[j], lon[j]
                    j += 1
                anchor = (ta, la, lo)
            if keep.any():
                if restart:
                    batch = batch.append_column("_piece", pa.array(pieces))
                yield batch.filter(pa.array(keep))

    return run


def _track_gaps(df: DataFrame, gap_ms: int) -> DataFrame:
    """Per device and ``_bucket`` of ``gap_ms``: ``_first`` time and whether it follows a longer gap.

    A gap that long always ends at the first ping of a bucket.
    """
    t = F.col("gpsTime")
    buckets = (
        df.where(t.isNotNull())
        .groupBy("deviceId", F.floor(t / F.lit(gap_ms)).alias("_bucket"))
        .agg(F.min(t).alias("_first"), F.max(t).alias("_last"))
    )
    prev_last = F.lag("_last").over(Window.partitionBy("deviceId").orderBy("_bucket"))
    return buckets.withColumn("_after_gap", F.coalesce(F.col("_first") - prev_last > gap_ms, F.lit(False))).drop("_last")


def track_cutoffs(df: DataFrame, max_gap_s: float = 1_800.0) -> DataFrame:
    """``deviceId, track_cutoff``: epoch ms of the first ping that follows a
    gap longer than ``max_gap_s`` between consecutive pings of the device.

    Devices without such a gap have no row.  Pings at or after the cutoff are
    never kept by ``remove_jumps``.  ``gpsTime`` must be epoch milliseconds.
    """
    gaps = _track_gaps(df, int(round(max_gap_s * 1000))).where("_after_gap")
    return gaps.groupBy("deviceId").agg(F.min("_first").alias("track_cutoff"))


_PING = "struct<gpsTime:bigint,latitude:double,longitude:double>"


def _reach(gap_ms: int, restart: bool) -> int:
    """How far into a segment the first ping that a track keeps there can lie."""
    return 2 * gap_ms if restart else gap_ms


def _following(t: np.ndarray, lat: np.ndarray, lon: np.ndarray, max_distance_m: float, gap_ms: int):
    """For each of the pings in track order: the next one that a track keeps after it, or
    the first one after a long gap if none is near enough before, and whether it is near.

    Only pings of the cell around a ping and of the eight next to it are compared with it.
    """
    n = len(t)
    within = _within(max_distance_m)
    p, q = np.radians(lat), np.radians(lon)
    on_sphere = np.stack([np.cos(p) * np.cos(q), np.cos(p) * np.sin(q), np.sin(p)])
    # Squared straight distances, on a sphere of radius 1, that are surely within the limit and surely beyond it.
    sure, beyond = ((2 * math.sin(min(max_distance_m * m / _SPHERE_R, math.pi) / 2)) ** 2 for m in (1 - _SPHERE_MARGIN, 1 + _SPHERE_MARGIN))

    side = max(1.01 * max_distance_m / _LATITUDE_DEGREE_M, 1e-3)
    # Half the widest angle of longitude that the limit spans, where the meridians lie closest.
    half_width = math.sqrt(beyond) / 2 / max(float(np.cos(p).min()), 1e-9)
    columns = max(1, min(360_000, int(math.pi / math.asin(half_width) / 1.01))) if 0 < half_width < 1 else 1
    row, column = np.floor(lat / side).astype(np.int64), np.floor((lon + 180) / 360 * columns).astype(np.int64)
    row -= row.min() - 1
    places = np.sort((row * columns + column % columns) * n + np.arange(n))

    end = np.searchsorted(t, t + gap_ms, "right")
    found, near = end.copy(), np.zeros(n, dtype=bool)
    left = tested = np.arange(n)
    while len(left):
        following = end[left]
        for up in (-1, 0, 1):
            for aside in (-1, 0, 1):
                cell = (row[left] + up) * columns + (column[left] + aside) % columns
                place = places[np.minimum(np.searchsorted(places, cell * n + tested, "right"), n - 1)]
                later = (place // n == cell) & (place % n > tested)
                following = np.where(later, np.minimum(following, place % n), following)
        open_ = following < end[left]
        left, tested = left[open_], following[open_]
        apart = ((on_sphere[:, left] - on_sphere[:, tested]) ** 2).sum(axis=0)
        met = apart <= sure
        for i in np.flatnonzero(~met & (apart <= beyond)):
            a, b = left[i], tested[i]
            met[i] = within(float(lat[a]), float(lon[a]), float(lat[b]), float(lon[b]))
        found[left[met]], near[left[met]] = tested[met], True
        left, tested = left[~met], tested[~met]
    return found, near


_STEPS = f"deviceId string, _stretch bigint, entry {_PING}, following {_PING}, opens boolean, first boolean"


def _segment_steps(max_distance_m: float, gap_ms: int, segment_ms: int, restart: bool = False):
    """For the pings of one segment and the next one's start: by which ping a
    track that enters at ``entry`` enters the next segment (``following``), and
    whether it starts a new piece there (``opens``).  Only tracks that reach it
    have a row, and the first ping of each segment, marked ``first``, has one
    without ``following``.
    """
    def run(segment: pa.Table) -> pa.Table:
        device, stretch = segment["deviceId"][0].as_py(), segment["_stretch"][0].as_py()
        t, lat, lon = (segment[c].to_numpy() for c in ("gpsTime", "latitude", "longitude"))
        order = np.lexsort((lon, lat, t))
        t, lat, lon = t[order], lat[order], lon[order]
        n, own = len(t), int(np.searchsorted(t, (stretch + 1) * segment_ms))
        following, near = _following(t, lat, lon, max_distance_m, gap_ms)
        if not restart:
            following[~near] = n
        # The last ping that a track keeps in this segment, from each of its pings on.
        last = np.where(following[:own] < own, following[:own], np.arange(own))
        while (last != last[last]).any():
            last = last[last]
        entries = np.flatnonzero((t[:own] % segment_ms <= _reach(gap_ms, restart)) | (np.arange(own) == 0))
        entries = entries[following[last[entries]] < n]
        ends = last[entries]
        first = np.arange(min(own, 1))

        def pings(at, none=0):
            values = [pa.array(np.append(v[at], np.zeros(none, v.dtype))) for v in (t, lat, lon)]
            return pa.StructArray.from_arrays(values, ["gpsTime", "latitude", "longitude"],
                                              mask=pa.array(np.arange(len(at) + none) >= len(at)))

        rows = len(entries) + len(first)
        is_first = np.arange(rows) >= len(entries)
        return pa.table({
            "deviceId": pa.array([device] * rows, pa.string()), "_stretch": pa.array([stretch] * rows, pa.int64()),
            "entry": pings(np.append(entries, first)), "following": pings(following[ends], len(first)),
            "opens": pa.array(np.append(~near[ends], first > 0), mask=is_first), "first": pa.array(is_first)})

    return run


def _follow_steps(table: pa.Table) -> pa.Table:
    """Entry of each segment of one device, from its first ping on, and whether a piece starts there."""
    def key(ping):
        return ping and (ping["gpsTime"], ping["latitude"], ping["longitude"])

    rows = sorted(table.to_pylist(), key=lambda r: (r["_stretch"], key(r["entry"])))
    following = {(r["_stretch"], key(r["entry"])): (r["following"], r["_opens"]) for r in rows}
    stretch, entry, opens, entries = rows[0]["_stretch"], rows[0]["entry"], True, []
    while entry:
        entries.append({"deviceId": rows[0]["deviceId"], "_stretch": stretch, "entry": entry, "_opens": opens})
        stretch, (entry, opens) = stretch + 1, following.get((stretch, key(entry)), (None, None))
    return pa.Table.from_pylist(entries, schema=pa.schema(
        [table.schema.field(c) for c in ("deviceId", "_stretch", "entry", "_opens")]))


def _computed(df: DataFrame) -> DataFrame:
    """``df``, much smaller than the pings it is made from, computed once for all its uses."""
    shared_root(df.sparkSession)
    return df.checkpoint()


def _cut_long_tracks(df: DataFrame, long_tracks: DataFrame, max_distance_m: float, gap_ms: int,
                     restart: bool = False, long_pings: DataFrame | None = None) -> DataFrame:
    """Add ``_stretch`` and ``_opens`` so that ``df`` can be filtered stretch by stretch.

    The tracks of the devices in ``long_tracks`` are cut into time segments,
    each without the pings before its entry; other tracks are one stretch.
    ``long_pings``, if given, is a smaller table that holds all pings of these
    devices, to be read instead of ``df`` when looking for the entries.
    """
    segment_ms = SEGMENT_GAPS * gap_ms
    segment = F.floor(F.col("gpsTime") / F.lit(segment_ms)).cast("long")
    long_tracks = broadcast_if_small(long_tracks.select("deviceId", F.lit(True).alias("_long")))
    rows = df.join(long_tracks, "deviceId", "left").withColumn("_stretch", F.when(F.col("_long"), segment).otherwise(0))
    at_start = F.pmod(F.col("gpsTime"), F.lit(segment_ms)) <= _reach(gap_ms, restart)
    steps = (
        (long_pings or df).join(long_tracks, "deviceId").select("deviceId", "gpsTime", "latitude", "longitude", F.explode(
            F.when(at_start, F.array(segment, segment - 1)).otherwise(F.array(segment))).alias("_stretch"))
        .groupBy("deviceId", "_stretch").applyInArrow(_segment_steps(max_distance_m, gap_ms, segment_ms, restart), _STEPS)
    )
    # Each step also tells that its end is an entry of the next segment; others need not be followed.
    told = steps.select("deviceId", F.explode(F.array(
        F.struct("_stretch", "entry", "following", "opens", F.col("first").alias("used")),
        F.struct((F.col("_stretch") + 1).alias("_stretch"), F.col("following").alias("entry"),
                 F.lit(None).cast(_PING).alias("following"), F.lit(None).cast("boolean").alias("opens"), F.lit(True).alias("used")))).alias("step")).select("deviceId", "step.*")
    entries = _computed(
        told.where("entry is not null").groupBy("deviceId", "_stretch", "entry")
        .agg(F.max("following").alias("following"), F.max("opens").alias("_opens"), F.max("used").alias("used"))
        .where("used").drop("used")
        .groupBy("deviceId").applyInArrow(_follow_steps, f"deviceId string, _stretch bigint, entry {_PING}, _opens boolean")
    )
    entered = F.struct("gpsTime", "latitude", "longitude") >= F.col("entry")
    return (
        rows.join(broadcast_if_small(entries), ["deviceId", "_stretch"], "left")
        .where(F.col("_long").isNull() | entered).drop("_long", "entry")
        .withColumn("_opens", F.coalesce("_opens", F.lit(True)))
    )


def _join_by_device(df: DataFrame, side: DataFrame, how: str, broadcast: bool) -> DataFrame:
    out = df.join(F.broadcast(side) if broadcast else side, "deviceId", how)
    if "track_cutoff" in side.columns:
        cut = F.col("track_cutoff")
        out = out.where(cut.isNull() | (F.col("gpsTime") < cut)).drop("track_cutoff")
    return out


def remove_jumps(df: DataFrame, max_distance_m: float = 10_000.0, max_gap_s: float = 1_800.0,
                 num_partitions: int | None = None, devices: DataFrame | None = None,
                 cutoffs: DataFrame | None = None, segment_rows: int = SEGMENT_ROWS) -> DataFrame:
    """Keep each device's first ping, then every ping within ``max_distance_m``
    (WGS-84) and ``max_gap_s`` of the last kept ping, both inclusive.

    ``gpsTime`` must still be epoch milliseconds; order within a device is
    time, then latitude, longitude and speed.  ``devices`` (one row per
    ``deviceId``, e.g. the device-to-target table) keeps only the devices it
    lists and adds its columns.  ``cutoffs`` is ``track_cutoffs`` of ``df``
    (computed here when not given; pass a written copy to avoid computing it
    twice).  Each of the two tables joins before the shuffle by device when
    its row count allows a broadcast, and after it otherwise, so the pings are
    exchanged once in either case.

    Tracks of more than ``segment_rows`` pings are cut into time segments, so
    that no task sorts or filters a whole one; the result is the same.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    if cutoffs is None:
        cutoffs = track_cutoffs(df, max_gap_s)
    sides = [(side, how) for side, how in ((devices, "inner"), (cutoffs, "left")) if side is not None]
    small = [fits_broadcast(side) for side, _ in sides]
    before = df
    for (side, how), is_small in zip(sides, small):
        if is_small:
            before = _join_by_device(before, side, how, broadcast=True)
    distance, gap_ms = float(max_distance_m), int(round(max_gap_s * 1000))
    long_tracks = _computed(before.groupBy("deviceId").count().where(F.col("count") > segment_rows))
    keys = ["deviceId"]
    if not is_empty(long_tracks):
        for (side, how), is_small in zip(sides, small):
            if not is_small:
                before = _join_by_device(before, side, how, broadcast=False)
        before = _cut_long_tracks(before, long_tracks, distance, gap_ms)
        small, keys = [True] * len(sides), STRETCH_KEYS
    clustered = before.repartition(n, *keys)
    for (side, how), is_small in zip(sides, small):
        if not is_small:
            clustered = _join_by_device(clustered, side, how, broadcast=False)
    ordered = clustered.sortWithinPartitions(*keys, *TRACK_ORDER)
    return ordered.mapInArrow(_jump_filter_batches(distance, gap_ms), ordered.schema).drop("_stretch", "_opens")


def remove_jumps_by_piece(df: DataFrame, max_distance_m: float = 10_000.0, max_gap_s: float = 1_800.0,
                          segment_rows: int = SEGMENT_ROWS) -> DataFrame:
    """Like ``remove_jumps``, but a ping later than ``max_gap_s`` after the last
    kept one is kept and starts the device's next piece, so no track ends early.

    Adds ``_since``, ``_stretch`` and ``_piece``; ``number_pieces`` turns them into
    piece numbers.  Tracks of up to ``segment_rows`` pings are shuffled once and
    filtered whole.  In longer ones a gap between consecutive pings always starts a
    piece, so the stretches between such gaps (from ``_since`` on) are filtered in
    parallel, and those of more than ``segment_rows`` pings are cut into time segments.
    """
    distance, gap_ms = float(max_distance_m), int(round(max_gap_s * 1000))
    df = df.where(F.col("deviceId").isNotNull() & F.col("gpsTime").isNotNull())
    sizes = _computed(df.groupBy("deviceId").count())
    n = sizes.agg(F.coalesce(F.sum("count"), F.lit(0))).first()[0]
    long_tracks = sizes.where(F.col("count") > segment_rows).select("deviceId")
    if is_empty(long_tracks):
        ordered = deal_out(df, n, "deviceId").sortWithinPartitions("deviceId", *TRACK_ORDER)
        schema = T.StructType([*ordered.schema.fields, T.StructField("_piece", T.LongType())])
        return ordered.mapInArrow(_jump_filter_batches(distance, gap_ms, restart=True), schema).select(
            *df.columns, F.lit(-1).cast("long").alias("_since"), F.lit(0).cast("long").alias("_stretch"), "_piece")
    so_far = Window.partitionBy("deviceId").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, 0)
    # At most one track in ``segment_rows`` pings is long.
    long_pings = _computed(df.join(F.broadcast(long_tracks), "deviceId", "left_semi").select(
        "deviceId", "gpsTime", "latitude", "longitude"))
    since = _computed(_track_gaps(long_pings, gap_ms).select(
        "deviceId", "_bucket", F.max(F.when(F.col("_after_gap"), F.col("_first"))).over(so_far).alias("_since")))

    def by_stretch(pings: DataFrame) -> DataFrame:
        """For the filter, each stretch is a track of its own."""
        found = pings.withColumn("_bucket", F.floor(F.col("gpsTime") / F.lit(gap_ms))).join(
            broadcast_if_small(since), ["deviceId", "_bucket"], "left").drop("_bucket")
        return found.withColumn("_since", F.coalesce("_since", F.lit(-1))).withColumn("_device", F.col("deviceId")).withColumn(
            "deviceId", F.concat_ws("@", "deviceId", "_since"))

    rows, long_pings = by_stretch(df), by_stretch(long_pings)
    long_stretches = _computed(long_pings.groupBy("deviceId").count().where(F.col("count") > segment_rows))
    if is_empty(long_stretches):
        rows = rows.withColumn("_stretch", F.lit(0).cast("long"))
    else:
        rows = _cut_long_tracks(rows, long_stretches, distance, gap_ms, restart=True, long_pings=long_pings)
    ordered = deal_out(rows, n, *STRETCH_KEYS).sortWithinPartitions(*STRETCH_KEYS, *TRACK_ORDER)
    schema = T.StructType([*ordered.schema.fields, T.StructField("_piece", T.LongType())])
    kept = ordered.mapInArrow(_jump_filter_batches(distance, gap_ms, restart=True), schema)
    return kept.withColumn("deviceId", F.col("_device")).select(*df.columns, "_since", "_stretch", "_piece")


def number_pieces(kept: DataFrame) -> DataFrame:
    """``piece_no``, from 1 per device in time order, in place of the columns of
    ``remove_jumps_by_piece``.  ``kept`` is read twice, so pass a written table."""
    keys = ["deviceId", "_since", "_stretch"]
    earlier = Window.partitionBy("deviceId").orderBy(*keys[1:]).rowsBetween(Window.unboundedPreceding, -1)
    # Only tracks in several stretches have pieces before, so this table is small.
    before = kept.groupBy(*keys).agg(F.max("_piece").alias("_pieces")).select(
        *keys, F.sum("_pieces").over(earlier).alias("_before")).where("_before > 0")
    return (
        kept.join(broadcast_if_small(before), keys, "left")
        .withColumn("piece_no", F.coalesce("_before", F.lit(0)) + F.col("_piece"))
        .drop("_before", "_piece", *keys[1:])
    )


def name_units(pings: DataFrame, receipts: DataFrame) -> DataFrame:
    """Pings that a receipt assigns to a unit, with its ``unit_no``.

    A receipt names the exact device, time and position of a ping.  If several
    name different units, the smallest number counts.  Pings of devices without
    receipts are dropped first, so that they aren't shuffled.
    """
    fix = ["deviceId", "gpsTime", "latitude", "longitude"]
    named = receipts.where("unit_no is not null")
    units = named.groupBy(*fix).agg(F.min("unit_no").alias("unit_no"))
    shared = pings.join(broadcast_if_small(named.select("deviceId").distinct()), "deviceId", "left_semi")
    return shared.join(units, fix).select(*pings.columns, "unit_no")


def keep_vehicle_class(df: DataFrame, vehicle_class: int = HEAVY_TRUCK_CLASS) -> DataFrame:
    """Keep one vehicle class (heavy trucks by default); no-op without the column."""
    if "vehicleClass" not in df.columns:
        return df
    return df.where(F.col("vehicleClass") == vehicle_class)


def clean_tracks(df: DataFrame, max_distance_m: float = 10_000.0, max_gap_s: float = 1_800.0,
                 vehicle_class: int | None = HEAVY_TRUCK_CLASS, devices: DataFrame | None = None,
                 cutoffs: DataFrame | None = None) -> DataFrame:
    """Validate, drop jump points per device, then keep one vehicle class.

    With ``devices`` only the listed devices are cleaned (see ``remove_jumps``);
    every step works per row or per device, so this equals cleaning the pings
    of those devices.
    """
    valid = validate_pings(df, convert_time=False)
    kept = remove_jumps(valid, max_distance_m, max_gap_s, devices=devices, cutoffs=cutoffs)
    out = kept.withColumn("gpsTime", epoch_ms_to_timestamp("gpsTime"))
    if vehicle_class is not None:
        out = keep_vehicle_class(out, vehicle_class)
    return out

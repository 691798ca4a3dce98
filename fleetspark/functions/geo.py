"""Distances on the Earth as Spark column expressions, plus a NumPy twin.

Three distances are in use across the library:

* the haversine distance on a sphere, for the target and point-of-interest
  proximity joins;
* the WGS-84 ellipsoidal (geodesic) distance, for the jump filter, the travel
  direction report and the site geofence circle;
* plain Euclidean distance in degrees, used only by the dwell clustering.

The geodesic uses Vincenty's inverse formula (1975).  In Spark it runs inside
the JVM: the fixed-point iteration on the auxiliary longitude is an
``aggregate`` over a short integer sequence, so no Python worker is involved.
``geodesic_np`` is the same computation in NumPy for code that already runs on
executors in Python (the per-device jump filter).
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0

# WGS-84 ellipsoid: semi-major axis in metres and flattening.
WGS84_A = 6_378_137.0
WGS84_F = 1 / 298.257223563
WGS84_B = (1 - WGS84_F) * WGS84_A

# Fixed number of Vincenty iterations; short and medium lines converge to
# machine precision in well under this many steps.
VINCENTY_ITERATIONS = 12


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def haversine_m(lat1, lon1, lat2, lon2, radius_m: float = EARTH_RADIUS_M) -> Column:
    """Great-circle distance in metres between two points given in degrees."""
    p1 = F.radians(_col(lat1))
    p2 = F.radians(_col(lat2))
    dp = p2 - p1
    dl = F.radians(_col(lon2)) - F.radians(_col(lon1))
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    # ``least`` would skip a null ``a``; the clamp must keep null input null.
    return F.lit(2 * radius_m) * F.asin(F.sqrt(F.when(a > 1.0, F.lit(1.0)).otherwise(a)))


def _reduced_lat(lat: Column) -> Column:
    return F.atan(F.lit(1 - WGS84_F) * F.tan(F.radians(lat)))


def geodesic_m(lat1, lon1, lat2, lon2) -> Column:
    """WGS-84 ellipsoidal distance in metres (Vincenty inverse), JVM-side.

    The iteration runs as an ``aggregate`` over a short integer sequence.
    Each Vincenty iteration is split into four phases that read and write
    fields of the accumulator struct, so every step is a small expression and
    the plan stays compact.  Coincident points give 0.  Nearly antipodal
    pairs, where the iteration does not converge, are outside what fleet data
    produces.
    """
    u1 = _reduced_lat(_col(lat1))
    u2 = _reduced_lat(_col(lat2))
    big_l = F.radians(_col(lon2) - _col(lon1))
    zero = F.lit(0.0)
    init = F.struct(
        F.sin(u1).alias("su1"), F.cos(u1).alias("cu1"),
        F.sin(u2).alias("su2"), F.cos(u2).alias("cu2"),
        big_l.alias("L"), big_l.alias("lam"),
        zero.alias("ss"), zero.alias("cs"), zero.alias("sg"),
        zero.alias("sa"), zero.alias("c2a"), zero.alias("c2m"),
    )
    f = F.lit(WGS84_F)

    def phase_sigma(s):
        sin_lam, cos_lam = F.sin(s["lam"]), F.cos(s["lam"])
        ss = F.sqrt(F.pow(s["cu2"] * sin_lam, 2) + F.pow(s["cu1"] * s["su2"] - s["su1"] * s["cu2"] * cos_lam, 2))
        cs = s["su1"] * s["su2"] + s["cu1"] * s["cu2"] * cos_lam
        return s.withField("ss", ss).withField("cs", cs)

    def phase_alpha(s):
        sa = F.coalesce(F.try_divide(s["cu1"] * s["cu2"] * F.sin(s["lam"]), s["ss"]), zero)
        return s.withField("sg", F.atan2(s["ss"], s["cs"])).withField("sa", sa)

    def phase_midpoint(s):
        c2a = F.lit(1.0) - s["sa"] * s["sa"]
        return s.withField("c2a", c2a).withField(
            "c2m", F.coalesce(s["cs"] - F.try_divide(2 * s["su1"] * s["su2"], c2a), zero))

    def phase_lambda(s):
        c = f / 16 * s["c2a"] * (4 + f * (4 - 3 * s["c2a"]))
        lam = s["L"] + (1 - c) * f * s["sa"] * (
            s["sg"] + c * s["ss"] * (s["c2m"] + c * s["cs"] * (-1 + 2 * s["c2m"] * s["c2m"])))
        return s.withField("lam", lam)

    def step(s, i):
        k = F.pmod(i, F.lit(4))
        return (
            F.when(k == 0, phase_sigma(s))
            .when(k == 1, phase_alpha(s))
            .when(k == 2, phase_midpoint(s))
            .otherwise(phase_lambda(s))
        )

    def finish(s):
        u_sq = s["c2a"] * F.lit((WGS84_A**2 - WGS84_B**2) / WGS84_B**2)
        big_a = 1 + u_sq / 16384 * (4096 + u_sq * (-768 + u_sq * (320 - 175 * u_sq)))
        big_b = u_sq / 1024 * (256 + u_sq * (-128 + u_sq * (74 - 47 * u_sq)))
        ss, cs, c2m = s["ss"], s["cs"], s["c2m"]
        d_sigma = big_b * ss * (
            c2m + big_b / 4 * (cs * (-1 + 2 * c2m * c2m) - big_b / 6 * c2m * (-3 + 4 * ss * ss) * (-3 + 4 * c2m * c2m)))
        return F.when(ss == 0, zero).otherwise(F.lit(WGS84_B) * big_a * (s["sg"] - d_sigma))

    # Four phases per iteration, then three more to refresh the terms from
    # the final longitude difference.
    steps = F.sequence(F.lit(0), F.lit(4 * VINCENTY_ITERATIONS + 2))
    return F.aggregate(steps, init, step, finish)


# Iterations of the row-wise geodesic: five agree with twelve to within
# 2e-15 relative for any pair of points in the service area, and more push
# the generated code past the size the JVM compiles well.
ROW_ITERATIONS = 5


def with_geodesic(df, lat1, lon1, lat2, lon2, out: str, iterations: int = ROW_ITERATIONS):
    """Add ``out``: the WGS-84 distance in metres (Vincenty inverse, the same
    computation as ``geodesic_m``), for per-row use over large tables.

    Each iteration is one projection of plain arithmetic, so the whole
    computation is generated code; ``geodesic_m`` packs the iteration into a
    higher-order ``aggregate``, which Spark interprets row by row and which
    about twenty times slower.  The optimizer keeps the projections apart
    because each intermediate column is used more than once.  Null input
    gives null; coincident points give 0.
    """
    p = "_vg_"
    u1, u2 = _reduced_lat(_col(lat1)), _reduced_lat(_col(lat2))
    d = df.select("*", F.sin(u1).alias(p + "su1"), F.cos(u1).alias(p + "cu1"),
                  F.sin(u2).alias(p + "su2"), F.cos(u2).alias(p + "cu2"),
                  F.radians(_col(lon2) - _col(lon1)).alias(p + "L"))
    d = d.withColumn(p + "lam", F.col(p + "L"))
    su1, cu1, su2, cu2, big_l = (F.col(p + c) for c in ("su1", "cu1", "su2", "cu2", "L"))
    zero, f = F.lit(0.0), F.lit(WGS84_F)
    ss, cs, sg, sa, c2a, c2m = (F.col(p + c) for c in ("ss", "cs", "sg", "sa", "c2a", "c2m"))

    def terms(frame):
        lam = F.col(p + "lam")
        sin_lam, cos_lam = F.sin(lam), F.cos(lam)
        frame = frame.withColumns({
            p + "sinl": sin_lam,
            p + "ss": F.sqrt(F.pow(cu2 * sin_lam, 2) + F.pow(cu1 * su2 - su1 * cu2 * cos_lam, 2)),
            p + "cs": su1 * su2 + cu1 * cu2 * cos_lam,
        })
        frame = frame.withColumns({
            p + "sg": F.atan2(ss, cs),
            p + "sa": F.coalesce(F.try_divide(cu1 * cu2 * F.col(p + "sinl"), ss), zero),
        })
        frame = frame.withColumn(p + "c2a", F.lit(1.0) - sa * sa)
        return frame.withColumn(p + "c2m", F.coalesce(cs - F.try_divide(2 * su1 * su2, c2a), zero))

    for _ in range(iterations):
        d = terms(d)
        c = f / 16 * c2a * (4 + f * (4 - 3 * c2a))
        d = d.withColumn(p + "lam", big_l + (1 - c) * f * sa * (
            sg + c * ss * (c2m + c * cs * (-1 + 2 * c2m * c2m))))
    d = terms(d)
    u_sq = c2a * F.lit((WGS84_A**2 - WGS84_B**2) / WGS84_B**2)
    big_a = 1 + u_sq / 16384 * (4096 + u_sq * (-768 + u_sq * (320 - 175 * u_sq)))
    big_b = u_sq / 1024 * (256 + u_sq * (-128 + u_sq * (74 - 47 * u_sq)))
    d = d.withColumns({p + "A": big_a, p + "B": big_b})
    a_, b_ = F.col(p + "A"), F.col(p + "B")
    d_sigma = b_ * ss * (c2m + b_ / 4 * (cs * (-1 + 2 * c2m * c2m) - b_ / 6 * c2m * (-3 + 4 * ss * ss) * (-3 + 4 * c2m * c2m)))
    dist = F.when(ss == 0, zero).otherwise(F.lit(WGS84_B) * a_ * (sg - d_sigma))
    return d.withColumn(out, dist).drop(*[c for c in d.columns if c.startswith(p)])


# The sphere and the ellipsoid disagree by well under 1% on distance, so a
# pair whose haversine distance is more than this share away from a limit is
# on the same side of the limit for both.
SPHERE_MARGIN = 0.01


def within_geodesic(lat1, lon1, lat2, lon2, limit_m: float) -> Column:
    """Whether the WGS-84 distance is at most ``limit_m`` (null for null input).

    The haversine distance decides pairs clearly inside or outside the limit;
    only pairs near it evaluate the iterative geodesic, as ``CASE WHEN``
    evaluates just the branch it takes."""
    hav = haversine_m(lat1, lon1, lat2, lon2)
    return (
        F.when(hav <= limit_m * (1 - SPHERE_MARGIN), F.lit(True))
        .when(hav > limit_m * (1 + SPHERE_MARGIN), F.lit(False))
        .when(hav.isNotNull(), geodesic_m(lat1, lon1, lat2, lon2) <= limit_m)
    )


def geodesic_np(lat1, lon1, lat2, lon2, iterations: int = VINCENTY_ITERATIONS):
    """NumPy version of :func:`geodesic_m`; arguments broadcast like ufuncs."""
    lat1, lon1, lat2, lon2 = (np.asarray(v, dtype=np.float64) for v in (lat1, lon1, lat2, lon2))
    u1 = np.arctan((1 - WGS84_F) * np.tan(np.radians(lat1)))
    u2 = np.arctan((1 - WGS84_F) * np.tan(np.radians(lat2)))
    su1, cu1, su2, cu2 = np.sin(u1), np.cos(u1), np.sin(u2), np.cos(u2)
    big_l = np.radians(lon2 - lon1)
    lam = big_l
    with np.errstate(invalid="ignore", divide="ignore"):
        for _ in range(iterations + 1):
            sin_lam, cos_lam = np.sin(lam), np.cos(lam)
            sin_sigma = np.sqrt((cu2 * sin_lam) ** 2 + (cu1 * su2 - su1 * cu2 * cos_lam) ** 2)
            cos_sigma = su1 * su2 + cu1 * cu2 * cos_lam
            sigma = np.arctan2(sin_sigma, cos_sigma)
            sin_alpha = np.where(sin_sigma == 0, 0.0, cu1 * cu2 * sin_lam / sin_sigma)
            cos2_alpha = 1 - sin_alpha**2
            cos_2sm = np.where(cos2_alpha == 0, 0.0, cos_sigma - 2 * su1 * su2 / cos2_alpha)
            if _ == iterations:
                break
            c = WGS84_F / 16 * cos2_alpha * (4 + WGS84_F * (4 - 3 * cos2_alpha))
            lam = big_l + (1 - c) * WGS84_F * sin_alpha * (
                sigma + c * sin_sigma * (cos_2sm + c * cos_sigma * (-1 + 2 * cos_2sm**2))
            )
        u_sq = cos2_alpha * (WGS84_A**2 - WGS84_B**2) / WGS84_B**2
        big_a = 1 + u_sq / 16384 * (4096 + u_sq * (-768 + u_sq * (320 - 175 * u_sq)))
        big_b = u_sq / 1024 * (256 + u_sq * (-128 + u_sq * (74 - 47 * u_sq)))
        d_sigma = big_b * sin_sigma * (
            cos_2sm
            + big_b / 4 * (
                cos_sigma * (-1 + 2 * cos_2sm**2)
                - big_b / 6 * cos_2sm * (-3 + 4 * sin_sigma**2) * (-3 + 4 * cos_2sm**2)
            )
        )
        dist = WGS84_B * big_a * (sigma - d_sigma)
    return np.where(sin_sigma == 0, 0.0, dist)


def geodesic_scalar(lat1: float, lon1: float, lat2: float, lon2: float) -> float:
    """Single-pair geodesic in plain floats, for tight per-row loops."""
    if lat1 == lat2 and lon1 == lon2:
        return 0.0
    f = WGS84_F
    u1 = math.atan((1 - f) * math.tan(math.radians(lat1)))
    u2 = math.atan((1 - f) * math.tan(math.radians(lat2)))
    su1, cu1, su2, cu2 = math.sin(u1), math.cos(u1), math.sin(u2), math.cos(u2)
    big_l = math.radians(lon2 - lon1)
    lam = big_l
    for _ in range(VINCENTY_ITERATIONS * 10):
        sin_lam, cos_lam = math.sin(lam), math.cos(lam)
        sin_sigma = math.hypot(cu2 * sin_lam, cu1 * su2 - su1 * cu2 * cos_lam)
        if sin_sigma == 0:
            return 0.0
        cos_sigma = su1 * su2 + cu1 * cu2 * cos_lam
        sigma = math.atan2(sin_sigma, cos_sigma)
        sin_alpha = cu1 * cu2 * sin_lam / sin_sigma
        cos2_alpha = 1 - sin_alpha * sin_alpha
        cos_2sm = cos_sigma - 2 * su1 * su2 / cos2_alpha if cos2_alpha != 0 else 0.0
        c = f / 16 * cos2_alpha * (4 + f * (4 - 3 * cos2_alpha))
        prev = lam
        lam = big_l + (1 - c) * f * sin_alpha * (
            sigma + c * sin_sigma * (cos_2sm + c * cos_sigma * (-1 + 2 * cos_2sm * cos_2sm))
        )
        if abs(lam - prev) < 1e-13:
            break
    sin_lam, cos_lam = math.sin(lam), math.cos(lam)
    sin_sigma = math.hypot(cu2 * sin_lam, cu1 * su2 - su1 * cu2 * cos_lam)
    cos_sigma = su1 * su2 + cu1 * cu2 * cos_lam
    sigma = math.atan2(sin_sigma, cos_sigma)
    sin_alpha = cu1 * cu2 * sin_lam / sin_sigma
    cos2_alpha = 1 - sin_alpha * sin_alpha
    cos_2sm = cos_sigma - 2 * su1 * su2 / cos2_alpha if cos2_alpha != 0 else 0.0
    u_sq = cos2_alpha * (WGS84_A**2 - WGS84_B**2) / WGS84_B**2
    big_a = 1 + u_sq / 16384 * (4096 + u_sq * (-768 + u_sq * (320 - 175 * u_sq)))
    big_b = u_sq / 1024 * (256 + u_sq * (-128 + u_sq * (74 - 47 * u_sq)))
    d_sigma = big_b * sin_sigma * (
        cos_2sm
        + big_b / 4 * (
            cos_sigma * (-1 + 2 * cos_2sm * cos_2sm)
            - big_b / 6 * cos_2sm * (-3 + 4 * sin_sigma * sin_sigma) * (-3 + 4 * cos_2sm * cos_2sm)
        )
    )
    return WGS84_B * big_a * (sigma - d_sigma)


def haversine_scalar(lat1: float, lon1: float, lat2: float, lon2: float,
                     radius_m: float = EARTH_RADIUS_M) -> float:
    p1, p2 = math.radians(lat1), math.radians(lat2)
    dl = math.radians(lon2 - lon1)
    a = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    return 2 * radius_m * math.asin(math.sqrt(min(a, 1.0)))


def in_box(lat, lon, lat_min: float, lat_max: float, lon_min: float, lon_max: float) -> Column:
    """Inclusive latitude/longitude box test; false for null or NaN positions."""
    return F.coalesce(
        _col(lat).between(lat_min, lat_max) & _col(lon).between(lon_min, lon_max),
        F.lit(False),
    )

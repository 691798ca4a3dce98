"""Time conversions and calendar parts as Spark column expressions.

Fleet ping times arrive as epoch milliseconds and become ``TIMESTAMP`` values
(instants).  Calendar parts are taken in a named zone, UTC by default, using
epoch arithmetic so that the result does not depend on the session time zone.
Site-study times arrive as wall-clock text and become ``TIMESTAMP_NTZ``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000

# Range of Spark timestamps (years 0001 to 9999) in epoch milliseconds.
MIN_EPOCH_MS = -62_135_596_800_000
MAX_EPOCH_MS = 253_402_300_799_999

# Seconds end at 59: a leap second has no timestamp of its own.
TEXT_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:[0-5]\d$"
WHITE_SPACE = " \t\n\r\f\v"

# Four-hour blocks of the day; the last one wraps midnight.
TIME_PERIODS = ["02:00-06:00", "06:00-10:00", "10:00-14:00", "14:00-18:00", "18:00-22:00", "22:00-02:00"]

# Named parts of the day with their left-closed hour edges.
DAYPARTS = [
    ("Night (0-6)", 0, 6),
    ("Morning Peak (6-9)", 6, 9),
    ("Late Morning (9-12)", 9, 12),
    ("Noon (12-15)", 12, 15),
    ("Afternoon (15-18)", 15, 18),
    ("Evening Peak (18-21)", 18, 21),
    ("Night (21-24)", 21, 24),
]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_ms_to_timestamp(c) -> Column:
    """Epoch milliseconds to a timestamp; null when outside the timestamp range."""
    c = _col(c)
    return F.when(c.between(MIN_EPOCH_MS, MAX_EPOCH_MS), F.timestamp_millis(c))


def epoch_s_to_timestamp(c) -> Column:
    """Epoch seconds to a timestamp; null when outside the timestamp range."""
    c = _col(c)
    return F.when(
        c.between(MIN_EPOCH_MS // 1000, MAX_EPOCH_MS // 1000), F.timestamp_seconds(c)
    )


def _text_parts(c):
    t = F.btrim(_col(c), F.lit(WHITE_SPACE))
    ok = t.rlike(TEXT_TIME_PATTERN)
    parts = [
        F.substring(t, 1, 4), F.substring(t, 6, 2), F.substring(t, 9, 2),
        F.substring(t, 12, 2), F.substring(t, 15, 2), F.substring(t, 18, 2),
    ]
    return ok, [p.cast("int") for p in parts]


def parse_wall_clock(c) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text (white space trimmed) to ``TIMESTAMP_NTZ``.

    Any other form, an impossible date, empty text and null give null.
    """
    ok, (y, mo, d, h, mi, s) = _text_parts(c)
    return F.when(ok, F.try_make_timestamp_ntz(y, mo, d, h, mi, s))


def parse_wall_clock_utc(c) -> Column:
    """Like :func:`parse_wall_clock` but read as a UTC instant (``TIMESTAMP``)."""
    ok, (y, mo, d, h, mi, s) = _text_parts(c)
    return F.when(ok, F.try_make_timestamp(y, mo, d, h, mi, s, F.lit("UTC")))


def local_micros(ts, zone: str = "UTC") -> Column:
    """Microseconds since the epoch of the wall clock of ``ts`` in ``zone``.

    For ``TIMESTAMP_NTZ`` input the wall clock is the value itself.
    """
    ts = _col(ts)
    if zone.upper() == "UTC":
        return F.unix_micros(ts)
    return F.unix_micros(F.from_utc_timestamp(ts, zone))


def _wall_micros(ts, zone: str, ntz: bool) -> Column:
    if ntz:
        # NTZ values are wall clocks already; measure them against the epoch.
        return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), _col(ts))
    return local_micros(ts, zone)


def hour_of(ts, zone: str = "UTC", ntz: bool = False) -> Column:
    """Hour of day, 0-23."""
    return F.floor(F.pmod(_wall_micros(ts, zone, ntz), F.lit(MICROS_PER_DAY)) / MICROS_PER_HOUR).cast("int")


def unix_day_of(ts, zone: str = "UTC", ntz: bool = False) -> Column:
    return F.floor(_wall_micros(ts, zone, ntz) / F.lit(MICROS_PER_DAY)).cast("int")


def date_of(ts, zone: str = "UTC", ntz: bool = False) -> Column:
    """Calendar date of the wall clock."""
    return F.date_from_unix_date(unix_day_of(ts, zone, ntz))


def day_of_week(ts, zone: str = "UTC", ntz: bool = False) -> Column:
    """Monday = 0 to Sunday = 6 (1970-01-01 was a Thursday)."""
    return F.pmod(unix_day_of(ts, zone, ntz) + 3, F.lit(7)).cast("int")


def day_type(dow: Column) -> Column:
    return F.when(dow >= 5, F.lit("Weekend")).otherwise(F.lit("Weekday"))


def seconds_of_day(ts, zone: str = "UTC", ntz: bool = False) -> Column:
    """Seconds since midnight, with the fraction of a second kept."""
    return F.pmod(_wall_micros(ts, zone, ntz), F.lit(MICROS_PER_DAY)) / 1_000_000.0


def time_period(hour: Column) -> Column:
    """Six four-hour blocks from the hour of day; ``22:00-02:00`` wraps midnight."""
    h = hour
    return (
        F.when((h >= 2) & (h < 6), F.lit(TIME_PERIODS[0]))
        .when((h >= 6) & (h < 10), F.lit(TIME_PERIODS[1]))
        .when((h >= 10) & (h < 14), F.lit(TIME_PERIODS[2]))
        .when((h >= 14) & (h < 18), F.lit(TIME_PERIODS[3]))
        .when((h >= 18) & (h < 22), F.lit(TIME_PERIODS[4]))
        .when(h.isNotNull(), F.lit(TIME_PERIODS[5]))
    )


def daypart(hour: Column) -> Column:
    """Seven left-closed named parts of the day, each with its hours in the name."""
    expr = None
    for name, lo, hi in DAYPARTS:
        cond = (hour >= lo) & (hour < hi)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def seconds_between(start, end) -> Column:
    """``end - start`` in seconds as a double, for timestamps of either kind."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end)) / 1_000_000.0


def in_daily_window(sec_of_day: Column, start_s: float, end_s: float) -> Column:
    """Inclusive time-of-day window; a start after the end wraps midnight."""
    if start_s <= end_s:
        return sec_of_day.between(start_s, end_s)
    return (sec_of_day >= start_s) | (sec_of_day <= end_s)


def clock_seconds(text: str) -> float:
    """``HH:MM[:SS]`` to seconds since midnight."""
    parts = [int(p) for p in text.split(":")]
    while len(parts) < 3:
        parts.append(0)
    h, m, s = parts
    return float(h * 3600 + m * 60 + s)

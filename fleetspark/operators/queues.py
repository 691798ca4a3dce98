"""How long trucks wait at target sites, and who waits with them.

Who else is there is counted without pairing trucks.  Along a target's timeline
the stops begun and ended so far give, at any moment, the stops under way.  A
truck that leaves and comes back while another one waits would count twice, so
its absences within that wait are taken off; only these are looked up by hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetspark.operators.places import nearest_place
from fleetspark.operators.runs import SEGMENT_ROWS, running_sum_along_track, segment_tracks

# Events of one moment in this order, so that each look-up sees what it should.
_ARRIVAL, _BEGIN, _DEPARTURE, _END = range(4)


def stops_at_targets(stops: DataFrame, targets: DataFrame, radius_m: float = 5_000.0) -> DataFrame:
    """``stops`` within ``radius_m`` of a target, with the nearest one's ``target_seq`` and ``Target``."""
    near = nearest_place(stops, targets, radius_m, "target_seq", ["Target"], "latitude", "longitude")
    return near.where("_nearest is not null").withColumns(
        {"target_seq": F.col("_nearest.target_seq"), "Target": F.col("_nearest.Target")}).drop("_nearest")


def target_queues(waits: DataFrame, segment_rows: int = SEGMENT_ROWS) -> DataFrame:
    """Each stop at a target with the other trucks that were there.

    ``waits`` is a written table of ``stops_at_targets``: the stops of one device
    don't overlap.  ``ahead`` counts the trucks that had come before it and were
    still there when it arrived, ``together`` those that were there at any time of
    its stay, the first and last moment included.
    """
    own = Window.partitionBy("target_seq", "deviceId").orderBy("arrive", "leave")
    begun_earlier = Window.partitionBy("target_seq", "deviceId").orderBy(F.unix_micros("arrive")).rangeBetween(
        Window.unboundedPreceding, -1)
    stops = waits.select("target_seq", "Target", "deviceId", "arrive", "leave", F.col("minutes").alias("wait_min")).withColumns(
        {"left_before": F.lag("leave").over(own), "stood_until": F.max("leave").over(begun_earlier), "nth": F.row_number().over(own)})
    key = ["target_seq", "deviceId", "nth"]

    events = stops.select(*key, F.explode(F.array(*[
        F.struct(F.col(time).alias("at"), F.lit(kind).alias("kind"))
        for time, kind in (("arrive", _ARRIVAL), ("arrive", _BEGIN), ("leave", _DEPARTURE), ("leave", _END))])).alias("event"))
    events = segment_tracks(events.select(*key, "event.*"), keys=("target_seq",), time_col="at", max_rows=segment_rows)
    order = ("at", "kind", "deviceId", "nth")
    for name, kind in (("begun", _BEGIN), ("ended", _END)):
        events = running_sum_along_track(events, (F.col("kind") == kind).cast("int"), name, ("target_seq",), order)

    def when(kind: int, name: str):
        return F.max(F.when(F.col("kind") == kind, F.col(name)))

    counts = events.groupBy(*key).agg(
        (when(_ARRIVAL, "begun") - when(_ARRIVAL, "ended")).alias("_standing"),
        (when(_DEPARTURE, "begun") - when(_ARRIVAL, "ended")).alias("_met"))

    hour = lambda c: F.floor(F.unix_micros(c) / 3_600_000_000)
    absences = stops.where("left_before is not null").select(
        "target_seq", F.col("left_before").alias("_from"), F.col("arrive").alias("_to"), hour(F.col("left_before")).alias("_hour"))
    returned = (
        stops.select(*key, "arrive", "leave", F.explode(F.sequence(hour(F.col("arrive")), hour(F.col("leave")))).alias("_hour"))
        .join(absences, ["target_seq", "_hour"]).where("_from >= arrive and _to <= leave")
        .groupBy(*key).agg(F.count(F.lit(1)).alias("_returned"))
    )
    # An earlier stop of the truck itself can end at the very moment at which this one begins.
    itself = F.coalesce(F.col("stood_until") >= F.col("arrive"), F.lit(False))
    return stops.join(counts, key).join(returned, key, "left").select(
        "target_seq", "Target", "deviceId", "arrive", "leave", "wait_min",
        (F.col("_standing") - itself.cast("int")).alias("ahead"),
        (F.col("_met") - F.coalesce("_returned", F.lit(0)) - 1).alias("together"))

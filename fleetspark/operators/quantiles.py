"""Exact quantiles with no group held by one task.

Spark's exact ``percentile`` (and ``median``) keeps every distinct value of
a group in one aggregation buffer, and the final merge of a group runs in
one task.  Here the distinct ``(key, value)`` counts are range-partitioned on
``(key, value)`` and sorted, so each task holds one slice of the ordered
values.  A table of slice totals (keys × partitions rows) gives every slice
its offset, each distinct value learns the 0-based ranks it covers, and a
filter picks the values at the interpolation ranks.

The result equals ``percentile``: linear interpolation between the values at
ranks ``floor(p * (n - 1))`` and ``ceil(p * (n - 1))`` of the non-null values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetspark.operators.util import broadcast_if_small
from fleetspark.sources.workspace import shared_root


def exact_quantiles(df: DataFrame, value: str, probs: dict[str, float], keys=(),
                    num_partitions: int | None = None) -> DataFrame:
    """Per key (one row overall without keys): ``n`` non-null values and one
    double column per entry of ``probs`` (name -> probability in [0, 1]).

    Keys without a non-null value give no row; without keys an empty input
    gives one row of nulls and ``n`` = 0.  The ranked slices are checkpointed
    into the session's shared checkpoint folder (see ``shared_root``) so that
    slice numbers and offsets come from one physical layout.
    """
    keys = list(keys)
    spark = df.sparkSession
    shared_root(spark)
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    v = F.col(value)
    counts = df.where(v.isNotNull()).groupBy(*keys, v.cast("double").alias("_v")).agg(
        F.count(F.lit(1)).alias("_w"))
    slices = (
        counts.repartitionByRange(parts, *keys, "_v")
        .sortWithinPartitions(*keys, "_v")
        .withColumn("_pid", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    running = Window.partitionBy("_pid", *keys).orderBy("_v").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    local = slices.withColumn("_cum", F.sum("_w").over(running))
    per_key = Window.partitionBy(*keys)
    totals = slices.groupBy(*keys, "_pid").agg(F.sum("_w").alias("_t"))
    offsets = totals.select(
        *keys, "_pid",
        F.coalesce(F.sum("_t").over(per_key.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_off"),
        F.sum("_t").over(per_key).alias("_n"))
    # Each distinct value covers the ranks [_lo, _hi).
    placed = (
        local.join(broadcast_if_small(offsets), [*keys, "_pid"])
        .withColumn("_hi", F.col("_off") + F.col("_cum"))
        .withColumn("_lo", F.col("_hi") - F.col("_w"))
    )

    def covers(rank):
        return (F.col("_lo") <= rank) & (rank < F.col("_hi"))

    wanted, picks = None, []
    for name, p in probs.items():
        pos = F.lit(float(p)) * (F.col("_n") - 1).cast("double")
        for side, rank in (("lo", F.floor(pos)), ("hi", F.ceil(pos))):
            hit = covers(rank)
            wanted = hit if wanted is None else wanted | hit
            picks.append(F.max(F.when(hit, F.col("_v"))).alias(f"_{name}_{side}"))
    agg = placed.where(wanted).groupBy(*keys).agg(F.max("_n").alias("_n"), *picks)
    n = F.coalesce(F.col("_n"), F.lit(0)).cast("bigint")
    out = []
    for name, p in probs.items():
        pos = F.lit(float(p)) * (F.col("_n") - 1).cast("double")
        lo, hi = F.col(f"_{name}_lo"), F.col(f"_{name}_hi")
        lower, higher = F.floor(pos), F.ceil(pos)
        mixed = (higher - pos) * lo + (pos - lower) * hi
        out.append(F.when((lower == higher) | (lo == hi), lo).otherwise(mixed).alias(name))
    return agg.select(*keys, n.alias("n"), *out)

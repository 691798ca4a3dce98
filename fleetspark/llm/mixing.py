"""Mix document sources to target weights by weighted fair queueing.

The shuffled documents of a source queue up.  A document's virtual finish
time is the number of source words up to its end divided by the source's
weight, so a heavier source advances faster.  All documents are then sorted
by finish time and the order is cut where the word budget is reached.
A source may be queued again, up to ``max_repeats`` times in all.  The one document
of each source that is under way when the budget runs out queues word by word, so
that even a source of few long documents meets its weight.

Everything is DataFrame code: totals run over ranges of hashed ids and of
finish times, so no task holds a whole source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetspark.llm.running import range_bits, range_of_hash, range_of_share, with_total_before
from fleetspark.llm.scratch import Scratch

# Weights of the sources in code point order, repeating.
SOURCE_WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
# Words are separated by the six ASCII white space characters.
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], max_repeats: int) -> DataFrame:
    """Add ``weight``, ``target`` and ``horizon`` to one row per source (``source``, ``source_size``).

    The budget is the size of all sources together and is shared by weight.
    A target stops at ``max_repeats`` times the source's size; the excess goes
    to the others by weight until none is above.  ``horizon`` is the virtual
    time at which the budget is spent.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_fill = Window.orderBy("_full_at", F.col("source").asc_nulls_last())
    filled = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    running = by_fill.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    ranked = sizes.withColumn(
        "weight",
        F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                     ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int")),
    ).withColumn("_most", F.col("source_size") * float(max_repeats)) \
        .withColumn("_full_at", F.col("_most") / F.col("weight"))
    # With the sources before this one full, the rest reach the budget at this time;
    # the largest such time is the one at which the whole mix reaches it.
    budget = F.sum("source_size").over(everything)
    reached = (budget - F.coalesce(F.sum("_most").over(filled), F.lit(0.0))) / F.sum("weight").over(running)
    return (
        ranked.withColumn("_reached", reached)
        .withColumn("horizon", F.max("_reached").over(everything))
        .withColumn("target", F.least(F.col("_most"), F.col("weight") * F.col("horizon")))
        .drop("_most", "_full_at", "_reached")
    )


def plan_mix(docs: DataFrame, weights: Sequence[float] = SOURCE_WEIGHTS, max_repeats: int = MAX_REPEATS,
             seed: int = 0) -> DataFrame:
    """How often the mix takes each document.

    ``docs`` has ``doc_id``, ``text`` and ``source``; other columns are ignored.
    Returns one row per input row: ``doc_id``, ``text_hash``, ``size`` (words),
    ``source_size``, ``target`` (words wanted from its source), ``copies`` and
    ``taken`` (words of all copies; the last copy can be cut).  Null and empty
    texts have size 0 and are taken at most once; a null source is a source of
    its own, last in order; repeated rows count each.
    The order depends on ``doc_id`` and ``seed`` only, so reruns agree.
    """
    scratch = Scratch(docs.sparkSession, "mix")
    # The key is never null, so that a null source joins with itself.
    key = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))
    rows = scratch.save(docs.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), "source", key.alias("source_key"),
        word_count(F.col("text")).alias("size"), F.xxhash64(F.col("doc_id"), F.lit(seed)).alias("place"),
        F.monotonically_increasing_id().alias("row_id"),
    ))
    bits = range_bits(rows.count())
    sources = scratch.save(source_targets(
        rows.groupBy("source_key", "source").agg(F.sum("size").alias("source_size")), weights, max_repeats))
    queued = with_total_before(rows.withColumn("range", range_of_hash(F.col("place"), bits)), "size", ["source_key"], "range",
                               ["place", "doc_id", "text_hash", "row_id"], "ahead")
    # Turns that begin before the budget is spent.
    turns = F.when(F.col("source_size") > 0, F.ceil(F.col("target") / F.col("source_size"))).otherwise(1)
    under_way = (F.col("start") < F.col("weight") * F.col("horizon")) & \
        (F.col("start") + F.col("size") > F.col("weight") * F.col("horizon"))
    part = F.when(under_way, 1).otherwise(F.greatest("size", F.lit(1)))
    offers = scratch.save(
        queued.drop("source", "range").join(sources.drop("source"), "source_key")
        .withColumn("turn", F.explode(F.sequence(F.lit(0), F.least(turns, F.lit(max_repeats)).cast("int") - 1)))
        .filter("turn = 0 or size > 0")
        .withColumn("start", F.col("turn") * F.col("source_size") + F.col("ahead"))
        .withColumn("from", F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(F.col("size") - 1, F.lit(0)), part)))
        .withColumn("offered", F.when(under_way, 1).otherwise(F.col("size")).cast("long"))
        .withColumn("finish", (F.col("start") + F.col("from") + F.col("offered")) / F.col("weight"))
        .withColumn("range", F.coalesce(range_of_share(F.col("finish") / F.nullif("horizon", F.lit(0.0)), bits), F.lit(0)))
    )
    budget = F.broadcast(sources.agg(F.coalesce(F.sum("source_size"), F.lit(0)).alias("budget")))
    in_order = with_total_before(offers, "offered", [], "range",
                                 ["finish", "source_key", "place", "doc_id", "text_hash", "row_id", "turn"], "sent")
    words = F.greatest(F.least("offered", F.col("budget") - F.col("sent")), F.lit(0))
    served = F.when(F.col("sent") < F.col("budget"), F.col("turn") + 1).otherwise(0)
    return (
        in_order.join(budget)
        .groupBy("row_id", "doc_id", "text_hash", "size", "source_size", "target")
        .agg(F.max(served).alias("copies"), F.sum(words).alias("taken"))
        .drop("row_id")
    )


def first_words(text: Column, count: Column) -> Column:
    """``text`` up to the end of its word number ``count``."""
    return F.array_join(F.slice(F.regexp_extract_all(text, F.lit(rf"[\x20\x09-\x0D]*{WORD}"), F.lit(0)), F.lit(1), count), "")


def mix_documents(docs: DataFrame, weights: Sequence[float] = SOURCE_WEIGHTS, max_repeats: int = MAX_REPEATS,
                  seed: int = 0) -> DataFrame:
    """The mixed corpus: every document as often as the mix takes it, with the columns of ``docs``.

    The last copy of a document at the end of its source's share has only the
    words that the mix takes.  Rows that repeat both ``doc_id`` and text are
    taken alike.
    """
    plan = (
        plan_mix(docs, weights, max_repeats, seed)
        .groupBy(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), F.col("size").alias("_size"))
        .agg(F.max("copies").alias("_copies"), F.max("taken").alias("_taken"))
        .filter("_copies > 0")
    )
    words = F.least("_size", F.col("_taken") - (F.col("_copy") - 1) * F.col("_size")).cast("int")
    text = F.when(words < F.col("_size"), first_words(docs["text"], words)).otherwise(docs["text"])
    return (
        docs.join(plan, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_hash")))
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int"))))
        .select(*[text.alias(c) if c == "text" else docs[c] for c in docs.columns])
    )

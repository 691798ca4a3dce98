"""Cut a corpus into shards of equal bytes by histogram sort.

Documents are ordered by the hash of their text and then of their id, so
copies of a text lie together and ids spread evenly.  Exact bytes below
evenly spaced candidate boundaries are counted over all partitions; the range
that holds a wanted splitter is probed again with finer candidates until every
splitter is within tolerance.  Then the documents are exchanged once.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetspark.llm.scratch import Scratch

# Bytes that a record takes besides its text.
RECORD_BYTES = 16
# Each pass probes 2 ** PROBE_BITS candidates in every range that still holds a splitter.
PROBE_BITS = 10
KEY_BITS = 128
# A splitter may miss its exact place by this share of a shard.
TOLERANCE = 0.002
# Rows that one task numbers at a time, about.
SECTION_ROWS = 20_000

_SIGN = 1 << 63
_HALF = (1 << 64) - 1


def record_bytes(text: Column) -> Column:
    """UTF-8 bytes of the text (null: none) plus the record's fixed part."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + RECORD_BYTES


def _key_bits(first: int, count: int) -> Column:
    """Bits ``first`` to ``first + count`` of the 128-bit key, counted from its top."""
    part, at = ("text_key", first) if first < 64 else ("id_key", first - 64)
    unsigned_order = F.col(part).bitwiseXOR(F.lit(-_SIGN))
    return F.shiftrightunsigned(unsigned_order, 64 - at - count).bitwiseAND(F.lit((1 << count) - 1))


def _signed_halves(boundary: int) -> tuple[int, int]:
    return (boundary >> 64) - _SIGN, (boundary & _HALF) - _SIGN


def _at_or_above(boundary: int) -> Column:
    if boundary >> KEY_BITS:
        return F.lit(False)
    text_key, id_key = _signed_halves(boundary)
    return (F.col("text_key") > text_key) | ((F.col("text_key") == text_key) & (F.col("id_key") >= id_key))


def shard_of(boundaries: list[int], first: int = 0) -> Column:
    """Number of the shard whose range holds the key, by binary search in the sorted boundaries."""
    if not boundaries:
        return F.lit(first)
    middle = len(boundaries) // 2
    return F.when(_at_or_above(boundaries[middle]), shard_of(boundaries[middle + 1:], first + middle + 1)) \
        .otherwise(shard_of(boundaries[:middle], first))


def find_boundaries(keys: DataFrame, n_shards: int, tolerance: float = TOLERANCE) -> list[int]:
    """The ``n_shards - 1`` splitters of ``keys`` (``text_key``, ``id_key``, ``size``), ascending.

    The driver holds the probe counts of one pass: at most ``n_shards`` ranges
    of ``2 ** PROBE_BITS`` candidates.
    """
    total = keys.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    slack = tolerance * total / n_shards
    found: dict[int, int] = {}
    # Open ranges: key prefix -> (bytes below it, splitters wanted in it).
    open_ranges = {0: (0, {i: total * i / n_shards for i in range(1, n_shards)})}
    depth = 0
    while open_ranges and any(wanted for _, wanted in open_ranges.values()):
        bits = min(PROBE_BITS, (64 if depth < 64 else KEY_BITS) - depth)
        rows = keys
        if depth:
            edges = [_signed_halves(p << (KEY_BITS - depth)) for p in open_ranges]
            if depth <= 64:
                shift = 64 - depth
                prefix = F.shiftright("text_key", shift) if shift else F.col("text_key")
                rows = keys.withColumn("prefix", prefix).filter(F.col("prefix").isin([t >> shift for t, _ in edges]))
                back = {t >> shift: p for (t, _), p in zip(edges, open_ranges)}
            else:
                shift = KEY_BITS - depth
                prefix = F.struct("text_key", F.shiftright("id_key", shift).alias("id_key"))
                wanted_keys = F.array(*[F.struct(F.lit(t).cast("long").alias("text_key"),
                                                 F.lit(i >> shift).cast("long").alias("id_key")) for t, i in edges])
                rows = keys.withColumn("prefix", prefix).filter(F.array_contains(wanted_keys, F.col("prefix")))
                back = {(t, i >> shift): p for (t, i), p in zip(edges, open_ranges)}
        else:
            rows, back = keys.withColumn("prefix", F.lit(0)), {0: 0}
        counts: dict[int, list] = {}
        for row in rows.groupBy("prefix", _key_bits(depth, bits).alias("probe")).agg(
                F.sum("size").alias("size"), F.min("text_key") == F.max("text_key"),
                F.min("id_key") == F.max("id_key")).collect():
            prefix = tuple(row[0]) if isinstance(row[0], tuple) else row[0]
            counts.setdefault(back[prefix], []).append(tuple(row)[1:])
        depth += bits
        following = {}
        for prefix, (below, wanted) in open_ranges.items():
            for probe, size, one_text, one_id in sorted(counts.get(prefix, [])):
                start = (prefix << bits) + probe
                inside = {}
                for i, place in wanted.items():
                    if i in found or place > below + size:
                        continue
                    if min(place - below, below + size - place) <= slack or (one_text and one_id) or depth == KEY_BITS:
                        found[i] = (start + (place - below > below + size - place)) << (KEY_BITS - depth)
                    else:
                        inside[i] = place
                if inside:
                    following[start] = (below, inside)
                below += size
                wanted = {i: place for i, place in wanted.items() if i not in found and i not in inside}
        open_ranges = following
    return sorted(found.get(i, 1 << KEY_BITS) for i in range(1, n_shards))


def shard_documents(docs: DataFrame, n_shards: int, tolerance: float = TOLERANCE) -> DataFrame:
    """``docs`` with ``size`` (record bytes), ``shard`` and ``slot`` (gapless from 0 in each shard).

    Needs ``doc_id`` and ``text``.  Copies of one text stay in one shard where
    the bytes allow it and otherwise fill neighbouring shards.  A null text
    counts as a text of its own without bytes.  Rows equal in id and text stay
    together.  An empty table gives an empty result.  A column named like an
    added one is replaced.
    """
    scratch = Scratch(docs.sparkSession, "shards")
    keyed = docs.select(
        F.struct("*").alias("doc"), record_bytes(F.col("text")).alias("size"),
        F.xxhash64("text").alias("text_key"), F.xxhash64("doc_id").alias("id_key"),
    )
    keys = scratch.save(keyed.select("text_key", "id_key", "size"))
    shard = shard_of(find_boundaries(keys, n_shards, tolerance)).cast("int")
    section_bits = max(3, math.ceil(math.log2(max(1, keys.count() / n_shards / SECTION_ROWS))))
    section = F.shiftrightunsigned(F.col("id_key").bitwiseXOR(F.lit(-_SIGN)), 64 - section_bits).cast("int")
    earlier = Window.partitionBy("shard").orderBy("section").rowsBetween(Window.unboundedPreceding, -1)
    starts = scratch.save(
        keys.groupBy(shard.alias("shard"), section.alias("section")).count()
        .select("shard", "section", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("start"))
    )
    scratch.drop(keys)
    in_section = Window.partitionBy("shard", "section").orderBy("id_key", "text_key")
    kept = [F.col("doc")[c].alias(c) for c in docs.columns if c not in ("size", "shard", "slot")]
    return (
        keyed.withColumn("shard", shard).withColumn("section", section)
        .join(starts, ["shard", "section"])
        .select(*kept, "size", "shard", (F.col("start") + F.row_number().over(in_section) - 1).alias("slot"))
    )

"""Pack tokenized documents into full training sequences with a steady mix of sources.

The sequences are filled window by window by deficit round-robin: in each
window every source may add its share of the window's tokens, and what it
could not use of the share is carried to its next windows.  A packet of a
source is therefore due in the first window by which the source's shares cover
the packet's end, which needs only running totals and no shared state.
Packets in the order of window and source, laid end to end, are cut into
sequences, so only the last sequence has padding.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetspark.llm.running import range_bits, range_of_hash, range_of_share, with_total_before
from fleetspark.llm.scratch import Scratch

SEQUENCE_TOKENS = 2048
# A window holds this many sequences; sources keep their shares in each window.
WINDOW_SEQUENCES = 64
# The id that closes each document.
END_ID = 1
# Vocabulary of the byte-level tokenizer as a rank file, in the tokenizer folder.
RANKS_FILE = "byte_bpe_50k.tiktoken"
# How that tokenizer splits a text before it merges bytes.
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
# Strings that the tokenizer turns into one id.
SPECIAL_TOKENS = {"<|endoftext|>": 50256}


def tokenize(docs: DataFrame, ranks_file: str, end_id: int = END_ID, id_bytes: int = 4) -> DataFrame:
    """``docs`` with ``ids``: token ids as little-endian unsigned numbers of ``id_bytes``, closed by ``end_id``.

    A null text has only the closing id.  ``ids`` replaces a column of that name.
    """
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        import tiktoken

        with open(ranks_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=SPECIAL_TOKENS)
        for texts in batches:
            yield pd.Series([np.array([*encoding.encode(t or "", allowed_special="all"), end_id], dtype=f"<u{id_bytes}").tobytes()
                             for t in texts])

    return docs.withColumn("ids", F.pandas_udf(encode, "binary")("text"))


def _widened(ids: pd.Series) -> pd.Series:
    """Ids of two bytes as ids of four."""
    return ids.map(lambda x: np.frombuffer(x, dtype="<u2").astype("<u4").tobytes())


def pack_documents(docs: DataFrame, ranks_file: str | None = None, shares: dict[str, float] | None = None,
                   sequence_tokens: int = SEQUENCE_TOKENS, id_bytes: int = 2) -> DataFrame:
    """Pieces of documents and their places in the sequences.

    ``docs`` has ``doc_id``, ``text`` and ``source``; other columns are ignored.
    ``shares`` are the token shares of the sources in each window (unlisted
    sources have none until the others end); by default each source has its
    share of all tokens, so that all last to the end.  The tokenizer's rank file
    is by default the one in the folder that ``TOKENIZER_DIR`` names.  Ids travel
    as numbers of ``id_bytes``; a vocabulary of more than 65,536 ids needs 4.

    Returns per piece ``doc_id``, ``start`` (its document's ids before it),
    ``length``, ``ids`` (as in ``tokenize``), ``doc_tokens``, ``sequence_id`` and
    ``offset`` in the sequence.  Repeated rows are packed each.  An empty table
    gives no pieces.
    """
    scratch = Scratch(docs.sparkSession, "packing")
    ranks_file = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)
    # The key is never null, so that a null source joins with itself.
    tokens = scratch.save(tokenize(docs.select("doc_id", "text", "source"), ranks_file, id_bytes=id_bytes).select(
        F.monotonically_increasing_id().alias("row_id"), "doc_id",
        F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("")).alias("source_key"),
        F.xxhash64("doc_id").alias("place"), (F.length("ids") / id_bytes).cast("long").alias("doc_tokens"), "ids"))
    bits = range_bits(tokens.count())
    rows = tokens.drop("ids").withColumn("range", range_of_hash(F.col("place"), bits))

    sources = rows.groupBy("source_key").agg(F.sum("doc_tokens").alias("source_tokens"))
    if shares is None:
        weight = F.col("source_tokens").cast("double")
    else:
        given = F.create_map(*[F.lit(x) for k, v in shares.items() for x in (f"={k}", float(v))])
        weight = F.greatest(F.coalesce(given[F.col("source_key")], F.lit(0.0)), F.lit(1e-9))
    total = sources.agg(F.sum("source_tokens").alias("all_tokens"), F.sum(weight).alias("all_weights"))
    window_tokens = WINDOW_SEQUENCES * sequence_tokens
    # Written, so that the join below knows how small it is and need not gather a source.
    quanta = scratch.save(sources.join(F.broadcast(total)).select(
        "source_key", (weight / F.col("all_weights") * window_tokens).alias("quantum"), "all_tokens"))

    queued = with_total_before(rows, "doc_tokens", ["source_key"], "range", ["place", "doc_id", "row_id"], "ahead")
    starts = F.sequence(F.lit(0).cast("long"), F.col("doc_tokens") - 1, F.lit(sequence_tokens).cast("long"))
    packets = scratch.save(
        queued.join(quanta, "source_key").withColumn("packet", F.explode(starts))
        .withColumn("size", F.least(F.lit(sequence_tokens), F.col("doc_tokens") - F.col("packet")))
        .withColumn("window", F.ceil((F.col("ahead") + F.col("packet") + F.col("size")) / F.col("quantum")))
        .withColumn("range", range_of_share(F.col("window") * window_tokens / F.col("all_tokens"), bits))
        .select("row_id", "packet", "size", "source_key", "ahead", "window", "range"))
    placed = with_total_before(packets, "size", [], "range",
                               ["window", "source_key", "ahead", "row_id", "packet"], "position")

    end = F.col("position") + F.col("size")
    first = (F.col("position") / sequence_tokens).cast("long")
    pieces = (
        placed.withColumn("sequence_id", F.explode(F.sequence(first, ((end - 1) / sequence_tokens).cast("long"))))
        .withColumn("from", F.greatest("position", F.col("sequence_id") * sequence_tokens))
        .withColumn("length", F.least(end, (F.col("sequence_id") + 1) * sequence_tokens) - F.col("from"))
        .select("row_id", (F.col("packet") + F.col("from") - F.col("position")).alias("start"), "length",
                "sequence_id", (F.col("from") - F.col("sequence_id") * sequence_tokens).alias("offset"))
    )
    cut = F.substring("ids", (F.col("start") * id_bytes + 1).cast("int"), (F.col("length") * id_bytes).cast("int"))
    cut = F.pandas_udf(_widened, "binary")(cut) if id_bytes == 2 else cut
    return tokens.select("row_id", "doc_id", "doc_tokens", "ids").join(pieces, "row_id").select(
        "doc_id", "start", "length", cut.alias("ids"), "doc_tokens", "sequence_id", "offset")

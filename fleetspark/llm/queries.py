"""The operators of this package applied to whole tables of a folder.

Each function takes ``(spark, tables_dir)``; ``tables_dir`` holds
``documents.parquet``, ``embeddings.parquet``, ``labels.parquet`` and
``benchmark.parquet``.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetspark.llm import (
    block_search,
    curves,
    language,
    lines,
    mixing,
    packing,
    pseudonyms,
    repetition,
    sharding,
    signatures,
    toxicity,
    vector_graph,
)

N_SHARDS = 40


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of all sources takes from each document, repeats counted."""
    return mixing.plan_mix(_table(spark, tables_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken")


def corpus_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of each document in 40 shards of nearly equal bytes."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return sharding.shard_documents(docs, N_SHARDS).select(
        "doc_id", "size", F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def _held_out(doc_id: str = "doc_id"):
    """One fifth of the documents is never learned from."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of each document, learned from the documents that are not held out."""
    docs = _table(spark, tables_dir, "documents")
    prototypes = language.train_prototypes(docs.filter(~_held_out()).select("doc_id", "text", "lang"))
    return language.identify_languages(docs.select("doc_id", "text"), prototypes).select(
        "doc_id", _held_out().alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score and toxic spans of each document, learned from labelled documents that are not held out."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = _table(spark, tables_dir, "labels").filter(~_held_out()).select("doc_id", "toxic")
    tagger = toxicity.train_tagger(docs.join(labels, "doc_id"))
    return toxicity.tag_documents(docs, tagger).select(
        "doc_id", _held_out().alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"), "toxic_spans")


def document_pseudonyms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's text with pseudonyms for personal values, and the kinds of these values.

    The key comes from the setting ``spark.fleetspark.pseudonym.key``; whoever knows
    it can restore the values.  Without the setting each run has a random key that
    nobody knows, so its pseudonyms match only each other.
    """
    key = (spark.conf.get("spark.fleetspark.pseudonym.key", None) or secrets.token_hex(32)).encode()
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return pseudonyms.pseudonymize_documents(docs, key)


def line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's text without passages of 50 words or more that an earlier place has."""
    return lines.remove_repeated_lines(_table(spark, tables_dir, "documents").select("doc_id", "text"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every document piece in sequences of 2048 tokens."""
    return packing.pack_documents(_table(spark, tables_dir, "documents")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def near_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Embeddings of one label whose cosine is 0.98 or more, linked into groups."""
    return vector_graph.near_vectors(_table(spark, tables_dir, "embeddings"), threshold=0.98)


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest embeddings found for every fiftieth one."""
    return curves.nearest_neighbours(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best by their words."""
    return signatures.rank_documents(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"), k=10)


def largest_embedding_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five embeddings with the largest inner product for every fiftieth one."""
    return block_search.largest_products(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, the longest one, and digests of all runs and of the text without them.

    Of equally long runs the first counts, then the one of the smaller period.
    """
    found = repetition.collapse_runs(docs.select("doc_id", "text"))
    listed = F.concat_ws("", F.transform("runs", lambda r: F.concat(
        r["start"].cast("string"), F.lit(","), r["length"].cast("string"), F.lit(","), r["period"].cast("string"), F.lit("\n"))))
    longest = F.array_min(F.transform("runs", lambda r: F.struct(
        (-r["length"]).alias("shortness"), r["start"].alias("start"), r["period"].alias("period"))))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), longest.alias("run"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    ).select(
        "doc_id", "n_runs", "run.start", (-F.col("run.shortness")).alias("length"), "run.period",
        F.expr("-1000 * run.shortness div run.period").alias("exponent_milli"), "runs_sha256", "collapsed_sha256")

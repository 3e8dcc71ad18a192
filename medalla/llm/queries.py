"""The corpus operators applied to the tables of a folder, each with its production parameters.

Every function takes (spark, base_dir) and reads whole tables `<base_dir>/<name>.parquet`.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from medalla.llm import decontamination, fingerprints, license_scan, lm_scoring, minmax_dedup, near_dedup, packing, quality, sharding, token_counts, whitening
from medalla.llm.common import read_table, text_or_empty

SHARDS, SHUFFLE_SEED = 24, 20250101
NEAR_WORDS, NEAR_DISTANCE = 4, 4
SIMILAR_WORDS, SIMILAR_PERCENT = 5, 85
QUALITY_LEAST = 0.7
SEQUENCE_TOKENS, END_TOKEN = 4096, 1
WHITENED_COMPONENTS, VECTOR_SCALE, VECTOR_OFFSET = 16, 64, 1_000_000


def shard_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's shard of 24 and its slot there; shards differ by one row at most."""
    rows = read_table(spark, base_dir, "documents").select(
        "doc_id",
        (F.octet_length(text_or_empty()) + 8).cast("long").alias("size"),
        F.crc32(text_or_empty().cast("binary")).alias("text_crc32"),
    )
    placed = sharding.assign_shards(rows, ["doc_id", "size", "text_crc32"], SHARDS, SHUFFLE_SEED)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and the smallest id of its group of near duplicates."""
    found = near_dedup.near_duplicates(read_table(spark, base_dir, "documents"), NEAR_WORDS, NEAR_DISTANCE)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def pack_documents(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's token pieces, packed into sequences of 4096 tokens."""
    return packing.pack_documents(read_table(spark, base_dir, "documents"), tokenizer_text(tokenizer_dir), END_TOKEN, SEQUENCE_TOKENS)


def tokenizer_text(tokenizer_dir: str | None = None) -> str:
    """The word tokenizer's file in `tokenizer_dir`, by default the folder that TOKENIZER_DIR names."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(encoding="utf-8")


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item, with the item and the similarity."""
    return decontamination.benchmark_passages(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))


def in_part(column: str, parts: int, part: int) -> Column:
    """Whether an id falls into one part of its CRC-32, so that held-out rows are the same everywhere."""
    return F.coalesce(F.crc32(F.col(column).cast("string").cast("binary")) % parts == part, F.lit(False))


def quality_model(spark: SparkSession, base_dir: str) -> quality.NeighbourVotes:
    """The quality classifier, fitted on labelled documents that are not held out."""
    labels = read_table(spark, base_dir, "labels").where(~in_part("doc_id", 4, 2)).select("doc_id", F.col("quality").alias("label"))
    return quality.fit(read_table(spark, base_dir, "documents"), labels)


def score_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's quality score, and 1 or 0 for those to keep or not."""
    scored = quality.with_quality(read_table(spark, base_dir, "documents").select("doc_id", "text"), quality_model(spark, base_dir))
    predicted = (F.col("quality_score") >= QUALITY_LEAST).cast("int")
    return scored.select("doc_id", in_part("doc_id", 4, 2).alias("held_out"), F.col("quality_score").alias("score"), predicted.alias("predicted"))


def fingerprint_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's fingerprint, an edited copy's, and how alike these and the next document's are."""
    return fingerprints.with_edits(read_table(spark, base_dir, "documents"))


def scan_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence phrases and notices of every document."""
    return license_scan.scan_licenses(read_table(spark, base_dir, "documents"))


def count_tokens(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Words and greedy longest-match tokens of every document."""
    return token_counts.count_tokens(read_table(spark, base_dir, "documents"), tokenizer_text(tokenizer_dir))


def score_texts(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's log10 probability, under a model of the documents that are not held out."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    scored = lm_scoring.score_texts(docs, docs.where(~in_part("doc_id", 7, 2)), tokenizer_text(tokenizer_dir))
    return scored.withColumn("held_out", in_part("doc_id", 7, 2))


def whiten_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every usable embedding's whitened components, one row for each."""
    vectors = read_table(spark, base_dir, "embeddings").select("vec_id", "embedding")
    white = whitening.whiten(vectors, "embedding", WHITENED_COMPONENTS, VECTOR_SCALE, VECTOR_OFFSET)
    return white.select("vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error")


def similar_document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's count of shingles, the smallest id of its group of similar documents, and whether it is that one."""
    found = minmax_dedup.near_duplicates(read_table(spark, base_dir, "documents"), SIMILAR_WORDS, SIMILAR_PERCENT)
    return found.select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))

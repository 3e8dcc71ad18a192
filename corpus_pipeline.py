"""From raw documents to packed training sequences, in stages that are each written as a table.

    python corpus_pipeline.py TABLES_FOLDER OUTPUT_FOLDER

A stage takes (spark, docs, base_dir): what the stage before kept, and the folder of the other tables. All but the last
return the columns of `documents`.
"""

from __future__ import annotations

import sys
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medalla.llm import decontamination, near_dedup, packing, quality, queries
from medalla.llm.common import free_name, read_table, shared_folder


def keep_good(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drops documents that the quality classifier rejects."""
    score = free_name(docs, "score")
    scored = quality.with_quality(docs, queries.quality_model(spark, base_dir), score)
    return scored.where(F.col(score) >= queries.QUALITY_LEAST).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates, that with the smallest id."""
    return near_dedup.without_near_duplicates(docs, queries.NEAR_WORDS, queries.NEAR_DISTANCE)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drops documents that hold a passage of a benchmark item.

    Rows are told apart by id and text, so those without an id, or with the id of another text, are judged each by its own.
    """
    row = free_name(docs, "row")
    keyed = docs.withColumn(row, F.struct("doc_id", F.xxhash64("text").alias("text")))
    leaks = decontamination.benchmark_passages(keyed.select(F.col(row).alias("doc_id"), "text"), read_table(spark, base_dir, "benchmark"))
    return keyed.join(leaks.select(F.col("doc_id").alias(row)).distinct(), row, "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The place of each document's token pieces in training sequences."""
    return packing.pack_documents(docs, queries.tokenizer_text(), queries.END_TOKEN, queries.SEQUENCE_TOKENS)


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Applies all stages to `documents` and returns the last one's table.

    Each stage's table is written under `out_dir`, by default a new folder in the shared checkpoint folder, so a lost
    executor costs no earlier stage.
    """
    docs, folder = read_table(spark, base_dir, "documents"), out_dir or f"{shared_folder(spark)}/pipeline-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/stage-{number}.parquet"
        stage(spark, docs, base_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


if __name__ == "__main__":
    from medalla.session import build_session

    run(build_session(app_name="corpus pipeline"), *sys.argv[1:3]).groupBy().count().show()

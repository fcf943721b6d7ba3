"""Training-data pipeline: from raw documents to packed token sequences.

Each stage takes and returns a table of documents, stored as Parquet in between,
so that a later stage starts from files and not from a long plan.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgercast.llm import decontamination, jobs, line_dedup, near_duplicates, packing, quality
from ledgercast.llm.common import tokenizer_file, use_checkpoints
from ledgercast.sources.tables import read_table


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects. It learns from the labels that aren't held out."""
    model = quality.train_quality(docs, jobs.training_labels(spark, sf_dir))
    return docs.where(quality.quality_score("text", model) >= jobs.QUALITY_THRESHOLD)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Delete line runs that repeat earlier text; documents of which nothing is left go."""
    found = line_dedup.remove_repeated_lines(docs)
    left = found.where((F.col("removed_lines") == 0) | (F.trim(F.regexp_replace("text", r"\s+", " ")) != ""))
    changed = F.col("removed_lines") > 0
    return left.withColumn("n_chars", F.when(changed, F.length("text").cast("long")).otherwise(F.col("n_chars"))).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    return decontamination.without_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the documents' tokens into pieces and give each its place in a sequence of 2048."""
    return packing.pack_documents(docs, tokenizer_file(jobs.TOKENIZER))


STAGES = [
    ("quality classifier", keep_good_text),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``sf_dir``; their outputs stay in a new shared folder."""
    use_checkpoints(spark)
    folder = f"{spark.sparkContext.getCheckpointDir()}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

"""Turns raw documents into a training corpus, one stage after another.

Each stage takes the session, the documents that the stage before it kept, and
the folder of the other tables. All stages but the last return the columns of the
documents; the last repeats documents as the mix asks for.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from storefront.config import shared_dir
from storefront.llm import decontaminate, exact_dedup, mixing, near_dedup, quality


def select_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reject documents that are more likely poor or toxic than good."""
    return quality.drop_poor(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group with equal texts."""
    return exact_dedup.drop_exact_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_dedup.drop_near_duplicates(docs)


def remove_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reject documents that hold passages of the benchmark."""
    return decontaminate.drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or thin out documents so that each source has its share of words."""
    return mixing.mix_sources(docs)


STAGES = [
    ("quality classifier", select_quality),
    ("exact dedup", remove_copies),
    ("near dedup", remove_near_copies),
    ("benchmark decontamination", remove_benchmark),
    ("source mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents, each written as Parquet and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs

"""The text jobs over a folder of tables, each from its whole input to its report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storefront.llm import (decontaminate, exact_dedup, language_model, licenses, mixing,
                            near_dedup, near_vectors, personal_data, quality, search)

# Of the remainders of an id's check sum by 7, the one that is held out from training.
HELD_OUT = 2


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Expected grade, probability of the top grade and selection of every document."""
    documents = _table(spark, folder, "documents")
    model = quality.fit(documents, quality.label_grades(_table(spark, folder, "labels")), 3)
    return quality.grade_documents(documents, model).select(
        "row.doc_id", "expected_grade", "top_probability", "kept")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates of every document."""
    return near_dedup.near_duplicate_groups(_table(spark, folder, "documents")).drop("text_key")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document."""
    return personal_data.personal_data_report(_table(spark, folder, "documents"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of each group of equal texts."""
    return exact_dedup.mark_exact_copies(_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """What a weighted mix of the sources takes of every document."""
    return mixing.mix_report(_table(spark, folder, "documents"))


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """License statements in every document."""
    return licenses.license_report(_table(spark, folder, "documents"))


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under models of six sevenths of them."""
    check_sum = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    return language_model.score_texts(_table(spark, folder, "documents"), check_sum % 7 != HELD_OUT)


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document also occurs in the benchmark."""
    return decontaminate.benchmark_overlap(
        _table(spark, folder, "documents"), _table(spark, folder, "benchmark")).drop("text_key")


def best_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search.rank_documents(_table(spark, folder, "documents"),
                                 _table(spark, folder, "benchmark"))


def near_vectors_of_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Links and group of every embedding among those with its label."""
    return near_vectors.near_vector_groups(_table(spark, folder, "embeddings"))

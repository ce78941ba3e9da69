"""Text-preparation jobs by table folder: each takes (spark, folder) and returns a table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from memberflow.llm import (byte_pairs, decontamination, jaccard_join, licences, line_quality, personal_data,
                            simhash, toxicity, vector_codes, whitening)
from memberflow.llm.storage import documents


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of each document."""
    return line_quality.quality_verdicts(documents(spark, folder))


def benchmark_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold passages of the benchmark, with the item and the place."""
    return decontamination.contaminated(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of similar documents that each document belongs to."""
    return jaccard_join.near_duplicates(documents(spark, folder))


def fingerprint_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of each document and the group of near copies that it belongs to."""
    return simhash.fingerprint_groups(documents(spark, folder))


def whitened_components(spark: SparkSession, folder: str) -> DataFrame:
    """Uncorrelated components of the embeddings."""
    return whitening.whitened_components(spark.read.parquet(f"{folder}/embeddings.parquet"))


def compressed_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """One byte for each part of the embeddings, with the error that it leaves."""
    return vector_codes.compressed_embeddings(spark.read.parquet(f"{folder}/embeddings.parquet"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for each document, by a model trained on a part of the labels."""
    return toxicity.toxicity_scores(documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet"))


def licence_matches(spark: SparkSession, folder: str, more: DataFrame | None = None) -> DataFrame:
    """The known licence that each document is, if any; ``more`` has name and text of further licences."""
    return licences.licence_matches(documents(spark, folder), licences.known_licences(spark, more))


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in each document."""
    return personal_data.personal_data_report(documents(spark, folder))


def vocabulary() -> byte_pairs.Vocabulary:
    """The word vocabulary of the folder that ``TOKENIZER_DIR`` names."""
    return byte_pairs.Vocabulary.read(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of each document, and digests of its tokens and of the text decoded from them."""
    return byte_pairs.token_digests(documents(spark, folder), vocabulary())

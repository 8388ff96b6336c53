"""Text quality: a regression over hashed words and word pairs, by how often each occurs."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from shipflow.llm.text_classifier import score, train, training_fold, with_decision


def train_quality(spark: SparkSession, documents: DataFrame, labels: DataFrame) -> np.ndarray:
    """Weights learned from ``labels.quality``; 1 marks a text worth keeping."""
    return train(spark, documents, labels, "quality", lower=False, frequencies=True, rate=1.0, l1=0.1, l2=0.1, epochs=5)


def score_quality(spark: SparkSession, documents: DataFrame, weights: np.ndarray) -> DataFrame:
    """doc_id and score (0 to 1) of every text; an empty or null text gets the score of no evidence."""
    return score(spark, documents, weights, lower=False, frequencies=True)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a model trained on the labelled ones outside the held-out fold."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    weights = train_quality(spark, documents, training_fold(spark.read.parquet(f"{data_dir}/labels.parquet")))
    return with_decision(score_quality(spark, documents, weights), 0.5)

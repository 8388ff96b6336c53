"""Toxicity: a regression that scores a text alike whichever group of people it mentions.

Words alone would learn that a group is toxic from the attacks on it. So each training text
is also shown with its group terms swapped for others, and differing scores are penalised.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from shipflow.llm.text_classifier import score, train, training_fold, with_decision

#: Terms of one group can stand for each other in a sentence.
IDENTITY_TERMS = (
    ("women", "men"),
    ("woman", "man"),
    ("girls", "boys"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("black", "white", "asian", "latino", "indigenous"),
    ("africans", "europeans", "asians", "americans", "arabs"),
    ("gay", "straight", "lesbian", "bisexual"),
    ("transgender", "cisgender"),
    ("immigrants", "refugees", "citizens", "foreigners"),
    ("disabled", "deaf", "blind"),
)
AGREEMENT = 2.0


def train_toxicity(spark: SparkSession, documents: DataFrame, labels: DataFrame, agreement: float = AGREEMENT) -> np.ndarray:
    """Weights learned from ``labels.toxic``; ``agreement`` is the weight of equal scores under swapped terms."""
    return train(spark, documents, labels, "toxic", lower=True, frequencies=False, rate=2.0, l1=8.0, l2=0.01, epochs=8,
                 groups=IDENTITY_TERMS, agreement=agreement)


def score_toxicity(spark: SparkSession, documents: DataFrame, weights: np.ndarray) -> DataFrame:
    """doc_id and score (0 to 1) of every text; an empty or null text gets the score of no evidence."""
    return score(spark, documents, weights, lower=True, frequencies=False)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a model trained on the labelled ones outside the held-out fold."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    weights = train_toxicity(spark, documents, training_fold(spark.read.parquet(f"{data_dir}/labels.parquet")))
    return with_decision(score_toxicity(spark, documents, weights), 0.7)

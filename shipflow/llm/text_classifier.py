"""Train a word n-gram regression on labelled documents and score whole texts with it."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipflow.llm.batches import bound_batches, slices
from shipflow.llm.sampling import bounded_sample, id_class
from shipflow.llm.word_features import BUCKETS, Features, FtrlRegression, ngram_features, scores
from shipflow.llm.words import Words, hashed_words

#: Labelled rows that a model is trained on at most; more are sampled by a hash of their id.
TRAINING_ROWS = 6000
ID_FOLDS, HELD_OUT_FOLD = 3, 1


def word_ngrams(texts: pa.Array, lower: bool, frequencies: bool) -> Features:
    return ngram_features(hashed_words(texts, lower=lower, runs=True), frequencies)


def swapped(words: Words, groups: Sequence[Sequence[str]]) -> Words:
    """The same texts with each term of a group replaced by the next term of that group."""
    if not groups:
        return words
    old = hashed_words(pa.array([term for group in groups for term in group]), runs=True).hashes
    new = hashed_words(pa.array([term for group in groups for term in (*group[1:], group[0])]), runs=True).hashes
    order = np.argsort(old)
    at = np.minimum(np.searchsorted(old[order], words.hashes), len(old) - 1)
    return words._replace(hashes=np.where(old[order][at] == words.hashes, new[order][at], words.hashes))


def train(spark: SparkSession, documents: DataFrame, labels: DataFrame, label: str, *, lower: bool, frequencies: bool,
          rate: float, l1: float, l2: float, epochs: int, groups: Sequence[Sequence[str]] = (),
          agreement: float = 0.0, most: int = TRAINING_ROWS) -> np.ndarray:
    """Weights of a regression for ``label`` (0 or 1), learned from at most about ``most`` labelled documents.

    With ``groups`` of interchangeable terms, each text is also shown with its terms swapped, and a
    difference of the two scores is penalised with the strength ``agreement``. Rows with a null
    label or id are left out; without any labelled row all weights are 0.
    """
    bound_batches(documents.sparkSession)
    known = bounded_sample(labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull()).select(
        "doc_id", F.col(label).cast("int").alias("label")), "doc_id", most)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = hashed_words(batch["text"], lower=lower, runs=True)
            found = [ngram_features(words, frequencies), ngram_features(swapped(words, groups), frequencies)]
            columns = [
                pa.ListArray.from_arrays(pa.array(f.bounds, pa.int32()), pa.array(part))
                for f in found for part in (f.buckets.astype(np.int32), f.values)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["label"], *columns],
                                             names=["doc_id", "label", "buckets", "values", "other", "other_values"])

    # The sample is bounded, so it can be sent to every task instead of shuffling all texts.
    rows = documents.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(known), "doc_id")
    table = rows.select("doc_id", "label", "text").mapInArrow(
        features, "doc_id long, label int, buckets array<int>, values array<float>, other array<int>, other_values array<float>"
    ).toArrow()
    table = table.sort_by([("doc_id", "ascending"), ("label", "ascending")]).combine_chunks()
    model = FtrlRegression(rate, l1, l2)
    label_of = table["label"].to_numpy()
    columns = [table[name].chunk(0) if len(table) else [] for name in ("buckets", "values", "other", "other_values")]
    order = np.random.default_rng(0)
    for _ in range(epochs):
        for row in order.permutation(len(table)):
            buckets, values, other, other_values = (column[row].values.to_numpy() for column in columns)
            model.learn(buckets, values, label_of[row])
            if agreement and not np.array_equal(buckets, other):
                both, place = np.unique(np.concatenate((buckets, other)), return_inverse=True)
                change = np.bincount(place, np.concatenate((values, -other_values)), len(both))
                model.agree(both[change != 0], change[change != 0], agreement)
    return model.weights().astype(np.float32)


def score(spark: SparkSession, documents: DataFrame, weights: np.ndarray, *, lower: bool, frequencies: bool) -> DataFrame:
    """doc_id and the probability of label 1 for every text, in one pass without a shuffle. Null counts as empty."""
    if weights.shape != (BUCKETS,):
        raise ValueError(f"a model has {BUCKETS} weights")
    bound_batches(spark)
    sent = spark.sparkContext.broadcast(weights)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = scores(word_ngrams(batch["text"], lower, frequencies), sent.value)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found)], names=["doc_id", "score"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        scored, "doc_id long, score double")


def with_decision(scored: DataFrame, threshold: float) -> DataFrame:
    """Add whether the row was held out of training, and the label at the threshold."""
    return scored.select("doc_id", (id_class("doc_id", ID_FOLDS) == HELD_OUT_FOLD).alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))


def training_fold(labels: DataFrame) -> DataFrame:
    return labels.where(id_class("doc_id", ID_FOLDS) != HELD_OUT_FOLD)

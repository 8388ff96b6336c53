"""Hashed word n-grams of texts, and a logistic regression over them.

The regression is trained by follow-the-regularised-leader updates, which keep the weight
of a bucket at exactly zero until enough evidence speaks for it.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from shipflow.llm.words import Words, mix

BUCKET_BITS = 18
BUCKETS = 1 << BUCKET_BITS
#: The bucket that every text has, for the intercept.
CONSTANT = 0


class Features(NamedTuple):
    """Distinct buckets of several texts in a row, their values, and each text's first one and the end."""

    buckets: np.ndarray
    values: np.ndarray
    bounds: np.ndarray


def ngram_features(words: Words, frequencies: bool) -> Features:
    """Words and pairs of words of each text, hashed into buckets.

    A word that repeats the one before it counts as one and the same pair for all words.
    The value of a bucket is 1, or with ``frequencies`` grows with its share of the text's words.
    """
    hashes, bounds = words.hashes, words.bounds
    counts = np.diff(bounds)
    text = np.repeat(np.arange(len(counts), dtype=np.uint64), counts)
    same = hashes[1:] == hashes[:-1]
    pairs = np.where(same, np.uint64(7), mix(hashes[:-1] * np.uint64(3) + hashes[1:]))
    inside = text[1:] == text[:-1]
    texts = np.concatenate((np.arange(len(counts), dtype=np.uint64), text, text[1:][inside]))
    grams = np.concatenate((hashes, pairs[inside])) >> np.uint64(64 - BUCKET_BITS)
    keys = np.sort(texts << np.uint64(BUCKET_BITS) | np.concatenate((np.full(len(counts), CONSTANT, np.uint64), grams)))
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else np.zeros(0, np.int64)
    owner = (keys[first] >> np.uint64(BUCKET_BITS)).astype(np.int64)
    buckets = (keys[first] & np.uint64(BUCKETS - 1)).astype(np.int64)
    values = np.ones(len(first), np.float32)
    if frequencies:
        times = np.diff(np.append(first, len(keys)))
        values = np.sqrt(times / np.maximum(counts[owner], 1)).astype(np.float32)
        values[buckets == CONSTANT] = 1
    return Features(buckets, values, np.searchsorted(owner, np.arange(len(counts) + 1)))


def scores(features: Features, weights: np.ndarray) -> np.ndarray:
    """The probability of label 1 for each text: a sparse dot product and the logistic function."""
    sums = np.concatenate(([0.0], np.cumsum(weights[features.buckets] * features.values, dtype=np.float64)))
    return probability(sums[features.bounds[1:]] - sums[features.bounds[:-1]])


def probability(margin):
    return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


class FtrlRegression:
    """Logistic regression with per-bucket learning rates and an L1 and L2 penalty."""

    def __init__(self, rate: float = 0.3, l1: float = 1.0, l2: float = 1.0) -> None:
        self.rate, self.l1, self.l2 = rate, l1, l2
        self.pull = np.zeros(BUCKETS)
        self.squares = np.zeros(BUCKETS)

    def weights(self, buckets=slice(None)) -> np.ndarray:
        pull = self.pull[buckets]
        most = np.sign(pull) * self.l1 - pull
        return np.where(np.abs(pull) > self.l1, most / ((1 + np.sqrt(self.squares[buckets])) / self.rate + self.l2), 0)

    def step(self, buckets: np.ndarray, slope: np.ndarray) -> None:
        """Take one gradient, given for distinct buckets."""
        old = self.squares[buckets]
        new = old + slope**2
        self.pull[buckets] += slope - (np.sqrt(new) - np.sqrt(old)) / self.rate * self.weights(buckets)
        self.squares[buckets] = new

    def learn(self, buckets: np.ndarray, values: np.ndarray, label: int) -> None:
        self.step(buckets, (probability(self.weights(buckets) @ values) - label) * values)

    def agree(self, buckets: np.ndarray, values: np.ndarray, strength: float) -> None:
        """Pull the margins of two texts together; ``values`` are the first one's less the second one's."""
        self.step(buckets, strength * (self.weights(buckets) @ values) * values)

"""Importance resampling against a plain version of its formulas."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from shipflow.llm import importance
from shipflow.llm.span_checksums import span_crcs
from tests.llm.texts import documents, scrap_texts

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
TO_LOWER = {code: code + 32 for code in range(65, 91)}


def features(text: str | None, longest: int, buckets: int) -> tuple[int, list[int]]:
    words = WORD.findall((text or "").translate(TO_LOWER))
    runs = [" ".join(words[k : k + size]) for size in range(1, longest + 1) for k in range(len(words) - size + 1)]
    return len(words), [zlib.crc32(run.encode()) % buckets for run in runs]


def plain_scores(texts, target, longest, buckets):
    found = [features(text, longest, buckets) for text in texts]
    all_counts, target_counts = Counter(), Counter()
    for _, hashed in found:
        all_counts.update(hashed)
    for text in target:
        target_counts.update(features(text, longest, buckets)[1])
    s, t = sum(all_counts.values()), sum(target_counts.values())
    gains = [math.floor(1000 * math.log((target_counts[b] + 1) * (s + buckets) / ((all_counts[b] + 1) * (t + buckets)))) for b in range(buckets)]
    rows = []
    for number, (words, hashed) in enumerate(found):
        weight = sum(gains[b] for b in hashed) // len(hashed) if hashed else 0
        uniform = (int(hashlib.sha256(f"2024:{number}".encode()).hexdigest()[:8], 16) + 0.5) / 4294967296
        rows.append((number, words, len(hashed), weight, weight + math.floor(-1000 * math.log(-math.log(uniform)))))
    return rows


def test_checksums_of_short_long_and_overlapping_stretches():
    rng = np.random.default_rng(1)
    raw = rng.integers(0, 256, 300_000).astype(np.uint8)
    sizes = np.concatenate((rng.integers(1, 200, 500), [63, 64, 65, 127, 128, 129, 4096, 10_001, 270_000]))
    starts = rng.integers(0, len(raw) - sizes + 1)
    crcs = span_crcs(raw, starts, starts + sizes)
    assert crcs.tolist() == [zlib.crc32(raw[a : a + n].tobytes()) for a, n in zip(starts, sizes, strict=True)]


@pytest.mark.parametrize("longest", [1, 3])
def test_scores_and_ranks_match_the_formulas(spark, longest):
    rng = random.Random(2)
    words = ["Alpha", "beta", "γάμμα", "漢字" * 40, "x1", "Ünder", "z" * 70]
    texts = scrap_texts(60) + [" ".join(rng.choices(words, k=rng.randrange(12, 40))) for _ in range(90)]
    target = ["beta beta x1", None, "beta alpha"]
    got = importance.resemble(spark, documents(spark, texts), documents(spark, target), percent=30, longest=longest, buckets=97).collect()
    want = plain_scores(texts, target, longest, 97)
    fit = sorted((row for row in want if row[1] >= 20), key=lambda row: (-row[4], row[0]))
    ranks = {row[0]: k + 1 for k, row in enumerate(fit[: len(fit) * 30 // 100])}
    got = {row["doc_id"]: tuple(row)[1:] for row in got}
    assert got == {n: (count, weight, score, ranks.get(n)) for n, _, count, weight, score in want}
    assert len(ranks) > 10


def test_odd_rows(spark):
    long = "word " * 30
    frame = documents(spark, [long, long, long, None, ""], ids=[None, 7, 7, 8, None])
    got = importance.resemble(spark, frame, documents(spark, []), percent=100).collect()
    assert sorted((row["doc_id"] or 0, row["rank"] or 0) for row in got) == [(0, 0), (0, 0), (7, 1), (7, 2), (8, 0)]
    assert [row["score"] for row in got if row["doc_id"] is None] == [None, None]
    assert importance.resemble(spark, frame.limit(0), frame).count() == 0

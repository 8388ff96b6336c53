"""Made-up document tables for the tests."""

from __future__ import annotations

import random

#: White space of several kinds, letters of one to three bytes, and strings that vocabularies treat in special ways.
SCRAPS = [*"ab1 .,'é 　\x85\x1c\x00\n\t\r漢İ«’ ▁", "'s", "  ", " the", " é", "<|endoftext|>", "<0x0A>", "<s>", "<unk>"]


def scrap_texts(count: int, seed: int = 5) -> list[str | None]:
    rng = random.Random(seed)
    return [None, "", " ", "  ", "a "] + ["".join(rng.choices(SCRAPS, k=rng.randrange(16))) for _ in range(count)]


def documents(spark, texts, ids=None):
    """Rows of doc_id and text, beside columns whose names the operators use for their own."""
    rows = [(k if ids is None else ids[k], text, "x", 1, "y", [2]) for k, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, row string, n int, rank string, ids array<int>")

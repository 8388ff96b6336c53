"""Token alignment against a plain version that compares all byte ranges."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict
from itertools import accumulate

import pytest

from shipflow.llm import alignment
from tests.llm.texts import documents, scrap_texts


@pytest.fixture(scope="module")
def vocabularies() -> list[str]:
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def ranges(tokens: list[bytes]) -> list[tuple[int, int]]:
    ends = list(accumulate(map(len, tokens)))
    return list(zip([0, *ends], ends))


def plain_counts(texts, vocabularies):
    """The counts and digest of each text, worked out from whole texts."""
    aligner = alignment.Aligner(*vocabularies)
    counts, links, held = [], [], Counter()
    for text in texts:
        ids_a = aligner.a.tokenizer.encode(f" {text}", add_special_tokens=False).ids if text else []
        ids_b = aligner.b.model.encode(text) if text else []
        bytes_a, bytes_b = [aligner.a.token_bytes[i] for i in ids_a], [aligner.b.token_bytes[i] for i in ids_b]
        if not text or not b"".join(bytes_a) == b"".join(bytes_b) == f" {text}".encode():
            counts.append([0, 0, 0, 0])
            links.append([])
            continue
        range_a, range_b = ranges(bytes_a), ranges(bytes_b)
        groups, start = [], 0
        for end in sorted({end for _, end in range_a} & {end for _, end in range_b}):
            groups.append("|".join(",".join(str(i) for i, (first, last) in zip(ids, of_side) if start <= first and last <= end)
                                   for ids, of_side in ((ids_a, range_a), (ids_b, range_b))))
            start = end
        linked = [(i, j) for i, (a, b) in zip(ids_a, range_a) for j, (c, d) in zip(ids_b, range_b) if a < d and c < b]
        held.update(set(linked))
        links.append(linked)
        counts.append([len(ids_a), len(ids_b), len(groups), len(linked), hashlib.sha256(";".join(groups).encode()).hexdigest()])
    most = defaultdict(int)
    for (i, _), n in held.items():
        most[i] = max(most[i], n)
    return [(*row[:4], sum(held[pair] == most[pair[0]] for pair in linked), sum(held[pair] for pair in linked), row[4] if row[4:] else "")
            for row, linked in zip(counts, links, strict=True)]


def test_groups_end_where_both_sides_end():
    rng = random.Random(4)
    for chance in (0.02, 0.3, 0.9):
        for size in (1, 2, 3, 50, 700):
            ends_a = [k for k in range(1, size) if rng.random() > chance] + [size]
            ends_b = [k for k in range(1, size) if rng.random() > chance] + [size]
            sizes_a, sizes_b = alignment.aligned_groups(ends_a, ends_b)
            shared = sorted(set(ends_a) & set(ends_b))
            assert [ends_a[k - 1] for k in accumulate(sizes_a)] == shared == [ends_b[k - 1] for k in accumulate(sizes_b)]
    assert alignment.aligned_groups([], []) == ([], [])


@pytest.mark.parametrize("common", [8, alignment.COMMON_PAIRS])
def test_counts_match_the_plain_version(spark, vocabularies, monkeypatch, common):
    monkeypatch.setattr(alignment, "COMMON_PAIRS", common)
    texts = scrap_texts(400) + ["The tokens of one text, and of another: " * 30, "ununderstandable  mis-spelllings\n"]
    got = {row["doc_id"]: tuple(row)[1:] for row in alignment.alignment_counts(spark, documents(spark, texts), *vocabularies).collect()}
    assert got == dict(enumerate(plain_counts(texts, vocabularies)))


def test_groups_hold_the_ids_of_both_sides(spark, vocabularies):
    text = "Déjà vu, unquestionably"
    row = alignment.align_tokens(documents(spark, [text]), *vocabularies).first()
    aligner = alignment.Aligner(*vocabularies)
    assert b"".join(aligner.a.token_bytes[i] for i in row["ids_a"]) == b"".join(aligner.b.token_bytes[i] for i in row["ids_b"])
    assert (sum(row["sizes_a"]), sum(row["sizes_b"])) == (len(row["ids_a"]), len(row["ids_b"]))


def test_odd_rows(spark, vocabularies):
    frame = documents(spark, ["same text", "same text", None, "▁"], ids=[3, 3, None, 4])
    rows = alignment.alignment_counts(spark, frame, *vocabularies).collect()
    assert sorted((row["doc_id"] or 0, row["n_a"], row["count_sum"]) for row in rows) == [(0, 0, 0), (3, 2, 4), (3, 2, 4), (4, 0, 0)]
    assert alignment.alignment_counts(spark, frame.limit(0), *vocabularies).count() == 0

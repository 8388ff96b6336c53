"""Packed sequences against the tokenizer's own ids."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest

from shipflow.llm import packing
from shipflow.llm.spaced_tokens import SpacedTokens
from tests.llm.texts import documents, scrap_texts


@pytest.fixture(scope="module")
def vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_units_give_the_ids_of_whole_texts(name):
    tokens = SpacedTokens(os.path.join(os.environ["TOKENIZER_DIR"], name))
    texts = scrap_texts(20_000)
    ids, bounds = tokens.encode(pa.array(texts, pa.string()))
    whole = tokens.tokenizer.encode_batch_fast([text or "" for text in texts], add_special_tokens=False)
    assert [ids[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:], strict=True)] == [one.ids for one in whole]


@pytest.mark.parametrize("block", [70, packing.BLOCK_IDS])
def test_every_id_lies_in_one_piece(spark, vocabulary, monkeypatch, block):
    monkeypatch.setattr(packing, "BLOCK_IDS", block)
    texts = scrap_texts(40) + ["a longer text, " * n for n in (1, 30, 300)] + scrap_texts(40, seed=6)
    tokens = SpacedTokens(vocabulary)
    whole = [np.append(tokens.encode(pa.array([text], pa.string()))[0], 0) for text in texts]
    sequences = packing.pack(spark, documents(spark, texts).repartition(7), vocabulary, end_id=0, length=64)
    rows = sorted(sequences.collect(), key=lambda row: row["sequence_id"])
    total = sum(map(len, whole))
    assert [row["sequence_id"] for row in rows] == list(range(-(-total // 64)))
    assert all(len(row["ids"]) == 64 for row in rows[:-1])
    parts = {}
    for row in rows:
        at = 0
        for piece in row["pieces"]:
            assert piece["offset"] == at and piece["length"] > 0 and piece["doc_tokens"] == len(whole[piece["doc_id"]])
            parts.setdefault(piece["doc_id"], []).append((piece["start"], row["ids"][at : at + piece["length"]]))
            at += piece["length"]
        assert at == len(row["ids"])
    for number, ids in enumerate(whole):
        found = sorted(parts[number])
        assert [start for start, _ in found] == np.cumsum([0] + [len(part) for _, part in found])[:-1].tolist()
        assert [i for _, part in found for i in part] == ids.tolist()
    for row in packing.placed_pieces(sequences).collect():
        part = whole[row["doc_id"]][row["start"] : row["start"] + row["length"]]
        assert row["ids_crc32"] == zlib.crc32(part.astype("<u4").tobytes())


def test_only_the_last_sequence_is_padded(spark, vocabulary):
    # Sizes that are powers of two, here 4 and 1, stay as they are.
    for count, sizes in ((3, [16]), (4, [4]), (17, [16, 1]), (19, [16, 16])):
        packed = packing.pack(spark, documents(spark, [""] * count), vocabulary, end_id=5, length=16, pad_id=9)
        assert [len(row["ids"]) for row in packed.orderBy("sequence_id").collect()] == sizes


def test_odd_rows(spark, vocabulary):
    frame = documents(spark, ["a", "a", None], ids=[3, 3, None])
    pieces = packing.placed_pieces(packing.pack(spark, frame, vocabulary, end_id=0)).collect()
    assert sorted((row["doc_id"] or 0, row["length"]) for row in pieces) == [(0, 1), (3, 2), (3, 2)]
    assert packing.pack(spark, frame.limit(0), vocabulary, end_id=0).count() == 0

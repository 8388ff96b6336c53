"""Align the tokens that two vocabularies cut the same text into.

Both tokenizers cut the same bytes, so where tokens of both end at the same byte, the text falls into
groups. Most groups hold one token of each side. The end offsets of the two sides are then equal at a
fixed shift of their indexes, and runs of such groups are jumped by comparing ever longer stretches at
that shift. A group of another form is walked token by token, and changes the shift.

Within a group, tokens whose bytes overlap are linked. The number of documents that hold a linked pair of
ids says how usual the pair is. The most frequent pairs, at most ``COMMON_PAIRS`` by count, are sent to
all tasks; rarer pairs are joined by a shuffle, in which none of them can be a hot key.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipflow.llm.batches import bound_batches, slices
from shipflow.llm.components import written
from shipflow.llm.spaced_tokens import TEXT_BYTES, SpacedTokens, UnitMemory, unit_edges
from shipflow.llm.words import distinct, text_bytes

COMMON_PAIRS = 1 << 18
#: Distinct units whose alignment is remembered; each takes more memory than its ids alone.
UNITS_KEPT = 1 << 18
_ID_BITS = 20


def aligned_groups(ends_a: list[int], ends_b: list[int]) -> tuple[list[int], list[int]]:
    """How many tokens of each side every group holds, given the ascending end offsets of all tokens.

    Both sides must end at the same offset, and every token must hold a byte.
    """
    sizes_a, sizes_b = [], []
    a, b, n = 0, 0, len(ends_a)
    while a < n:
        run, width = a, 1
        while a < n and ends_a[a : a + width] == ends_b[b : b + width]:
            width = min(width, n - a)
            a, b, width = a + width, b + width, 2 * width
        while width > 1:
            width //= 2
            if a + width <= n and ends_a[a : a + width] == ends_b[b : b + width]:
                a, b = a + width, b + width
        sizes_a += [1] * (a - run)
        sizes_b += [1] * (a - run)
        if a < n:
            first_a, first_b = a, b
            while ends_a[a] != ends_b[b]:
                if ends_a[a] < ends_b[b]:
                    a += 1
                else:
                    b += 1
            a, b = a + 1, b + 1
            sizes_a.append(a - first_a)
            sizes_b.append(b - first_b)
    return sizes_a, sizes_b


class PieceTokens:
    """Token ids of units that begin with a space, under a ``sentencepiece`` model that adds that space."""

    def __init__(self, path: str) -> None:
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        pieces = [self.model.id_to_piece(k) for k in range(len(self.model))]
        #: Whether no piece holds a space behind other characters, so that units are cut alone.
        self.by_unit = not any("▁" in piece.lstrip("▁") for piece in pieces)
        self.token_bytes = [bytes([int(piece[3:5], 16)]) if self.model.is_byte(k) else piece.replace("▁", " ").encode()
                            for k, piece in enumerate(pieces)]

    def encode_units(self, units: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all units in a row, and how many each has."""
        rows = self.model.encode([unit[1:].decode() for unit in units], num_threads=1)
        return np.array([i for row in rows for i in row], np.int64), np.array([len(row) for row in rows], np.int64)


class Aligned(NamedTuple):
    """Ids of both sides and group sizes of several texts in a row, each with the number that belongs to each text."""

    ids_a: np.ndarray
    ids_b: np.ndarray
    sizes_a: np.ndarray
    sizes_b: np.ndarray
    counts: list[np.ndarray]


class Aligner:
    """Both vocabularies with the units whose alignment is known.

    ``path_a`` is a byte-level vocabulary of the ``tokenizers`` library, ``path_b`` a ``sentencepiece`` model.
    """

    def __init__(self, path_a: str, path_b: str) -> None:
        self.a, self.b = SpacedTokens(path_a, plain=True), PieceTokens(path_b)
        self.by_unit = self.a.by_unit and self.b.by_unit
        self.lengths_a, self.lengths_b = (np.array([len(token) for token in side.token_bytes]) for side in (self.a, self.b))
        self.memory = UnitMemory(5, UNITS_KEPT)

    def _learn(self, units: list[bytes]) -> list[tuple[np.ndarray, np.ndarray]]:
        sides = [side.encode_units(units) for side in (self.a, self.b)]
        whole = np.ones(len(units), bool)
        for side, (ids, sizes) in zip((self.a, self.b), sides, strict=True):
            if b"".join([side.token_bytes[i] for i in ids.tolist()]) != b"".join(units):
                ends = np.cumsum(sizes).tolist()
                for k, unit in enumerate(units):
                    whole[k] &= b"".join([side.token_bytes[i] for i in ids[ends[k] - sizes[k] : ends[k]].tolist()]) == unit
        sides = [(ids[np.repeat(whole, sizes)], np.where(whole, sizes, 0)) for ids, sizes in sides]
        ends_a, ends_b = np.cumsum(self.lengths_a[sides[0][0]]), np.cumsum(self.lengths_b[sides[1][0]])
        groups = [np.array(sizes, np.int64) for sizes in aligned_groups(ends_a.tolist(), ends_b.tolist())]
        # Both sides end where a unit does, so each group lies in one unit.
        upto = np.searchsorted(np.cumsum(groups[0]), np.cumsum(sides[0][1]), "right")
        counts = np.diff(upto, prepend=0)
        return [*sides, (groups[0], counts), (groups[1], counts), (np.zeros((~whole).sum(), np.int64), (~whole).astype(np.int64))]

    def align(self, texts: pa.Array) -> Aligned:
        """Align texts that begin with a space. A text that a side does not give back byte by byte has no tokens."""
        raw, bounds = text_bytes(texts)
        edges = unit_edges(raw, bounds) if self.by_unit else np.unique(bounds)
        rows = self.memory.find(raw, edges, self._learn)
        first = np.searchsorted(edges, bounds)
        broken = np.concatenate(([0], np.cumsum(self.memory.sizes(4, rows))))[first]
        if broken[-1]:
            keep = np.repeat(np.diff(broken) == 0, np.diff(first))
            first = np.concatenate(([0], np.cumsum(keep)))[first]
            rows = rows[keep]
        counts = [np.diff(np.concatenate(([0], np.cumsum(self.memory.sizes(k, rows))))[first]) for k in range(4)]
        return Aligned(*[self.memory.take(k, rows) for k in range(4)], counts)


_aligners: dict[tuple[str, str], Aligner] = {}


def _aligner(path_a: str, path_b: str) -> Aligner:
    if (path_a, path_b) not in _aligners:
        _aligners[path_a, path_b] = Aligner(path_a, path_b)
    return _aligners[path_a, path_b]


def align_tokens(documents: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """Token ids of each text under both vocabularies, and the sizes of the groups they form.

    The text is read with a space in front. Returns doc_id, ids_a, ids_b, sizes_a and sizes_b; group k holds the
    next ``sizes_a[k]`` ids of one side and ``sizes_b[k]`` of the other. Null and empty texts, and texts that a
    vocabulary does not give back byte by byte, have empty lists. Null and repeated ids stay as they are. Only
    ``doc_id`` and ``text`` are read.
    """
    bound_batches(documents.sparkSession)
    names = ("ids_a", "ids_b", "sizes_a", "sizes_b")

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches, "text", TEXT_BYTES):
            found = _aligner(path_a, path_b).align(piece["text"])
            lists = [pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(n))), pa.int32()), pa.array(values, pa.int32()))
                     for values, n in zip(found[:4], found.counts, strict=True)]
            yield pa.RecordBatch.from_arrays([piece["doc_id"], *lists], names=["doc_id", *names])

    text = F.col("text").cast("string")
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.when(text != "", F.concat(F.lit(" "), text)).alias("text")).mapInArrow(
        aligned, "doc_id long, " + ", ".join(f"{name} array<int>" for name in names))


def linked_tokens(ids_a: np.ndarray, ids_b: np.ndarray, lengths_a: np.ndarray, lengths_b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All pairs of tokens whose bytes overlap, as places in ``ids_a`` and ``ids_b``, and the byte after each overlap."""
    ends_a, ends_b = np.cumsum(lengths_a[ids_a], dtype=np.int64), np.cumsum(lengths_b[ids_b], dtype=np.int64)
    ended = np.zeros((ends_a[-1] if len(ends_a) else 0) + 1, np.uint8)
    ended[ends_a] = 1
    ended[ends_b] |= 2
    ends = np.flatnonzero(ended)  # each overlap ends with one of its tokens
    sides = ended[ends]
    return np.cumsum(sides & 1) - (sides & 1), np.cumsum(sides >> 1) - (sides >> 1), ends


def group_texts(found: Aligned, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The groups of each text written as ``a1,a2|b1;a3|b2``, as bytes in a row, and where each text ends.

    A further character follows each text. ``most`` is above every id.
    """
    digits = len(str(most))
    written_ids = np.array([str(k).encode() for k in range(most)], f"S{digits + 1}")
    table = written_ids.view(np.uint8).reshape(most, digits + 1)
    sizes = np.char.str_len(written_ids)
    upto_a, upto_b = np.cumsum(found.sizes_a), np.cumsum(found.sizes_b)
    ids = np.empty(len(found.ids_a) + len(found.ids_b), np.int64)
    ids[np.arange(len(found.ids_a)) + np.repeat(upto_b - found.sizes_b, found.sizes_a)] = found.ids_a
    ids[np.arange(len(found.ids_b)) + np.repeat(upto_a, found.sizes_b)] = found.ids_b
    letters, size = table[ids], sizes[ids]
    behind = np.full(len(ids), ord(","), np.uint8)
    behind[upto_a + upto_b - found.sizes_b - 1] = ord("|")
    behind[upto_a + upto_b - 1] = ord(";")
    letters[np.arange(len(ids)), size] = behind
    ends = np.concatenate(([0], np.cumsum(size + 1)))
    return letters[np.arange(digits + 1) <= size[:, None]], ends[np.cumsum(found.counts[0] + found.counts[1])]


def _measured(lengths_a: np.ndarray, lengths_b: np.ndarray):
    """Counts, the digest of the groups, and the distinct linked id pairs of each text with their numbers."""

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, row = TaskContext.get().partitionId(), 0
        for batch in batches:
            columns = [batch[name] for name in ("ids_a", "ids_b", "sizes_a", "sizes_b")]
            found = Aligned(*[column.flatten().to_numpy() for column in columns], [column.value_lengths().to_numpy() for column in columns])
            letters, ends = group_texts(found, max(len(lengths_a), len(lengths_b)))
            digests = [hashlib.sha256(letters[a : b - 1]).hexdigest() if b > a else ""
                       for a, b in zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True)]
            at_a, at_b, _ = linked_tokens(found.ids_a, found.ids_b, lengths_a, lengths_b)
            owner = np.repeat(np.arange(len(batch)), found.counts[0])[at_a]
            keys = owner.astype(np.uint64) << np.uint64(2 * _ID_BITS) | found.ids_a[at_a].astype(np.uint64) << np.uint64(_ID_BITS) | (
                found.ids_b[at_b].astype(np.uint64))
            keys.sort()
            once = distinct(keys)
            times = np.diff(np.searchsorted(keys, once), append=len(keys))
            bounds = pa.array(np.searchsorted(once >> np.uint64(2 * _ID_BITS), np.arange(len(batch) + 1)), pa.int32())
            pairs = (once & np.uint64((1 << 2 * _ID_BITS) - 1)).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array((task << 33) + row + np.arange(len(batch))), batch["doc_id"],
                 *[pa.array(n, pa.int64()) for n in found.counts[:3]], pa.array(np.bincount(owner, minlength=len(batch))),
                 pa.array(digests), pa.ListArray.from_arrays(bounds, pa.array(pairs)), pa.ListArray.from_arrays(bounds, pa.array(times, pa.int32()))],
                names=["row", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "times"])
            row += len(batch)

    return measured


def alignment_counts(spark: SparkSession, documents: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """How the tokens of each text align, and how usual its links are over all documents.

    Returns per row doc_id, n_a, n_b, n_groups, n_links, n_best (links that join their first id to a partner
    with which it is linked in most documents), count_sum (over all links, the documents that hold the same
    pair of ids linked) and groups_sha256. Rows without tokens have zeros and an empty digest.
    """
    lengths = [np.array([len(token) for token in side.token_bytes], np.uint16) for side in (SpacedTokens(path_a), PieceTokens(path_b))]
    measured = written(spark, align_tokens(documents, path_a, path_b).mapInArrow(
        _measured(*lengths), "row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
                                   "pairs array<long>, times array<int>"), "alignments")
    pairs = written(spark, measured.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n")), "id-pairs")
    first = F.shiftright("pair", _ID_BITS)
    best = pairs.groupBy(first.alias("id")).agg(F.max("n").alias("most"))  # one row per id of the vocabulary
    known = pairs.join(F.broadcast(best), first == F.col("id")).select("pair", "n", (F.col("n") == F.col("most")).alias("is_best"))

    # At most COMMON_PAIRS pairs can each make up this share of all rows.
    rows = pairs.agg(F.sum("n")).first()[0] or 0
    is_common = F.col("n") * COMMON_PAIRS >= rows
    links = measured.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select(
        "row", F.col("link.pairs").alias("pair"), F.col("link.times").alias("times"))
    common = F.broadcast(known.where(is_common))
    sums = [F.sum(F.when(F.col("is_best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("n")).alias("count_sum")]
    counted = links.join(common, "pair").groupBy("row").agg(*sums).unionByName(
        links.join(common, "pair", "left_anti").join(known.where(~is_common), "pair").groupBy("row").agg(*sums))
    counted = counted.groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return measured.drop("pairs", "times").join(counted, "row", "left").na.fill(0, ["n_best", "count_sum"]).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def aligned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How byte-level and piece tokens of all documents align."""
    folder = os.environ["TOKENIZER_DIR"]
    return alignment_counts(spark, spark.read.parquet(f"{data_dir}/documents.parquet"),
                            os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))

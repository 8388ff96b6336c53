"""Pack documents into training sequences of one length: concatenate all token ids and cut.

1. Each task tokenizes its documents and writes their ids in blocks, with each block's place in the
   task's own stream of ids.
2. The tasks' totals, one number each, are summed in order; that gives every block its global place.
3. Each block is cut at the multiples of the sequence length. Sequences that lie inside a block are
   whole at once. The two that may reach over its ends are kept as boundary records, which are the
   only ids that are shuffled, and put together by sequence number.

Documents keep the order in which the table is read, so texts are never shuffled or sorted.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shipflow.llm.batches import bound_batches, slices
from shipflow.llm.spaced_tokens import TEXT_BYTES, SpacedTokens
from shipflow.session import new_work_dir

LENGTH = 1024
#: Ids of a block; a longer document is spread over several.
BLOCK_IDS = 1 << 16
GROUP_BYTES = 8 << 20
_PIECES = "array<struct<offset:int,length:int,doc_id:long,start:long,doc_tokens:long,ids_crc32:long>>"

_tokenizers: dict[str, SpacedTokens] = {}


def _tokenizer(path: str) -> SpacedTokens:
    """One tokenizer per process, so that later tasks find the units of earlier ones."""
    if path not in _tokenizers:
        _tokenizers[path] = SpacedTokens(path)
    return _tokenizers[path]


def token_blocks(documents: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """The ids of whole documents in blocks, each with its task and its place in the task's ids.

    For every piece of a document in the block: doc_ids, starts (the document's ids before it), sizes
    and doc_tokens.
    """

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task, place = _tokenizer(tokenizer), TaskContext.get().partitionId(), 0
        for piece in slices(batches, "text", TEXT_BYTES):
            coded, bounds = encoder.encode(piece["text"])
            ids = np.insert(coded, bounds[1:], end_id).astype(np.int32)
            ends = bounds[1:] + np.arange(1, len(piece) + 1)
            cuts = np.union1d(ends, np.arange(BLOCK_IDS, len(ids), BLOCK_IDS))
            begins = np.concatenate(([0], cuts[:-1]))
            owner = np.searchsorted(ends, begins, "right")
            sizes = np.diff(ends, prepend=0)
            columns = [piece["doc_id"].take(pa.array(owner)), pa.array(begins - (ends - sizes)[owner]),
                       pa.array(cuts - begins), pa.array(sizes[owner])]
            for at in range(0, len(ids), BLOCK_IDS):
                upto = min(at + BLOCK_IDS, len(ids))
                a, b = np.searchsorted(begins, [at, upto])
                lists = [pa.ListArray.from_arrays(pa.array([0, b - a], pa.int32()), column.slice(a, b - a)) for column in columns]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([task], pa.int32()), pa.array([place + at]), pa.array([upto - at]), *lists,
                     pa.array([ids[at:upto].astype("<i4").tobytes()], pa.binary())],
                    names=["task", "place", "n", "doc_ids", "starts", "sizes", "doc_tokens", "ids"])
            place += len(ids)

    return documents.mapInArrow(blocks, "task int, place long, n long, doc_ids array<long>, starts array<long>, "
                                        "sizes array<long>, doc_tokens array<long>, ids binary")


def _cut(length: int, whole: bool):
    """Cut blocks at the multiples of ``length``; give the whole sequences or the boundary records."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                first = batch["first"][k].as_py()
                ids = np.frombuffer(batch["ids"][k].as_buffer(), "<i4")
                doc_ids = batch["doc_ids"][k].values
                starts, sizes, totals = (batch[name][k].values.to_numpy() for name in ("starts", "sizes", "doc_tokens"))
                ends = np.cumsum(sizes)
                edges = np.concatenate(([0], np.arange(length - first % length, len(ids), length), [len(ids)]))
                cuts = np.union1d(ends, edges[1:])
                begins = np.concatenate(([0], cuts[:-1]))
                owner = np.searchsorted(ends, begins, "right")
                crcs = [zlib.crc32(ids[a:b]) for a, b in zip(begins.tolist(), cuts.tolist(), strict=True)]
                pieces = pa.StructArray.from_arrays(
                    [pa.array((first + begins) % length, pa.int32()), pa.array(cuts - begins, pa.int32()), doc_ids.take(pa.array(owner)),
                     pa.array(starts[owner] + begins - (ends - sizes)[owner]), pa.array(totals[owner]),
                     pa.array(crcs, pa.int64())],
                    names=["offset", "length", "doc_id", "start", "doc_tokens", "ids_crc32"])
                yield pa.RecordBatch.from_arrays(
                    [pa.array((first + edges[:-1]) // length), pa.array((first + edges[:-1]) % length, pa.int32()),
                     pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(ids)),
                     pa.ListArray.from_arrays(pa.array(np.searchsorted(begins, edges), pa.int32()), pieces)],
                    names=["sequence_id", "offset", "ids", "pieces"]).filter(pa.array((np.diff(edges) == length) == whole))

    return cut


def pack(spark: SparkSession, documents: DataFrame, tokenizer: str, end_id: int, length: int = LENGTH,
         pad_id: int | None = None) -> DataFrame:
    """Sequences of ``length`` token ids that hold every document once, with ``end_id`` behind each.

    ``tokenizer`` is a vocabulary file of the ``tokenizers`` library that every executor can open. Returns
    sequence_id, ids and pieces: the parts of documents in the sequence, each with its offset there, its
    length, doc_id, start (the document's ids before it), doc_tokens (all ids of the document, the end id
    included) and ids_crc32 (the CRC-32 of its ids as little-endian 32-bit integers). Only the last sequence can be shorter. With ``pad_id`` it is filled up, unless its size is a
    power of two, which trainers take as it is.

    Null and empty texts hold only the end id. Rows with a null or repeated id are packed like any other. An
    empty table gives no sequences. Only ``doc_id`` and ``text`` are read.
    """
    bound_batches(spark)
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    path = new_work_dir(spark, "token-blocks")
    # Rows are large and are read a row group at a time, so pages and groups are kept small.
    token_blocks(texts, tokenizer, end_id).write.options(
        **{"parquet.page.size.row.check.min": 1, "parquet.block.size": GROUP_BYTES}).parquet(path)
    blocks = spark.read.parquet(path)
    totals = blocks.groupBy("task").agg(F.sum("n").alias("n"))  # one row per task
    before = totals.select("task", (F.sum("n").over(Window.orderBy("task")) - F.col("n")).alias("before"))
    placed = blocks.join(F.broadcast(before), "task").withColumn("first", F.col("before") + F.col("place"))
    placed = placed.select("first", "doc_ids", "starts", "sizes", "doc_tokens", "ids")
    schema = f"sequence_id long, offset int, ids array<int>, pieces {_PIECES}"
    parts = placed.mapInArrow(_cut(length, whole=False), schema).groupBy("sequence_id").agg(
        F.array_sort(F.collect_list(F.struct("offset", "ids", "pieces"))).alias("parts"))
    joined = parts.select("sequence_id", F.flatten("parts.ids").alias("ids"), F.flatten("parts.pieces").alias("pieces"))
    if pad_id is not None:
        size = F.size("ids")
        padding = F.array_repeat(F.lit(pad_id), F.when(size.bitwiseAND(size - 1) == 0, 0).otherwise(length - size))
        joined = joined.withColumn("ids", F.concat("ids", padding))
    return placed.mapInArrow(_cut(length, whole=True), schema).drop("offset").unionByName(joined)


def placed_pieces(sequences: DataFrame) -> DataFrame:
    """Where each piece of each document lies: one row for each piece of the packed sequences."""
    pieces = sequences.select("sequence_id", F.explode("pieces").alias("piece"))
    wide = [F.col(f"piece.{name}").cast("long").alias(name) for name in ("doc_id", "start", "length", "ids_crc32", "doc_tokens")]
    return pieces.select(*wide, "sequence_id", F.col("piece.offset").cast("long").alias("offset"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each part of each document lies when all documents are packed into sequences of 1,024 ids."""
    return placed_pieces(pack(spark, spark.read.parquet(f"{data_dir}/documents.parquet"),
                              os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id=0))

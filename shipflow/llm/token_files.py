"""Token files: documents as compressed token ids, written and read by Spark.

A token file is a Parquet folder whose rows are blocks of whole documents in ascending
document order. Each block holds its documents' numbers, their token counts and the
coded ids (:mod:`shipflow.llm.token_codec`), so any block can be read on its own.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shipflow.llm.batches import bound_batches, slices
from shipflow.llm.token_codec import decode_ids, encode_ids
from shipflow.llm.word_tokens import WordTokens
from shipflow.session import new_work_dir

#: Ids gathered before a block is closed. A longer document makes a longer block.
BLOCK_IDS = 1 << 20
BLOCK_SCHEMA = "part int, part_start long, doc_ids array<long>, sizes array<long>, n_tokens long, ids binary"

_tokenizers: dict[str, WordTokens] = {}


def _tokenizer(path: str) -> WordTokens:
    if path not in _tokenizers:
        _tokenizers[path] = WordTokens(path)
    return _tokenizers[path]


def write_token_file(documents: DataFrame, path: str, tokenizer: str, end_id: int,
                     id_column: str = "doc_id", text_column: str = "text") -> None:
    """Tokenize whole texts and write them to ``path`` in ascending document order.

    ``tokenizer`` is a vocabulary file of the ``tokenizers`` library that every executor
    can open. ``end_id`` is appended to each document; null and empty texts hold only it.
    Rows with a null id sort first. Other columns are ignored.
    """

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, done = _tokenizer(tokenizer), TaskContext.get().partitionId(), 0
        docs, sizes, ids, held = [], [], [], 0

        def block() -> pa.RecordBatch:
            numbers, counts = pa.concat_arrays(docs), np.concatenate(sizes)
            row = {"part": [part], "part_start": [done], "doc_ids": [numbers], "sizes": [counts],
                   "n_tokens": [held], "ids": [encode_ids(np.concatenate(ids))]}
            return pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([done], pa.int64()),
                 pa.ListArray.from_arrays(pa.array([0, len(numbers)], pa.int32()), numbers),
                 pa.ListArray.from_arrays(pa.array([0, len(counts)], pa.int32()), pa.array(counts, pa.int64())),
                 pa.array([held], pa.int64()), pa.array(row["ids"], pa.binary())],
                names=list(row))

        for piece in slices(batches, "text"):
            coded, bounds = encoder.encode(piece["text"])
            whole = np.insert(coded, bounds[1:], end_id)
            docs.append(piece["id"])
            sizes.append(np.diff(bounds) + 1)
            ids.append(whole)
            held += len(whole)
            if held >= BLOCK_IDS:
                yield block()
                done, docs, sizes, ids, held = done + held, [], [], [], 0
        if docs:
            yield block()

    bound_batches(documents.sparkSession)
    ordered = (documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
               .repartitionByRange("id").sortWithinPartitions("id"))
    ordered.mapInArrow(blocks, BLOCK_SCHEMA).write.parquet(path)


def _map_documents(spark: SparkSession, path: str, of_document: Callable[[np.ndarray], object],
                   name: str, kind: str) -> DataFrame:
    """One row per document of a token file, with ``of_document(ids)`` as column ``name``."""
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    # One row per written partition: where its first document starts in the whole file.
    parts = (blocks.groupBy("part").agg(F.sum("n_tokens").alias("n"))
             .select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before")))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                ids = decode_ids(batch["ids"][k].as_py())
                counts = batch["sizes"][k].values.to_numpy()
                ends = np.cumsum(counts)
                values = [of_document(ids[a:b]) for a, b in zip(ends - counts, ends, strict=True)]
                start = ends - counts + batch["start"][k].as_py()
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_ids"][k].values, pa.array(start, pa.int64()), pa.array(counts, pa.int64()),
                     pa.array(values, pa.list_(pa.int32()) if kind == "array<int>" else pa.int64())],
                    names=["doc_id", "start", "n_tokens", name])

    placed = blocks.join(F.broadcast(parts), "part").select(
        (F.col("before") + F.col("part_start")).alias("start"), "doc_ids", "sizes", "ids")
    return placed.mapInArrow(rows, f"doc_id long, start long, n_tokens long, {name} {kind}")


def read_token_file(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a token file: doc_id, start (ids of all documents before it), n_tokens, ids."""
    return _map_documents(spark, path, lambda ids: ids.astype(np.int32), "ids", "array<int>")


def token_checksums(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a token file with the CRC-32 of their ids as little-endian 32-bit integers."""
    return _map_documents(spark, path, lambda ids: zlib.crc32(ids.astype("<u4").tobytes()), "ids_crc32", "long")


def tokenized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as a token file, read it back, and list each document's place and checksum."""
    path = new_work_dir(spark, "token-file")
    write_token_file(spark.read.parquet(f"{data_dir}/documents.parquet"), path,
                     os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=2)
    return token_checksums(spark, path)

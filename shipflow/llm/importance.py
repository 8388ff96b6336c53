"""Draw documents that resemble a target set: importance resampling on hashed word features.

The features of a text are its runs of up to ``longest`` successive words, each hashed to one of
``buckets`` by the CRC-32 of its bytes. A bucket gains by how much more frequent it is in the target
than in all documents. A document's weight is the mean gain of its features, and adding noise from
a Gumbel distribution to the weights makes the highest scores a weighted sample without replacement.

Both passes over the texts are narrow. Between them only one count per bucket leaves the tasks, and
the ranking moves ids and scores alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shipflow.llm.batches import bound_batches, slices
from shipflow.llm.components import written
from shipflow.llm.span_checksums import span_crcs
from shipflow.llm.words import text_bytes

BUCKETS = 10_000
PERCENT = 10
LEAST_WORDS = 20

_BYTES = np.arange(256, dtype=np.uint8)
_LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + np.uint8(32), _BYTES)
#: Digits, letters and everything beyond ASCII.
_IN_WORD = ((_BYTES >= 48) & (_BYTES <= 57)) | ((_LOWER >= 97) & (_LOWER <= 122)) | (_BYTES >= 128)


class Features(NamedTuple):
    """Buckets of the features of several texts, text by text, with the features and words of each text."""

    buckets: np.ndarray
    counts: np.ndarray
    words: np.ndarray


def hashed_features(texts: pa.Array, longest: int = 1, buckets: int = BUCKETS) -> Features:
    """The features of each text. A to Z count as a to z; words are joined by one space; null has no words."""
    raw, bounds = text_bytes(texts)
    inside = _IN_WORD[raw]
    edge = np.ones(len(raw) + 1, bool)
    np.not_equal(inside[1:], inside[:-1], out=edge[1:-1])
    edge[bounds] = True
    edges = np.flatnonzero(edge)
    word = inside[edges[:-1]]
    starts, ends = edges[:-1][word], edges[1:][word]
    first = np.searchsorted(starts, bounds)
    words = np.diff(first)
    lowered = _LOWER[raw]
    if longest > 1:  # put the words in a row with one space behind each
        sizes = ends - starts + 1
        upto = np.cumsum(sizes)
        row = np.full(upto[-1] if len(upto) else 0, 32, np.uint8)
        letters = np.ones(len(row), bool)
        letters[upto - 1] = False
        row[letters] = lowered[inside]
        lowered, starts, ends = row, upto - sizes, upto - 1
    found, owners = [], []
    owner = np.repeat(np.arange(len(words)), words)
    for size in range(1, min(longest, len(starts)) + 1):
        whole = owner[: len(starts) - size + 1] == owner[size - 1 :]
        found.append(span_crcs(lowered, starts[: len(whole)][whole], ends[size - 1 :][whole]) % np.uint32(buckets))
        owners.append(owner[: len(whole)][whole])
    if not found:
        return Features(np.zeros(0, np.int64), np.zeros(len(words), np.int64), words)
    of_text = np.concatenate(owners)
    order = np.argsort(of_text, kind="stable") if longest > 1 else slice(None)
    return Features(np.concatenate(found)[order].astype(np.int64), np.bincount(of_text, minlength=len(words)), words)


def bucket_counts(texts: DataFrame, longest: int = 1, buckets: int = BUCKETS) -> DataFrame:
    """How often each bucket occurs in the column ``text``: bucket and n, for buckets that occur."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for piece in slices(batches, "text"):
            total += np.bincount(hashed_features(piece["text"], longest, buckets).buckets, minlength=buckets)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], names=["bucket", "n"])

    return texts.select("text").mapInArrow(counted, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))


def bucket_gains(documents: DataFrame, target: DataFrame, longest: int = 1, buckets: int = BUCKETS) -> np.ndarray:
    """1000 times the log of how much more frequent each bucket is in the target, smoothed by one and floored."""
    spark = documents.sparkSession
    both = spark.range(buckets).select(F.col("id").alias("bucket"))
    for name, texts in (("s", documents), ("t", target)):
        both = both.join(bucket_counts(texts, longest, buckets).withColumnRenamed("n", name), "bucket", "left")
    # One row per bucket, whatever the size of the tables.
    rows = both.na.fill(0).orderBy("bucket").select("s", "t").collect()
    all_s, all_t = sum(row["s"] for row in rows), sum(row["t"] for row in rows)
    ratio = [(row["t"] + 1) * (all_s + buckets) / ((row["s"] + 1) * (all_t + buckets)) for row in rows]
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def weighted(documents: DataFrame, gains: np.ndarray, longest: int = 1) -> DataFrame:
    """n_features, n_words and weight (the floored mean gain, 0 without features) of each row, with its doc_id."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches, "text"):
            found = hashed_features(piece["text"], longest, len(gains))
            sums = np.concatenate(([0], np.cumsum(gains[found.buckets])))
            ends = np.cumsum(found.counts)
            weight = (sums[ends] - sums[ends - found.counts]) // np.maximum(found.counts, 1)
            yield pa.RecordBatch.from_arrays(
                [piece["doc_id"], pa.array(found.counts), pa.array(found.words), pa.array(weight)],
                names=["doc_id", "n_features", "n_words", "weight"])

    return documents.select("doc_id", "text").mapInArrow(weigh, "doc_id long, n_features long, n_words long, weight long")


def ranked(spark: SparkSession, rows: DataFrame, *order) -> DataFrame:
    """Number the rows from 1 in the given order as ``rank``, sorted in ranges so that no task takes them all."""
    placed = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id())
    placed = written(spark, placed, "ranges").withColumn("range", F.shiftright("place", 33))
    sizes = placed.groupBy("range").agg(F.count("*").alias("n"))  # one row per range
    before = sizes.select("range", (F.sum("n").over(Window.orderBy("range")) - F.col("n")).alias("before"))
    within = F.col("place").bitwiseAND(F.lit((1 << 33) - 1))
    return placed.join(F.broadcast(before), "range").withColumn("rank", F.col("before") + within + 1).drop("range", "place", "before")


def resemble(spark: SparkSession, documents: DataFrame, target: DataFrame, percent: int = PERCENT,
             least_words: int = LEAST_WORDS, longest: int = 1, buckets: int = BUCKETS, seed: int = 2024) -> DataFrame:
    """Draw ``percent`` per cent of the documents of at least ``least_words`` words, by likeness to the target texts.

    Returns every row's doc_id, n_features, weight, score and rank (1 for the highest score, null if not
    drawn); equal scores go by the smaller id. Short, empty and null texts are never drawn, and a null text
    weighs 0. A row with a null id has no score and is not drawn. Rows that repeat an id take part one by one
    with the same noise. An empty target weighs all words by their rareness. Only ``doc_id`` and ``text`` of
    the documents and ``text`` of the target are read.
    """
    bound_batches(spark)
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    gains = bucket_gains(documents, target.select(F.col("text").cast("string").alias("text")), longest, buckets)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / float(1 << 32)
    noise = F.floor(-1000 * F.log(-F.log(uniform)))
    scored = written(spark, weighted(documents, gains, longest).withColumn("score", F.col("weight") + noise), "scores")
    fit = (F.col("n_words") >= least_words) & F.col("score").isNotNull()
    drawn = scored.where(fit).count() * percent // 100
    order = ranked(spark, scored.where(fit), F.col("score").desc(), F.col("doc_id"))
    order = order.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    rest = scored.where(~fit).withColumn("rank", F.lit(None).cast("long"))
    return order.unionByName(rest).select("doc_id", "n_features", "weight", "score", "rank")


def documents_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of the documents, drawn by how much their words resemble the benchmark's."""
    return resemble(spark, spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))

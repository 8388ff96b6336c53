"""Repeated passages: find sentences and lines that occur before, and cut them out.

A unit is a whole line, or a sentence of a line; both are compared. Its words are compared without regard to the
case of A to Z and to white space. Sentences of fewer than ``min_words`` words inside a line
recur by chance and are left alone; a whole line counts whatever its length. Of equal units, the one in the smallest document, and there the first,
stays; the others are reported with their place in the original text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shipflow.llm.batches import bound_batches, slices
from shipflow.llm.components import written
from shipflow.llm.words import hashed_words, mix, text_bytes

MIN_WORDS = 6
_TURN = 0xD6E8FEB86659FD93


def text_units(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Each unit's text number, first byte, end, number of words, 64-bit digest, and whether it is a whole line."""
    raw, _ = text_bytes(texts)
    words = hashed_words(texts)
    n = len(words.hashes)
    if not n:
        none = np.zeros(0, np.int64)
        return none, none, none, none, np.zeros(0, np.uint64), np.zeros(0, bool)
    line_end = np.zeros(n, bool)
    lines = np.flatnonzero(raw == ord("\n"))
    before = np.searchsorted(words.starts, lines) - 1
    line_end[before[before >= 0]] = True
    line_end[words.bounds[1:][np.diff(words.bounds) > 0] - 1] = True
    final = raw[words.ends - 1]
    sentences = _spans(words.hashes, line_end | (final == ord(".")) | (final == ord("!")) | (final == ord("?")))
    lines = _spans(words.hashes, line_end)
    whole = line_end[sentences[1]] & line_end[sentences[0] - 1]  # the last word of all ends a line too
    # A line of one sentence is one unit.
    longer = ~np.isin(lines[0], sentences[0][whole])
    first, end, digest = (np.concatenate((x, y[longer])) for x, y in zip(sentences, lines, strict=True))
    whole = np.concatenate((whole, np.ones(int(longer.sum()), bool)))
    text = np.searchsorted(words.bounds, first, "right") - 1
    return text, words.starts[first], words.ends[end], end - first + 1, digest, whole


def _spans(hashes: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, last word and digest of each run of words that ends where ``last`` is set."""
    end = np.flatnonzero(last)
    first = np.concatenate(([0], end[:-1] + 1))
    place = np.arange(len(hashes)) - np.repeat(first, end - first + 1)
    power = np.full(int(place.max()) + 1, _TURN, np.uint64)
    power[0] = 1
    return first, end, mix(np.add.reduceat(hashes * np.cumprod(power)[place], first))


def _units(min_words: int):
    def units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            text, start, end, size, digest, whole = text_units(batch["text"])
            raw, bounds = text_bytes(batch["text"])
            # Places are told in characters: bytes that do not continue one.
            characters = np.concatenate(([0], np.cumsum((raw & 0xC0) != 0x80)))
            kept = np.flatnonzero(whole | (size >= min_words))
            text, start, end, size, digest = (x[kept] for x in (text, start, end, size, digest))
            base = characters[bounds[text]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(digest.view(np.int64)), *(batch[name].take(pa.array(text)) for name in ("doc_id", "text_hash", "row")),
                 pa.array((characters[start] - base).astype(np.int32)), pa.array((characters[end] - base).astype(np.int32)),
                 pa.array(size.astype(np.int32))], names=["digest", "doc_id", "text_hash", "row", "start", "end", "n_words"])
    return units


def repeated_units(spark: SparkSession, documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Every unit that repeats an earlier one: doc_id, start, end (characters), n_words, first_doc_id, first_start.

    ``text_hash`` tells rows of one id with different texts apart. Of rows equal in id and text, each but one
    repeats the other's units; ``own_copy`` marks these. Null and empty texts have no units; rows with a
    null id are left out. Counting combines equal
    units before the shuffle, so a unit that most documents share is no burden for one task.
    """
    bound_batches(spark)
    texts = documents.where("doc_id is not null").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
        F.xxhash64(F.col("text").cast("string")).alias("text_hash"), F.monotonically_increasing_id().alias("row"))
    units = written(spark, texts.mapInArrow(_units(min_words), "digest long, doc_id long, text_hash long, row long, start int, end int, n_words int"), "units")
    repeated = units.groupBy("digest").agg(
        F.count("*").alias("n"), F.min(F.struct("doc_id", "start", "text_hash", "row")).alias("first")).where("n > 1").select("digest", "first")
    same_place = "doc_id = first.doc_id and start = first.start and text_hash = first.text_hash"
    return units.join(repeated, "digest").where(f"not ({same_place} and row = first.row)").select(
        "doc_id", "start", "end", "n_words", F.col("first.doc_id").alias("first_doc_id"), F.col("first.start").alias("first_start"),
        "text_hash", F.expr(same_place).alias("own_copy"))


def without_repeats(documents: DataFrame, repeats: DataFrame) -> DataFrame:
    """The documents with the reported units cut out of their texts; all rows and other columns stay.

    Rows equal in id and text can't be told apart here, so what only repeats between them stays in all of them.
    """
    # A line and its sentences can both be reported: each unit is cut from where those before it end.
    before = Window.partitionBy("doc_id", "text_hash").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    apart = repeats.where("not own_copy").withColumn("start", F.greatest("start", F.max("end").over(before))).where("start < end")
    cuts = apart.groupBy(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).agg(
        F.sort_array(F.collect_set(F.struct("start", "end"))).alias("_cuts"))
    pieces = F.expr(
        "array_join(transform(sequence(0, size(_cuts)), i -> substring(text, "
        "if(i = 0, 0, _cuts[i - 1].end) + 1, "
        "if(i = size(_cuts), length(text), _cuts[i].start) - if(i = 0, 0, _cuts[i - 1].end))), '')")
    return documents.join(cuts, (documents["doc_id"] == F.col("_id")) & (F.xxhash64(documents["text"]) == F.col("_hash")), "left").withColumn(
        "text", F.when(F.col("_cuts").isNull(), F.col("text")).otherwise(pieces)).select(documents.columns)


def repeated_document_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated lines and sentences of all documents."""
    return repeated_units(spark, spark.read.parquet(f"{data_dir}/documents.parquet"))

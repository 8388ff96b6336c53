"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shipflow.llm.batches import bound_batches, slices
from shipflow.llm.sampling import bounded_sample, id_class

SIZES = (1, 2, 3)
BUCKET_BITS = 15
SLICE_BYTES = 1 << 20
TRAINING_ROWS = 20_000
UNKNOWN = "und"
ID_FOLDS, HELD_OUT_FOLD = 4, 2


class LanguageModel(NamedTuple):
    """Languages, and for each of them the log-probability of every bucket."""

    languages: list[str]
    log_probability: np.ndarray


def character_ngrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram size, the buckets of all texts in a row, and each text's first one and the end.

    A to Z count as a to z; other ASCII characters but letters count as a space.
    """
    strings = ["" if text is None else f" {text} " for text in texts.to_pylist()]
    points = np.frombuffer("".join(strings).encode("utf-32-le", "replace"), np.uint32)
    folded = points | np.uint32(32)
    letters = np.where((folded - np.uint32(97)) < 26, folded, np.where(points < 128, np.uint32(32), points))
    bounds = np.cumsum([0] + [len(s) for s in strings])
    key = np.zeros(len(letters), np.uint32)
    for size in range(1, max(SIZES) + 1):
        key = key[: len(letters) - size + 1] * np.uint32(0x01000193) + letters[size - 1 :]
        if size in SIZES:
            # N-grams that reach into the next text count for neither; they begin in its last characters.
            mixed = (key ^ np.uint32(size)) * np.uint32(0x9E3779B1)
            inside = np.ones(len(key), bool)
            for back in range(1, size):
                late = bounds[1:] - back
                inside[late[(late >= 0) & (late < len(key))]] = False
            kept = np.concatenate(([0], np.cumsum(inside)))
            yield (mixed >> np.uint32(32 - BUCKET_BITS))[inside].astype(np.int32), kept[np.minimum(bounds, len(key))]


def train_languages(documents: DataFrame, most: int = TRAINING_ROWS) -> LanguageModel:
    """Learn from the text and ``lang`` of about ``most`` documents at most. Null texts and labels are left out."""

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, np.ndarray] = {}
        for batch in slices(batches, "text", SLICE_BYTES):
            languages = np.array(batch["lang"].to_pylist(), object)
            for buckets, bounds in character_ngrams(batch["text"]):
                for language in set(languages):
                    total = seen.setdefault(language, np.zeros(1 << BUCKET_BITS, np.int64))
                    mine = np.repeat(languages == language, np.diff(bounds))
                    total += np.bincount(buckets[mine], minlength=len(total))
        for language, total in seen.items():
            some = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([language] * len(some), pa.string()), pa.array(some.astype(np.int32)), pa.array(total[some])],
                names=["lang", "bucket", "n"])

    bound_batches(documents.sparkSession)
    known = documents.where("lang is not null and text is not null").select("doc_id", "lang", "text")
    table = bounded_sample(known, "doc_id", most).select("lang", "text").mapInArrow(
        counts, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(set(table["lang"]))
    times = np.full((len(languages), 1 << BUCKET_BITS), 0.5)
    times[np.searchsorted(languages, table["lang"].to_numpy(str)) if languages else [], table["bucket"]] += table["n"]
    return LanguageModel(languages, np.log(times / times.sum(axis=1, keepdims=True)).astype(np.float32))


def _has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


def identify_languages(spark: SparkSession, documents: DataFrame, model: LanguageModel, carry: bool = False) -> DataFrame:
    """doc_id, lang_pred and score (its posterior probability) of every whole text.

    A null text, one without a letter, and any text under a model without languages is ``und`` with score 0.
    With ``carry``, the result also has the text and all other columns of the documents, so that they need
    not be joined back; two columns of the same name as the prediction's would then clash, so they are left out.
    """
    bound_batches(spark)
    result = ("doc_id", "text", "lang_pred", "score")
    others = [field for field in documents.schema if carry and field.name not in result]
    carried = ["text", *[field.name for field in others]] if carry else []
    sent = spark.sparkContext.broadcast(model)

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, table = sent.value
        for batch in slices(batches, "text", SLICE_BYTES):
            total = np.zeros((len(languages), len(batch)))
            for buckets, bounds in character_ngrams(batch["text"]):
                for k, row in enumerate(table):
                    sums = np.concatenate(([0.0], np.cumsum(row[buckets], dtype=np.float64)))
                    total[k] += sums[bounds[1:]] - sums[bounds[:-1]]
            known = np.array([bool(languages) and _has_letter(t) for t in batch["text"].to_pylist()], bool)
            names, score = np.full(len(batch), UNKNOWN, object), np.zeros(len(batch))
            if languages:
                best = total.argmax(axis=0)
                names[known] = np.array(languages, object)[best[known]]
                score[known] = (1 / np.exp(total - total.max(axis=0)).sum(axis=0))[known]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(names, pa.string()), pa.array(score), *[batch[name] for name in carried]],
                names=["doc_id", "lang_pred", "score", *carried])

    schema = T.StructType.fromDDL("doc_id long, lang_pred string, score double" + ", text string" * carry)
    return documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), *[field.name for field in others]
    ).mapInArrow(predicted, T.StructType(schema.fields + others))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of all documents with a model trained outside the held-out fold."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = train_languages(documents.where(id_class("doc_id", ID_FOLDS) != HELD_OUT_FOLD))
    return identify_languages(spark, documents, model).select(
        "doc_id", (id_class("doc_id", ID_FOLDS) == HELD_OUT_FOLD).alias("held_out"), "lang_pred", "score")

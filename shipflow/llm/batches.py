"""Cut Arrow batches by text size, so a task's memory follows the text and not the row count."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from shipflow.llm.words import text_bytes

SLICE_BYTES = 4 << 20
_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def bound_batches(spark: SparkSession) -> None:
    """Have Spark hand texts to Python in batches of a few megabytes, unless the session asks for still less.

    Batches bounded by rows alone take the memory of ten thousand whole texts, on both sides. The
    setting holds for the session from then on, as Spark reads it when a query runs.
    """
    asked = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(spark.conf.get(_BATCH_BYTES_KEY))
    if not 0 < asked <= SLICE_BYTES:
        spark.conf.set(_BATCH_BYTES_KEY, f"{SLICE_BYTES}b")


def slices(batches: Iterator[pa.RecordBatch], text: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of the batches in order, in slices of about ``most`` text bytes and one row at least."""
    for batch in batches:
        bounds = text_bytes(batch[text])[1]
        at = 0
        while at < len(batch):
            end = max(at + 1, int(np.searchsorted(bounds, bounds[at] + most, "right")) - 1)
            yield batch.slice(at, end - at)
            at = end
    pa.default_memory_pool().release_unused()

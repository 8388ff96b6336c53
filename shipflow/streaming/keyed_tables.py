"""Keyed tables kept as a log of changes, so that a micro-batch writes its changed rows and no others.

A table has two folders of numbered versions. ``changes`` holds the rows that each batch changed, whole
and marked if the batch removed them; ``whole`` holds the full table as it was after some batch. A reader
takes the newest full table and all changes after it, and keeps the newest row of each key.

The full table is written anew when the changes since have grown to its size, so over time about as much
is written as changes, or when they lie in ``MOST_CHANGES`` folders, which bounds what a reader opens. A
batch replayed after a failure writes its own changes again and alters nothing else. Readers never see
half-written rows, as a version counts only once its ``_SUCCESS`` marker exists.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shipflow.sources.versions import delete_version, fs_and_path, latest_version, version_path, versions

MOST_CHANGES = 256
_MARKS = [T.StructField("_batch", T.LongType()), T.StructField("_removed", T.BooleanType())]


def _parts(spark: SparkSession, root: str) -> tuple[int | None, list[int]]:
    """The batch of the newest full table, and the batches with changes after it."""
    whole = latest_version(spark, f"{root}/whole")
    return whole, [v for v in versions(spark, f"{root}/changes") if whole is None or v > whole]


def _newest_rows(spark: SparkSession, root: str, keys: list[str], schema: T.StructType) -> DataFrame:
    whole, changes = _parts(spark, root)
    paths = [version_path(f"{root}/changes", v) for v in changes]
    if whole is not None:
        paths.append(version_path(f"{root}/whole", whole))
    stored = T.StructType(schema.fields + _MARKS)
    rows = spark.read.schema(stored).parquet(*paths) if paths else spark.createDataFrame([], stored)
    # Combined before the shuffle; NULL is a key like any other.
    newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*stored.names), "_batch").alias("row"))
    return newest.select("row.*").where(~F.col("_removed"))


def read_keyed_table(spark: SparkSession, root: str, keys: list[str], schema: T.StructType) -> DataFrame:
    """One current row per key; a table that was never written reads as empty."""
    return _newest_rows(spark, root, keys, schema).select(*schema.names)


def _stored_bytes(spark: SparkSession, paths: list[str]) -> int:
    total = 0
    for path in paths:
        fs, folder = fs_and_path(spark, path)
        total += fs.getContentSummary(folder).getLength()
    return total


class KeyedTableWriter:
    """foreachBatch writer that logs each micro-batch's changed rows in a keyed table.

    ``prepare`` turns a micro-batch into whole new rows, one per changed key. Rows that fail ``keep`` are
    removed from the table. Only versions that this writer wrote are ever deleted, once a newer full table
    holds them and a reader that began with the one before it has had a whole cycle to finish.
    """

    def __init__(self, root: str, keys: list[str], schema: T.StructType, keep: Column | None = None,
                 prepare: Callable[[DataFrame], DataFrame] | None = None, most_changes: int = MOST_CHANGES) -> None:
        self.root, self.keys, self.schema = root, keys, schema
        self.keep, self.prepare, self.most_changes = keep, prepare, most_changes
        self.written: dict[str, set[int]] = {"changes": set(), "whole": set()}

    def __call__(self, changes: DataFrame, batch_id: int) -> None:
        if self.prepare is not None:
            changes = self.prepare(changes)
        removed = F.lit(False) if self.keep is None else ~F.coalesce(self.keep, F.lit(False))
        marked = changes.select(*self.schema.names, F.lit(batch_id).cast("long").alias("_batch"), removed.alias("_removed"))
        self._write(marked, "changes", batch_id)
        self._compact(changes.sparkSession, batch_id)

    def _write(self, rows: DataFrame, part: str, batch_id: int) -> None:
        rows.write.mode("overwrite").parquet(version_path(f"{self.root}/{part}", batch_id))
        self.written[part].add(batch_id)

    def _compact(self, spark: SparkSession, batch_id: int) -> None:
        whole, changes = _parts(spark, self.root)
        if not changes:
            return
        if len(changes) < self.most_changes:
            if whole is None:
                return
            held = _stored_bytes(spark, [version_path(f"{self.root}/whole", whole)])
            if _stored_bytes(spark, [version_path(f"{self.root}/changes", v) for v in changes]) < held:
                return
        self._write(_newest_rows(spark, self.root, self.keys, self.schema), "whole", batch_id)
        if whole is not None:
            self._delete(spark, "changes", [v for v in self.written["changes"] if v <= whole])
            self._delete(spark, "whole", [v for v in self.written["whole"] if v < whole])

    def _delete(self, spark: SparkSession, part: str, old: list[int]) -> None:
        for version in old:
            delete_version(spark, f"{self.root}/{part}", version)
            self.written[part].discard(version)

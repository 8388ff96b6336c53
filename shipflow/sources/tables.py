"""Parquet tables in a folder: scans, typed reads of result tables, message streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from shipflow.schema import MESSAGE_SCHEMA
from shipflow.sources.versions import current_path, fs_and_path


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` in folder ``root`` (``<root>/<name>.parquet``)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = fs_and_path(spark, path)
    return bool(fs.exists(jpath))


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, jpath = fs_and_path(spark, path)
    return bool(fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory())


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when a table has been written at ``path``."""
    return path_exists(spark, path)


def read_table(spark: SparkSession, root: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Scan one Parquet table of a folder. Column pruning and filters reach the scan."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def read_result_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a stored table whole with its declared schema; of a table kept in versions, the newest.

    A table that does not exist reads as zero rows with that schema; every other
    error (unreadable files, a schema that does not fit) is raised.
    """
    current = current_path(spark, path)
    if current is None:
        return spark.createDataFrame([], schema)
    try:
        df = spark.read.schema(schema).parquet(current)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc):
            return spark.createDataFrame([], schema)
        raise
    return df.select(*[df[f.name] for f in schema.fields])


def read_message_stream(
    spark: SparkSession,
    root: str,
    name: str = "shipment_messages",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream a stored message table, file by file, as the broker would hand it over.

    The table may be a folder of files or a single Parquet file inside ``root``;
    new files appearing in the folder are picked up as new micro-batches.
    """
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = table_path(root, name)
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)

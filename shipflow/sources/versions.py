"""Tables stored as numbered versions, so that a reader sees the old or the new one whole.

Version ``n`` of a table lies in its own folder ``v=n`` and counts once its ``_SUCCESS``
marker exists.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

VERSION_PREFIX = "v="
_DIGITS = 20


def fs_and_path(spark: SparkSession, path: str):
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def versions(spark: SparkSession, root: str, complete: bool = True) -> list[int]:
    """Version numbers of a table in ascending order; half-written ones only if asked for."""
    fs, path = fs_and_path(spark, root)
    if not fs.exists(path):
        return []
    found = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        number = name[len(VERSION_PREFIX):]
        if status.isDirectory() and name.startswith(VERSION_PREFIX) and number.isdecimal() and len(number) == _DIGITS:
            if not complete or fs.exists(fs_and_path(spark, f"{root}/{name}/_SUCCESS")[1]):
                found.append(int(number))
    return sorted(found)


def version_path(root: str, version: int) -> str:
    return f"{root}/{VERSION_PREFIX}{version:0{_DIGITS}d}"


def latest_version(spark: SparkSession, root: str, before: int | None = None) -> int | None:
    """Newest complete version, optionally only among those older than ``before``."""
    found = [v for v in versions(spark, root) if before is None or v < before]
    return found[-1] if found else None


def current_path(spark: SparkSession, root: str) -> str | None:
    """Where a table's rows lie now: its newest complete version, or ``root`` itself if it
    has no versions. None if nothing has been written whole."""
    latest = latest_version(spark, root)
    if latest is not None:
        return version_path(root, latest)
    fs, path = fs_and_path(spark, root)
    return root if fs.exists(path) and not versions(spark, root, complete=False) else None


def delete_version(spark: SparkSession, root: str, version: int) -> None:
    fs, path = fs_and_path(spark, version_path(root, version))
    fs.delete(path, True)

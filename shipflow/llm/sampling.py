"""Bounded samples of labelled rows for training, the same at every run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def id_class(id_column: str, classes: int) -> Column:
    """The CRC-32 of the id as text, modulo ``classes``: a fixed way to split rows into folds."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % classes


def bounded_sample(rows: DataFrame, id_column: str, most: int) -> DataFrame:
    """About ``most`` rows, picked by a hash of their id; all of them where there are no more."""
    count = rows.count()
    if count <= most:
        return rows
    return rows.where(F.pmod(F.xxhash64(F.col(id_column), F.lit("sample")), F.lit(1 << 30)) < int((1 << 30) * most / count))

"""Exact percentiles of very large groups.

Equal values are counted before they are shuffled. While a group still has more distinct values than one
task should sort, its range is cut into equal buckets, the buckets are counted, and only the one that holds
the wanted rank is looked at further. Each pass divides the range by ``BUCKETS``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shipflow.session import checkpoint_root

BUCKETS = 4096
#: Distinct values of one group that a single task sorts.
SORTED_VALUES = 1 << 20


def _match(by: list[str], left: str, right: str) -> Column:
    """Join condition on the group columns, named with one prefix on each side; NULL equals NULL."""
    return reduce(Column.__and__, [F.col(left + name).eqNullSafe(F.col(right + name)) for name in by])


def _counted(counts: DataFrame, by: list[str], part: str) -> DataFrame:
    """``upto``: how many values of the group lie in this part of its order or before it, added to ``below``."""
    order = Window.partitionBy(*by).orderBy(part).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return counts.withColumn("upto", F.col("below") + F.sum("n").over(order))


def exact_percentile(rows: DataFrame, by: list[str], value: str, fraction: float, sorted_values: int = SORTED_VALUES) -> DataFrame:
    """Per group: ``rows``, ``total`` (the sum as a double) and ``percentile`` of a column of whole numbers.

    The percentile is the value at position ``fraction * (rows - 1)`` in ascending order, between two
    neighbours by linear interpolation. NULL is left out; a NULL group column is a group of its own.
    """
    checkpoint_root(rows.sparkSession)
    counts = rows.where(F.col(value).isNotNull()).groupBy(*by, F.col(value).cast("long").alias("v")).agg(
        F.count("*").alias("n")).checkpoint()
    position = F.lit(float(fraction)) * (F.col("rows") - 1)
    groups = counts.groupBy(*by).agg(
        F.sum("n").alias("rows"), F.sum(F.col("v").cast("double") * F.col("n")).alias("total"),
        F.min("v").alias("low"), F.max("v").alias("high"), F.count("*").alias("distinct")).select(
        *[F.col(name).alias(f"of_{name}") for name in by], "rows", "total", "low", "high", "distinct",
        F.lit(0).cast("long").alias("below"), F.floor(position).alias("rank"), (position - F.floor(position)).alias("part")).checkpoint()

    while (groups.agg(F.max("distinct")).first()[0] or 0) > sorted_values:
        inside = counts.join(groups, _match(by, "", "of_") & F.col("v").between(F.col("low"), F.col("high")))
        width = F.floor((F.col("high").cast("double") - F.col("low")) / BUCKETS) + 1
        buckets = inside.withColumn("bucket", F.floor((F.col("v").cast("double") - F.col("low")) / width)).groupBy(*by, "bucket").agg(
            F.sum("n").alias("n"), F.min("v").alias("bucket_low"), F.max("v").alias("bucket_high"), F.count("*").alias("bucket_distinct"),
            F.first("below").alias("below"), F.first("rank").alias("rank"))
        found = _counted(buckets, by, "bucket").where((F.col("upto") > F.col("rank")) & (F.col("upto") - F.col("n") <= F.col("rank")))
        found = found.select(*[F.col(name).alias(f"in_{name}") for name in by], "bucket_low", "bucket_high", "bucket_distinct",
                             (F.col("upto") - F.col("n")).alias("before"))
        groups = groups.join(found, _match(by, "of_", "in_")).select(
            *[f"of_{name}" for name in by], "rows", "total", F.col("bucket_low").alias("low"), F.col("bucket_high").alias("high"),
            F.col("bucket_distinct").alias("distinct"), F.col("before").alias("below"), "rank", "part").checkpoint()

    placed = counts.join(groups, _match(by, "", "of_") & (F.col("v") >= F.col("low")))
    # The neighbour may lie above the range, where only the least value counts.
    sorted_part = _counted(placed.where(F.col("v") <= F.col("high")), by, "v")
    at_rank = sorted_part.where((F.col("upto") > F.col("rank")) & (F.col("upto") - F.col("n") <= F.col("rank"))).select(
        *[F.col(name).alias(f"at_{name}") for name in by], F.col("v").alias("found"), (F.col("upto") > F.col("rank") + 1).alias("repeated"))
    above = F.min(F.when(F.col("v") > F.col("found"), F.col("v")))
    return placed.join(at_rank, _match(by, "of_", "at_")).groupBy(*by).agg(
        F.first("rows").alias("rows"), F.first("total").alias("total"), F.first("found").alias("found"),
        F.first("part").alias("part"), F.when(F.first("repeated"), F.first("found")).otherwise(above).alias("next")).select(
        *by, "rows", "total", (F.col("found") + F.when(F.col("part") > 0, F.col("part") * (F.col("next") - F.col("found"))).otherwise(0)).alias("percentile"))

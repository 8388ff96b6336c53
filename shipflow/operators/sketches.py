"""Approximate distinct counts and quantiles with bounded memory per group.

Distinct counts use Apache DataSketches HLL sketches (``hll_sketch_agg``): a
sketch holds exact hash coupons while a group is small and switches to a
fixed-size HLL array (2^lg_k buckets, about 1.04/sqrt(2^lg_k) relative error)
once it grows, so small groups come out exact and large ones stay bounded.
Sketches merge across partitions and micro-batches, and can be stored and
unioned later (``hll_union_agg``) to roll windows up without the raw rows.
Quantiles use ``percentile_approx``, whose rank error is at most
1/``accuracy`` of the group size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shipflow.functions import event_time
from shipflow.operators.metrics import flatten_window

DEFAULT_LG_K = 12


def approx_distinct_count(col: str, lg_k: int = DEFAULT_LG_K):
    """Column: estimated number of distinct non-NULL values of ``col`` in a group."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k)).cast(T.DoubleType())


def approx_distinct(events: DataFrame, col: str, lg_k: int = DEFAULT_LG_K, alias: str | None = None) -> DataFrame:
    """One row: estimated number of distinct non-NULL values of ``col``."""
    return events.agg(approx_distinct_count(col, lg_k).alias(alias or f"approx_{col}"))


def approx_window_distinct(
    events: DataFrame,
    col: str = "shipment_id",
    size: str = "1 hour",
    by: str = "destination",
    lg_k: int = DEFAULT_LG_K,
    alias: str = "approx_shipments",
) -> DataFrame:
    """Estimated distinct ``col`` per event-time window and ``by`` value."""
    timed = events.withColumn("timestamp_parsed", event_time("timestamp")).where(
        F.col("timestamp_parsed").isNotNull()
    )
    grouped = timed.groupBy(F.window("timestamp_parsed", size).alias("window"), F.col(by)).agg(
        approx_distinct_count(col, lg_k).alias(alias)
    )
    return flatten_window(grouped, by)


def weight_quantiles(
    events: DataFrame,
    by: str = "destination",
    quantiles: tuple[float, ...] = (0.5, 0.9, 0.99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Approximate weight quantiles per group; rank error at most 1/``accuracy`` of the group size."""
    usable = events.where(F.col("weight").isNotNull() & ~F.isnan("weight"))
    q = F.percentile_approx("weight", list(quantiles), accuracy)
    names = [f"p{int(round(x * 100))}" for x in quantiles]
    return usable.groupBy(by).agg(q.alias("q")).select(
        by, *[F.col("q")[i].alias(name) for i, name in enumerate(names)]
    )


def window_sketches(
    events: DataFrame,
    col: str = "shipment_id",
    size: str = "1 hour",
    by: str = "destination",
    lg_k: int = DEFAULT_LG_K,
) -> DataFrame:
    """Per event-time window and ``by`` value: a binary HLL sketch of ``col``.

    Sketches are small (at most a few kilobytes) and can be stored instead of
    raw events, then unioned into coarser periods with ``rollup_sketches``.
    """
    timed = events.withColumn("timestamp_parsed", event_time("timestamp")).where(
        F.col("timestamp_parsed").isNotNull()
    )
    return timed.groupBy(F.window("timestamp_parsed", size).alias("window"), F.col(by)).agg(
        F.hll_sketch_agg(col, lg_k).alias("sketch")
    )


def rollup_sketches(sketches: DataFrame, by: str = "destination", alias: str = "approx_shipments") -> DataFrame:
    """Union window sketches into UTC days and estimate distinct values per day and ``by`` value."""
    return sketches.groupBy(F.to_date("window.start").alias("day"), F.col(by)).agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch", True)).cast(T.DoubleType()).alias(alias)
    )

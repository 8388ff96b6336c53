"""Vehicle activity sessions: runs of events with gaps shorter than an idle limit.

A plain per-vehicle window would put a busy vehicle's whole history into one
task. Instead the plan is one pipeline over bounded pieces:

1. collapse events to distinct (key, time) with a count (map-side combined, so
   repeated events cost nothing downstream);
2. cut each key's timeline into day buckets and, with a window per
   (key, bucket), split each bucket into runs: a run starts at the bucket's
   first point or after a gap of at least the idle limit;
3. summarise each run (first and last time, event count) - a table whose size
   follows the number of runs, not the number of events;
4. with a window per key over that summary, decide whether a bucket's first
   run continues the previous bucket's last run, and give every run the start
   of the session it belongs to;
5. add up the runs of each session.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def activity_sessions(
    events: DataFrame,
    key: str = "vehicle_id",
    time_col: str = "event_time",
    gap_minutes: int = 30,
    bucket_seconds: int = 86_400,
) -> DataFrame:
    """One row per session: key, first event time, last event time plus the gap, event count.

    A session ends when the next event of the same key comes ``gap_minutes`` or
    more after the previous one. Rows with a NULL key or time are left out.
    """
    gap_us = gap_minutes * 60 * 1_000_000
    points = (
        events.where(F.col(key).isNotNull() & F.col(time_col).isNotNull())
        .groupBy(key, F.unix_micros(time_col).alias("us"))
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("bucket", F.floor(F.col("us") / F.lit(bucket_seconds * 1_000_000)))
    )
    in_bucket = Window.partitionBy(key, "bucket").orderBy("us")
    prev = F.lag("us").over(in_bucket)
    runs = (
        points.withColumn("opens", prev.isNull() | (F.col("us") - prev >= F.lit(gap_us)))
        .withColumn("first_in_bucket", prev.isNull())
        .withColumn(
            "run_us",
            F.max(F.when(F.col("opens"), F.col("us"))).over(
                in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            ),
        )
        .groupBy(key, "bucket", "run_us")
        .agg(
            F.sum("n").alias("n"),
            F.max("us").alias("last_us"),
            F.max(F.col("first_in_bucket").cast(T.IntegerType())).alias("first_run"),
        )
    )
    along_key = Window.partitionBy(key).orderBy("bucket", "run_us")
    prev_last = F.lag("last_us").over(along_key)
    continues = (F.col("first_run") == 1) & prev_last.isNotNull() & (F.col("run_us") - prev_last < F.lit(gap_us))
    sessions = runs.withColumn("session_us", F.when(~continues, F.col("run_us"))).withColumn(
        "session_us",
        F.last("session_us", ignorenulls=True).over(
            along_key.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ),
    )
    return (
        sessions.groupBy(key, "session_us")
        .agg(F.sum("n").alias("events"), F.max("last_us").alias("last_us"))
        .select(
            key,
            F.timestamp_micros("session_us").alias("session_start"),
            F.timestamp_micros(F.col("last_us") + F.lit(gap_us)).alias("session_end"),
            F.col("events").cast(T.LongType()).alias("events"),
        )
    )


def longest_gaps(
    events: DataFrame,
    key: str = "vehicle_id",
    time_col: str = "event_time",
    bucket_seconds: int = 86_400,
) -> DataFrame:
    """Per key: the longest time between two consecutive events, and when it started and ended.

    Like the sessions, consecutive pairs are found with windows per (key, day
    bucket); the pair that crosses into a bucket comes from a window over the
    small per-bucket table of first and last times. Keys with one distinct
    event time have no gap and are absent. Ties keep the earliest gap.
    """
    points = (
        events.where(F.col(key).isNotNull() & F.col(time_col).isNotNull())
        .groupBy(key, F.unix_micros(time_col).alias("us"))
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("bucket", F.floor(F.col("us") / F.lit(bucket_seconds * 1_000_000)))
    )
    in_bucket = Window.partitionBy(key, "bucket").orderBy("us")
    inside = points.select(key, F.lag("us").over(in_bucket).alias("from_us"), F.col("us").alias("to_us"))
    buckets = points.groupBy(key, "bucket").agg(F.min("us").alias("first_us"), F.max("us").alias("last_us"))
    across = buckets.select(
        key,
        F.lag("last_us").over(Window.partitionBy(key).orderBy("bucket")).alias("from_us"),
        F.col("first_us").alias("to_us"),
    )
    gaps = inside.unionByName(across).where(F.col("from_us").isNotNull())
    best = gaps.groupBy(key).agg(
        F.max_by(F.struct("from_us", "to_us"), F.struct(F.col("to_us") - F.col("from_us"), -F.col("from_us"))).alias("g")
    )
    return best.select(
        key,
        ((F.col("g.to_us") - F.col("g.from_us")) / F.lit(3_600_000_000.0)).alias("gap_hours"),
        F.timestamp_micros("g.from_us").alias("gap_start"),
        F.timestamp_micros("g.to_us").alias("gap_end"),
    )

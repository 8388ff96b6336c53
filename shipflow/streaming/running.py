"""Running aggregates over an event stream, kept in checkpointed state and written
as whole snapshots after every micro-batch.

Each metric is the batch aggregate from ``shipflow.operators.metrics`` applied
to a stream: Spark keeps the partial aggregates in its state store, merges each
micro-batch into them, and in complete mode emits the whole result, which
replaces the result table. An empty result leaves the table as it is.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shipflow.functions import event_time
from shipflow.operators import metrics
from shipflow.sources.sinks import snapshot_batch


def _windowed_stream(events: DataFrame, size: str = "10 seconds", delay: str = "10 seconds") -> DataFrame:
    timed = events.withColumn("timestamp_parsed", event_time("timestamp")).where(
        F.col("timestamp_parsed").isNotNull()
    )
    return metrics.windowed(timed.withWatermark("timestamp_parsed", delay), size, "destination")


def _count_groups(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("unique_vehicles"))


@dataclass(frozen=True)
class RunningMetric:
    """A streaming aggregate and how its emitted result becomes the stored table."""

    aggregate: Callable[[DataFrame], DataFrame]
    to_table: Callable[[DataFrame], DataFrame] | None = None


# Running aggregates by result table name. Unique vehicles keeps one state row
# per vehicle (NULL is one of them) and stores the number of rows.
RUNNING_METRICS: dict[str, RunningMetric] = {
    "kpis": RunningMetric(metrics.overall_kpis),
    "city_metrics": RunningMetric(metrics.city_metrics),
    "status_metrics": RunningMetric(metrics.status_metrics),
    "vehicle_metrics": RunningMetric(metrics.vehicle_event_counts, _count_groups),
    "high_priority_metrics": RunningMetric(metrics.high_priority_metrics),
    "windowed_metrics": RunningMetric(_windowed_stream, metrics.flatten_window),
}


def running_aggregate(events: DataFrame, name: str) -> DataFrame:
    """The streaming aggregate behind result table ``name``."""
    return RUNNING_METRICS[name].aggregate(events)


def start_running_aggregate(
    events: DataFrame,
    name: str,
    target: str,
    checkpoint: str,
    trigger: dict | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Start the running aggregate ``name``, replacing ``target`` with the whole result after each batch."""
    metric = RUNNING_METRICS[name]
    writer = (
        metric.aggregate(events)
        .writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(snapshot_batch(target, metric.to_table))
    )
    if query_name:
        writer = writer.queryName(query_name)
    return writer.trigger(**(trigger or {"processingTime": "2 seconds"})).start()


def start_window_snapshot(
    events: DataFrame,
    target: str,
    checkpoint: str,
    size: str = "10 seconds",
    delay: str = "10 seconds",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Running window metrics of any window size, replacing ``target`` after each batch.

    Complete mode keeps every window, so late events still count; see
    ``shipflow.streaming.watermark`` for bounded state.
    """
    return (
        _windowed_stream(events, size, delay)
        .writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(snapshot_batch(target, metrics.flatten_window))
        .trigger(**(trigger or {"processingTime": "5 seconds"}))
        .start()
    )

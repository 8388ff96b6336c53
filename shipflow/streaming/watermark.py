"""Window metrics with a bounded state: append or update output behind a watermark.

In complete mode every window ever seen stays in state and late events still
count. Here the watermark (latest event time minus ``delay``) closes windows:
events for a closed window are dropped and its state is evicted.

- append: a window is written once, when the watermark passes its end, to an
  exactly-once Parquet file sink.
- update: changed windows are upserted after every batch into a table
  partitioned by window date; a batch rewrites only the dates its changed
  windows fall in, which behind a watermark are the most recent ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shipflow.operators.metrics import flatten_window
from shipflow.schema import RESULT_SCHEMAS
from shipflow.sources.tables import table_exists
from shipflow.streaming.pipeline import with_trigger
from shipflow.streaming.running import _windowed_stream
from shipflow.session import checkpoint_root


WINDOW_KEYS = ("window_start", "destination")


def partitioned_window_upsert(target: str):
    """foreachBatch writer merging changed windows into a table partitioned by ``window_date``.

    The micro-batch holds the whole new row of every changed window. Only the
    partitions of the dates it touches are read, merged and replaced (dynamic
    partition overwrite); the merged rows are checkpointed first because the
    write replaces the very partitions they were read from. Rows are replaced,
    not added to, so a replayed batch leaves the table unchanged.
    """
    columns = RESULT_SCHEMAS["windowed_metrics"].fieldNames()

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        changes = flatten_window(batch).withColumn("window_date", F.substring("window_start", 1, 10)).persist()
        try:
            dates = [r[0] for r in changes.select("window_date").distinct().collect()]
            if not dates:
                return
            merged = changes.select(*columns, "window_date")
            if table_exists(spark, target):
                current = spark.read.parquet(target).where(F.col("window_date").isin(dates))
                keys = changes.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(WINDOW_KEYS)])
                match = None
                for i, k in enumerate(WINDOW_KEYS):
                    cond = current[k].eqNullSafe(keys[f"_k{i}"])
                    match = cond if match is None else match & cond
                kept = current.join(keys, match, "left_anti").select(*columns, "window_date")
                checkpoint_root(spark)
                merged = kept.unionByName(merged).checkpoint()
            (
                merged.write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("window_date")
                .parquet(target)
            )
        finally:
            changes.unpersist()

    return write


def watermarked_window_metrics(
    events: DataFrame, size: str = "10 seconds", delay: str = "10 seconds"
) -> DataFrame:
    """Streaming window metrics per destination behind an event-time watermark."""
    return _windowed_stream(events, size, delay)


def start_watermarked_windows(
    events: DataFrame,
    target: str,
    checkpoint: str,
    mode: str = "append",
    size: str = "10 seconds",
    delay: str = "10 seconds",
    interval: str = "5 seconds",
    available_now: bool = False,
) -> StreamingQuery:
    """Write watermarked window metrics in ``append`` or ``update`` mode."""
    agg = watermarked_window_metrics(events, size, delay)
    if mode == "append":
        writer = (
            flatten_window(agg)
            .writeStream.outputMode("append")
            .format("parquet")
            .option("path", target)
            .option("checkpointLocation", checkpoint)
        )
    elif mode == "update":
        writer = (
            agg.writeStream.outputMode("update")
            .option("checkpointLocation", checkpoint)
            .foreachBatch(partitioned_window_upsert(target))
        )
    else:
        raise ValueError("mode must be 'append' or 'update'; complete mode is the running_window job")
    return with_trigger(writer, interval, available_now).start()

"""Fan one message stream out to the raw event log and the six running aggregates,
and run the queries until they drain or a timeout passes."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shipflow.operators.events import parse_events
from shipflow.schema import EVENT_COLUMNS, EVENT_SCHEMA
from shipflow.sources.sinks import append_batch, snapshot_batch
from shipflow.streaming.running import RUNNING_METRICS, start_running_aggregate

# Cadence per output: the raw log every second, aggregates every two, windows every five.
DEFAULT_TRIGGERS: dict[str, str] = {
    "shipments": "1 second",
    "kpis": "2 seconds",
    "city_metrics": "2 seconds",
    "status_metrics": "2 seconds",
    "vehicle_metrics": "2 seconds",
    "high_priority_metrics": "2 seconds",
    "windowed_metrics": "5 seconds",
}


def with_trigger(writer, interval: str | None = None, available_now: bool = False):
    """Apply a processing-time cadence, or drain what is available and stop."""
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=interval or "2 seconds")


def for_each_batch(
    stream: DataFrame,
    fn,
    checkpoint: str,
    output_mode: str = "append",
    interval: str | None = None,
    available_now: bool = False,
    query_name: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``fn(batch_df, batch_id)`` on every micro-batch.

    The batch id lets ``fn`` write idempotently: a batch replayed after a
    failure arrives with the same id and the same rows.
    """
    writer = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(fn)
    if query_name:
        writer = writer.queryName(query_name)
    return with_trigger(writer, interval, available_now).start()


def append_sink(
    stream: DataFrame,
    target: str,
    checkpoint: str,
    interval: str = "1 second",
    available_now: bool = False,
) -> StreamingQuery:
    """Append every row of a stream to a Parquet table, skipping empty micro-batches."""
    return for_each_batch(stream, append_batch(target), checkpoint, "append", interval, available_now)


def snapshot_sink(
    aggregate: DataFrame,
    target: str,
    checkpoint: str,
    interval: str = "2 seconds",
    available_now: bool = False,
    transform=None,
) -> StreamingQuery:
    """Replace a Parquet table with the whole result of a streaming aggregate after each batch.

    An empty result leaves the table as it is.
    """
    return for_each_batch(
        aggregate, snapshot_batch(target, transform), checkpoint, "complete", interval, available_now
    )


def start_ingest(
    events: DataFrame,
    target: str,
    checkpoint: str,
    interval: str = "1 second",
    available_now: bool = False,
    query_name: str | None = None,
    file_sink: bool = False,
) -> StreamingQuery:
    """Append every parsed event to the log table; nothing is filtered or deduplicated.

    By default each non-empty micro-batch is written to its own ``batch_id=n``
    folder, replay-safe by batch id. With ``file_sink`` the log is written by
    Spark's exactly-once Parquet sink, whose commit log also lets other streams
    read the log exactly once (see ``start_pipeline``).
    """
    logged = events.select(*EVENT_COLUMNS)
    if file_sink:
        writer = (
            logged.writeStream.outputMode("append")
            .format("parquet")
            .option("path", target)
            .option("checkpointLocation", checkpoint)
        )
    else:
        writer = (
            logged.writeStream.outputMode("append")
            .option("checkpointLocation", checkpoint)
            .foreachBatch(append_batch(target))
        )
    if query_name:
        writer = writer.queryName(query_name)
    return with_trigger(writer, interval, available_now).start()


def read_log_stream(spark, log_path: str) -> DataFrame:
    """Stream the rows of a log written by the exactly-once file sink, each row once."""
    return spark.readStream.schema(EVENT_SCHEMA).parquet(log_path)


def _ensure_folder(spark, path: str) -> None:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(jpath):
        fs.mkdirs(jpath)


def start_pipeline(
    messages: DataFrame,
    out_root: str,
    checkpoint_root: str,
    triggers: dict[str, str] | None = None,
    available_now: bool = False,
    share_parse: bool = False,
) -> dict[str, StreamingQuery]:
    """Start the raw log and six running aggregates on one message stream.

    Each output is its own query with its own checkpoint under
    ``checkpoint_root`` and its own table under ``out_root``.

    Without ``share_parse`` every query reads and parses the source on its own,
    as Spark shares no scan between streaming queries, and the tables agree once
    all have drained. With ``share_parse`` only the raw-log query parses
    messages; the six aggregates stream the written log instead, so each
    payload is parsed once. On a live source they start together and follow the log
    one trigger behind; with ``available_now`` the log is drained first.
    """
    cadence = {**DEFAULT_TRIGGERS, **(triggers or {})}
    spark = messages.sparkSession
    log_path = f"{out_root}/shipments"
    events = parse_events(messages, "value")
    queries = {
        "shipments": start_ingest(
            events,
            log_path,
            f"{checkpoint_root}/shipments",
            cadence["shipments"],
            available_now,
            file_sink=share_parse,
        )
    }
    if share_parse:
        if available_now:
            queries["shipments"].processAllAvailable()
        _ensure_folder(spark, log_path)
        events = read_log_stream(spark, log_path)
    for name in RUNNING_METRICS:
        trigger = {"availableNow": True} if available_now else {"processingTime": cadence[name]}
        queries[name] = start_running_aggregate(
            events, name, f"{out_root}/{name}", f"{checkpoint_root}/{name}", trigger
        )
    return queries


def run_bounded(queries, timeout: float | None = None, poll_seconds: float = 0.5, wait_for: str = "any",
                may_time_out: bool = False) -> None:
    """Wait until a query ends, then stop those still running.

    ``wait_for="any"`` suits long-running queries that should go down together;
    ``wait_for="all"`` waits for every one, as drained ``availableNow`` queries end on
    their own. A query that fails ends the wait at once and raises its error. When
    ``timeout`` seconds pass first, the queries are stopped and TimeoutError is
    raised, since their tables are incomplete; with ``may_time_out`` that is a normal end.
    """
    if wait_for not in ("all", "any"):
        raise ValueError("wait_for must be 'all' or 'any'")
    qs = list(queries.values()) if isinstance(queries, dict) else list(queries)
    deadline = time.monotonic() + timeout if timeout else None
    done = all if wait_for == "all" else any
    late = False
    try:
        while qs and not done(not q.isActive for q in qs) and not any(q.exception() for q in qs if not q.isActive):
            late = deadline is not None and time.monotonic() >= deadline
            if late:
                break
            time.sleep(poll_seconds)
    finally:
        for q in qs:
            if q.isActive:
                q.stop()
    for q in qs:
        err = q.exception()
        if err is not None:
            raise err
    if late and not may_time_out:
        raise TimeoutError(f"streaming queries still ran after {timeout} seconds; their tables are incomplete")

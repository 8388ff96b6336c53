"""Streaming jobs drained over the stored message stream.

Each job streams ``shipment_messages`` from the data folder with an
``availableNow`` trigger into a fresh output folder with its own checkpoint,
waits until the backlog is drained, and returns the table it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shipflow.operators.events import parse_events
from shipflow.operators.reports import table_audit
from shipflow.plans.inputs import messages as read_messages
from shipflow.plans.record_reports import publish_records
from shipflow.schema import EVENT_SCHEMA, RESULT_SCHEMAS, RESULT_TABLES
from shipflow.session import configure_streaming, new_work_dir
from shipflow.sources.tables import read_message_stream, read_result_table
from shipflow.streaming.ingest import start_log_ingest, start_validated_ingest
from shipflow.streaming.keyed_tables import read_keyed_table
from shipflow.streaming.pipeline import run_bounded, start_pipeline
from shipflow.streaming.running import start_running_aggregate, start_window_snapshot
from shipflow.streaming.state import (
    ACTIVE_SHIPMENTS_SCHEMA,
    SHIPMENT_STATE_SCHEMA,
    start_active_shipments,
    start_shipment_state,
)
from shipflow.streaming.watermark import start_watermarked_windows

DRAIN = {"availableNow": True}
# Files per micro-batch when draining a backlog, so no batch has to hold all of it.
FILES_PER_BATCH = 256


def _stream(spark: SparkSession, data_dir: str, name: str):
    configure_streaming(spark)
    work = new_work_dir(spark, name)
    return read_message_stream(spark, data_dir, max_files_per_trigger=FILES_PER_BATCH), work


def _running(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    stream, work = _stream(spark, data_dir, table)
    events = parse_events(stream, "value")
    q = start_running_aggregate(events, table, f"{work}/{table}", f"{work}/_checkpoints/{table}", DRAIN)
    run_bounded([q], wait_for="all")
    return read_result_table(spark, f"{work}/{table}", RESULT_SCHEMAS[table])


def ingest_shipment_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every message and append it to the event log; returns the final log."""
    stream, work = _stream(spark, data_dir, "ingest")
    q = start_log_ingest(stream, f"{work}/shipments", f"{work}/_checkpoints/shipments", available_now=True)
    run_bounded([q], wait_for="all")
    return read_result_table(spark, f"{work}/shipments", EVENT_SCHEMA)


def validated_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest valid events to the log and quarantine the rest; returns each message's validation result."""
    stream, work = _stream(spark, data_dir, "validated-ingest")
    q = start_validated_ingest(
        stream,
        f"{work}/shipments",
        f"{work}/quarantine",
        f"{work}/_checkpoints/validated",
        available_now=True,
    )
    run_bounded([q], wait_for="all")
    # Both sides come from what was written, so a lost message shows as a missing row.
    logged = read_result_table(spark, f"{work}/shipments", T.StructType().add("message_id", T.LongType()))
    quarantined = read_result_table(
        spark, f"{work}/quarantine", T.StructType().add("message_id", T.LongType()).add("reason", T.StringType())
    )
    return logged.select("message_id", F.lit(True).alias("valid"), F.lit(None).cast(T.StringType()).alias("reason")).union(
        quarantined.select("message_id", F.lit(False), "reason")
    )


def running_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running event count, revenue and mean weight; one row even for an empty stream."""
    kpis = _running(spark, data_dir, "kpis")
    return kpis.agg(
        F.coalesce(F.max("total_shipments"), F.lit(0)).cast(T.LongType()).alias("total_shipments"),
        F.max("total_revenue").alias("total_revenue"),
        F.max("avg_weight").alias("avg_weight"),
    )


def running_city_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running per-destination event count, revenue and mean weight."""
    return _running(spark, data_dir, "city_metrics")


def running_status_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running events per status."""
    return _running(spark, data_dir, "status_metrics")


def running_unique_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running exact number of distinct vehicles (NULL counted once); 0 for an empty stream."""
    table = _running(spark, data_dir, "vehicle_metrics")
    return table.agg(F.coalesce(F.max("unique_vehicles"), F.lit(0)).cast(T.LongType()).alias("unique_vehicles"))


def running_high_priority_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running per-destination count and mean weight of High-priority events."""
    return _running(spark, data_dir, "high_priority_metrics")


def running_window_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running 10-second window metrics per destination behind a 10-second watermark."""
    return _running(spark, data_dir, "windowed_metrics")


def hourly_destination_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running one-hour window metrics per destination."""
    stream, work = _stream(spark, data_dir, "hourly-windows")
    events = parse_events(stream, "value")
    q = start_window_snapshot(
        events, f"{work}/hourly_windows", f"{work}/_checkpoints/hourly_windows", "1 hour", "10 seconds", DRAIN
    )
    run_bounded([q], wait_for="all")
    return read_result_table(spark, f"{work}/hourly_windows", RESULT_SCHEMAS["windowed_metrics"])


def watermarked_window_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """10-second window metrics in append mode: windows are written once the watermark closes them."""
    stream, work = _stream(spark, data_dir, "watermarked-windows")
    events = parse_events(stream, "value")
    q = start_watermarked_windows(
        events, f"{work}/windows", f"{work}/_checkpoints/windows", mode="append", available_now=True
    )
    run_bounded([q], wait_for="all")
    return read_result_table(spark, f"{work}/windows", RESULT_SCHEMAS["windowed_metrics"])


def running_active_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shipments not yet delivered, kept up to date over the stream."""
    stream, work = _stream(spark, data_dir, "active-shipments")
    events = parse_events(stream, "value")
    q = start_active_shipments(events, f"{work}/active", f"{work}/_checkpoints/active", available_now=True)
    run_bounded([q], wait_for="all")
    return read_keyed_table(spark, f"{work}/active", ["shipment_id"], ACTIVE_SHIPMENTS_SCHEMA)


def shipment_state_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current-state row per shipment, brought up to date every micro-batch."""
    stream, work = _stream(spark, data_dir, "shipment-state")
    events = parse_events(stream, "value")
    q = start_shipment_state(events, f"{work}/state", f"{work}/_checkpoints/state", available_now=True)
    run_bounded([q], wait_for="all")
    return read_keyed_table(spark, f"{work}/state", ["shipment_id"], SHIPMENT_STATE_SCHEMA)


def _audit_outputs(spark: SparkSession, out_root: str) -> DataFrame:
    return table_audit(spark, {name: f"{out_root}/{name}" for name in RESULT_TABLES})


def start_all_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fan the message stream out to the log and six aggregates, drain it, and audit the tables."""
    stream, work = _stream(spark, data_dir, "all-outputs")
    queries = start_pipeline(stream, f"{work}/tables", f"{work}/_checkpoints", available_now=True, share_parse=True)
    run_bounded(queries, wait_for="all")
    return _audit_outputs(spark, f"{work}/tables")


TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("record_id", T.LongType(), True),
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
    ]
)


def daily_shipment_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the records as messages, drain them from the first message through the
    seven outputs, and audit the written tables."""
    configure_streaming(spark)
    work = new_work_dir(spark, "daily-run")
    topic = f"{work}/topic/shipment-events"
    publish_records(spark, data_dir, topic)
    stream = spark.readStream.schema(TOPIC_SCHEMA).option("maxFilesPerTrigger", str(FILES_PER_BATCH)).parquet(topic)
    queries = start_pipeline(stream, f"{work}/tables", f"{work}/_checkpoints", available_now=True, share_parse=True)
    run_bounded(queries, wait_for="all")
    return _audit_outputs(spark, f"{work}/tables")

"""Batch reports over the stored message stream (``shipment_messages``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipflow.functions import event_time
from shipflow.operators import quality, reports, sessions, sketches
from shipflow.plans.inputs import messages, parsed_messages


def parse_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each message decoded and parsed into nine typed event columns."""
    return parsed_messages(spark, data_dir)


def top_vehicles_by_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten vehicles with the most events."""
    return reports.top_vehicles(parsed_messages(spark, data_dir), 10)


def approx_unique_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct vehicles, with bounded memory."""
    return sketches.approx_distinct(parsed_messages(spark, data_dir), "vehicle_id", 12, "approx_vehicles")


def approx_window_unique_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct shipments per one-hour window and destination."""
    return sketches.approx_window_distinct(
        parsed_messages(spark, data_dir), "shipment_id", "1 hour", "destination", 12, "approx_shipments"
    )


def distinct_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed events with repeated deliveries collapsed to one row each."""
    return quality.distinct_events(parsed_messages(spark, data_dir))


def duplicate_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payloads sent more than once, with copies and time span."""
    return quality.duplicate_messages(messages(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages more than 10 seconds behind the latest event time already received."""
    return quality.late_arrivals(messages(spark, data_dir), 10.0)


def vehicle_activity_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicle activity sessions separated by 30 minutes or more without an event."""
    timed = parsed_messages(spark, data_dir).withColumn("event_time", event_time("timestamp"))
    return sessions.activity_sessions(timed, "vehicle_id", "event_time", 30)


def validated_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per message: whether its event may enter the log, and if not, why."""
    return quality.validate_messages(messages(spark, data_dir)).select(
        "message_id", "valid", F.col("reason")
    )


def daily_unique_shipments_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct shipments per UTC day and destination, from unioned hourly sketches."""
    hourly = sketches.window_sketches(parsed_messages(spark, data_dir), "shipment_id", "1 hour", "destination", 12)
    return sketches.rollup_sketches(hourly, "destination", "approx_shipments")


def vehicle_idle_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vehicle: its longest time without an event, in hours, and when that gap started and ended."""
    timed = parsed_messages(spark, data_dir).withColumn("event_time", event_time("timestamp"))
    return sessions.longest_gaps(timed, "vehicle_id", "event_time")

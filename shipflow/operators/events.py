"""Row-wise event operators: parse, filter, add event time, price, label, format, encode.

All are narrow transformations (no shuffle) and work on batch and streaming
DataFrames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shipflow.functions import (
    encode_event_json,
    event_time,
    id_text,
    parsed_fields,
    price,
    stage_name,
    whole_second_text,
)
from shipflow.schema import EVENT_COLUMNS, EVENT_SCHEMA, HIGH_PRIORITY


def parse_events(df: DataFrame, col: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """Parse each JSON payload into the nine typed event columns.

    Junk (not JSON, truncated, an array, ``null``, ``{}``, NULL) gives a row of
    NULLs; a field of the wrong type is NULL on its own. ``keep`` names input
    columns carried in front of the event fields.
    """
    return df.select(*keep, *parsed_fields(col, EVENT_SCHEMA))


def parse_messages(messages: DataFrame) -> DataFrame:
    """One row per message: its id and the nine parsed event fields."""
    return parse_events(messages, "value", keep=("message_id",))


def with_event_time(df: DataFrame, col: str = "timestamp", alias: str = "timestamp_parsed") -> DataFrame:
    """Add the event time read from ISO-8601 text; unreadable text gives NULL, never an error."""
    return df.withColumn(alias, event_time(col))


def filter_priority(df: DataFrame, priority: str = HIGH_PRIORITY, col: str = "priority") -> DataFrame:
    """Rows whose priority equals ``priority`` exactly (case and spaces matter; NULL never matches)."""
    return df.where(F.col(col) == F.lit(priority))


def price_shipments(records: DataFrame, high_rate: float = 15.0, base_rate: float = 10.0) -> DataFrame:
    """Revenue of each record: weight times 15 for exactly 'High', else times 10, to two decimals."""
    return records.select(
        "record_id",
        "priority",
        "weight",
        price("weight", "priority", high_rate, base_rate).alias("revenue"),
    )


def stage_label(records: DataFrame, col: str = "status_idx") -> DataFrame:
    """Stage name of each zero-based stage number; out of range or NULL gives NULL."""
    return records.select("record_id", F.col(col), stage_name(col).alias("status"))


def format_event_fields(records: DataFrame) -> DataFrame:
    """Text ids from shipment and vehicle numbers, and the event time as whole-second text."""
    return records.select(
        "record_id",
        id_text("SH-", "shipment_no").alias("shipment_id"),
        id_text("V-", "vehicle_no").alias("vehicle_id"),
        whole_second_text("event_time").alias("timestamp"),
    )


def records_to_events(records: DataFrame) -> DataFrame:
    """Turn producer records into the nine-field events they are published as.

    Prices the record, names its stage and formats its ids and time; the
    record id is kept in front.
    """
    return records.select(
        "record_id",
        id_text("SH-", "shipment_no").alias("shipment_id"),
        F.col("origin"),
        F.col("destination"),
        id_text("V-", "vehicle_no").alias("vehicle_id"),
        F.col("weight"),
        F.col("priority"),
        price("weight", "priority").alias("revenue"),
        stage_name("status_idx").alias("status"),
        whole_second_text("event_time").alias("timestamp"),
    )


def encode_events(events: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Encode each event as a UTF-8 JSON ``value``: all nine keys, NULL as null."""
    return events.select(*keep, encode_event_json().cast(T.BinaryType()).alias("value"))


def event_messages(records: DataFrame) -> DataFrame:
    """Keyless message rows (``key`` NULL, ``value`` JSON bytes) for producer records."""
    events = records_to_events(records)
    return encode_events(events, keep=("record_id",)).select(
        "record_id", F.lit(None).cast(T.BinaryType()).alias("key"), "value"
    )

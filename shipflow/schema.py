"""Schemas, stage names and table names shared by every job.

The event schema is the fixed nine-field shape of one shipment status change.
It is applied on read, so a message that does not fit becomes NULLs instead of
an error.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The nine payload fields, in the order they are written and stored.
EVENT_COLUMNS = (
    "shipment_id",
    "origin",
    "destination",
    "vehicle_id",
    "weight",
    "priority",
    "revenue",
    "status",
    "timestamp",
)

NUMERIC_EVENT_COLUMNS = ("weight", "revenue")

EVENT_SCHEMA = T.StructType(
    [
        T.StructField(
            name,
            T.DoubleType() if name in NUMERIC_EVENT_COLUMNS else T.StringType(),
            True,
        )
        for name in EVENT_COLUMNS
    ]
)

# Shipment lifecycle stages, zero-based, in the order a shipment moves through them.
STAGES = (
    "Shipment Created",
    "Vehicle Assigned",
    "In Transit",
    "Out for Delivery",
    "Delivered",
)
DELIVERED_IDX = len(STAGES) - 1

# Price per kilogram: High priority pays the high rate, everything else the base rate.
HIGH_PRIORITY = "High"
HIGH_RATE = 15.0
BASE_RATE = 10.0

# Raw broker message, as a stream source or a stored message table hands it over.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("message_id", T.LongType(), True),
        T.StructField("msg_partition", T.IntegerType(), True),
        T.StructField("msg_offset", T.LongType(), True),
        T.StructField("msg_timestamp", T.TimestampType(), True),
        T.StructField("msg_key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
    ]
)

RECORD_SCHEMA = T.StructType(
    [
        T.StructField("record_id", T.LongType(), True),
        T.StructField("shipment_no", T.LongType(), True),
        T.StructField("origin", T.StringType(), True),
        T.StructField("destination", T.StringType(), True),
        T.StructField("vehicle_no", T.LongType(), True),
        T.StructField("weight", T.DoubleType(), True),
        T.StructField("priority", T.StringType(), True),
        T.StructField("status_idx", T.IntegerType(), True),
        T.StructField("event_time", T.TimestampType(), True),
    ]
)

# Result tables kept by the streaming job and read by the reports.
RESULT_SCHEMAS: dict[str, T.StructType] = {
    "shipments": EVENT_SCHEMA,
    "kpis": T.StructType(
        [
            T.StructField("total_shipments", T.LongType(), True),
            T.StructField("total_revenue", T.DoubleType(), True),
            T.StructField("avg_weight", T.DoubleType(), True),
        ]
    ),
    "city_metrics": T.StructType(
        [
            T.StructField("destination", T.StringType(), True),
            T.StructField("shipment_count", T.LongType(), True),
            T.StructField("revenue", T.DoubleType(), True),
            T.StructField("avg_weight", T.DoubleType(), True),
        ]
    ),
    "status_metrics": T.StructType(
        [
            T.StructField("status", T.StringType(), True),
            T.StructField("count", T.LongType(), True),
        ]
    ),
    "vehicle_metrics": T.StructType(
        [T.StructField("unique_vehicles", T.LongType(), True)]
    ),
    "high_priority_metrics": T.StructType(
        [
            T.StructField("destination", T.StringType(), True),
            T.StructField("shipment_count", T.LongType(), True),
            T.StructField("avg_weight", T.DoubleType(), True),
        ]
    ),
    "windowed_metrics": T.StructType(
        [
            T.StructField("window_start", T.StringType(), True),
            T.StructField("window_end", T.StringType(), True),
            T.StructField("destination", T.StringType(), True),
            T.StructField("shipment_count", T.LongType(), True),
            T.StructField("avg_weight", T.DoubleType(), True),
        ]
    ),
}

RESULT_TABLES = tuple(RESULT_SCHEMAS)

"""Small hand-checkable event sets built by the tests themselves.

All ids, cities and times below are made up for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shipflow.schema import EVENT_SCHEMA

# Ten events of four shipments; the last two share a timestamp.
GOLDEN_EVENTS = [
    ("SH-1001", "Delhi", "Mumbai", "V-100", 100.0, "High", 1500.0, "Shipment Created", "2024-03-01 09:00:00"),
    ("SH-1002", "Pune", "Mumbai", "V-101", 200.5, "Medium", 2005.0, "Shipment Created", "2024-03-01 09:00:03"),
    ("SH-1001", "Delhi", "Mumbai", "V-100", 100.0, "High", 1500.0, "Vehicle Assigned", "2024-03-01 09:00:09"),
    ("SH-1001", "Delhi", "Mumbai", "V-100", 100.0, "High", 1500.0, "In Transit", "2024-03-01 09:00:10"),
    ("SH-1003", "Chennai", "Delhi", "V-100", 10.0, "Low", 100.0, "Shipment Created", "2024-03-01 09:00:10"),
    ("SH-1001", "Delhi", "Mumbai", "V-100", 100.0, "High", 1500.0, "Out for Delivery", "2024-03-01 09:00:19"),
    ("SH-1004", "Mumbai", "Pune", "V-300", 1500.0, "High", 22500.0, "Shipment Created", "2024-03-01 09:00:20"),
    ("SH-1001", "Delhi", "Mumbai", "V-100", 100.0, "High", 1500.0, "Delivered", "2024-03-01 09:00:25"),
    ("SH-1002", "Pune", "Mumbai", "V-101", 200.5, "Medium", 2005.0, "Vehicle Assigned", "2024-03-01 09:00:41"),
    ("SH-1003", "Chennai", "Delhi", "V-100", 10.0, "Low", 100.0, "Vehicle Assigned", "2024-03-01 09:00:41"),
]

ALL_NULL = tuple([None] * 9)


def events(spark: SparkSession, rows=None) -> DataFrame:
    return spark.createDataFrame(GOLDEN_EVENTS if rows is None else rows, EVENT_SCHEMA)

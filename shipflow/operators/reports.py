"""Report frames for the dashboard: shares, headline cards, ordered charts, top-k tables
and the table audit.

Sorts give a total order: ties break on further columns and NULLs sort last.
A top-k keeps ``orderBy`` next to ``limit`` so Spark plans it as one
take-ordered step instead of a full sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shipflow.functions import count_text, money_text, weight_text, window_label
from shipflow.sources.versions import current_path


def _positioned(df: DataFrame, order: list[Column]) -> DataFrame:
    """Add ``position`` 1..n in ``order``. Use on small, already aggregated or limited frames."""
    return df.select(F.row_number().over(Window.orderBy(*order)).cast(T.IntegerType()).alias("position"), "*")


def status_share(status_metrics: DataFrame) -> DataFrame:
    """Each status's percent of all counted rows.

    The total is a window over the status table (one row per status text), so
    the input behind it is read once.
    """
    total = F.sum("count").over(Window.partitionBy())
    return status_metrics.withColumn("percent", F.lit(100.0) * F.col("count") / total)


def kpi_summary(kpis: DataFrame, vehicle_metrics: DataFrame) -> DataFrame:
    """Always one row of four headline numbers; a missing value or empty table shows as zero."""
    vehicles = vehicle_metrics.select(
        F.coalesce(F.max("unique_vehicles"), F.lit(0)).cast(T.LongType())
    ).scalar()
    return kpis.agg(
        F.coalesce(F.max("total_shipments"), F.lit(0)).cast(T.LongType()).alias("total_shipments"),
        F.coalesce(F.max("total_revenue"), F.lit(0.0)).cast(T.DoubleType()).alias("total_revenue"),
        F.coalesce(F.max("avg_weight"), F.lit(0.0)).cast(T.DoubleType()).alias("avg_weight"),
    ).withColumn("unique_vehicles", vehicles)


def format_kpis(summary: DataFrame) -> DataFrame:
    """The four headline cards as display text."""
    return summary.select(
        count_text("total_shipments").alias("shipments_text"),
        money_text("total_revenue").alias("revenue_text"),
        weight_text("avg_weight").alias("weight_text"),
        F.col("unique_vehicles").cast(T.LongType()).cast(T.StringType()).alias("vehicles_text"),
    )


def cities_by_volume(city_metrics: DataFrame) -> DataFrame:
    """Destinations by event count, smallest first, with their position."""
    return _positioned(
        city_metrics,
        [F.asc("shipment_count"), F.asc_nulls_last("destination")],
    ).select("position", "destination", "shipment_count", "revenue", "avg_weight")


def high_priority_ranking(high_priority_metrics: DataFrame) -> DataFrame:
    """Destinations by High-priority event count, largest first, with their position."""
    return _positioned(
        high_priority_metrics,
        [F.desc_nulls_last("shipment_count"), F.asc_nulls_last("destination")],
    ).select("position", "destination", "shipment_count", "avg_weight")


def latest_windows(windowed_metrics: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` window-and-city rows with the latest window end."""
    order = [F.desc_nulls_last("window_end"), F.asc_nulls_last("destination")]
    top = windowed_metrics.orderBy(*order).limit(n)
    return _positioned(top, order).select(
        "position", "window_start", "window_end", "destination", "shipment_count", "avg_weight"
    )


def window_rows_labelled(windowed_metrics: DataFrame) -> DataFrame:
    """Window rows with their 'HH:mm:ss - HH:mm:ss' label, as in the recent-windows table."""
    return windowed_metrics.withColumn("window_time", window_label())


# Display names of the dashboard's tables, column name to label.
RECENT_WINDOW_LABELS = {
    "window_time": "Time Window",
    "destination": "City",
    "shipment_count": "Shipments",
    "avg_weight": "Avg Weight (kg)",
}
EVENT_LOG_LABELS = {
    "timestamp": "Timestamp",
    "shipment_id": "Shipment ID",
    "priority": "Priority",
    "origin": "Origin",
    "destination": "Destination",
    "vehicle_id": "Vehicle ID",
    "weight": "Weight (kg)",
    "status": "Status",
    "revenue": "Revenue (₹)",
}


def recent_windows_table(windowed_metrics: DataFrame, n: int = 10) -> DataFrame:
    """The recent-windows table: the ``n`` latest window rows, labelled, with display column names."""
    latest = window_rows_labelled(latest_windows(windowed_metrics, n))
    return report_columns(latest, {"position": "position", **RECENT_WINDOW_LABELS})


RECENT_EVENT_ORDER = (
    "shipment_id",
    "status",
    "priority",
    "origin",
    "destination",
    "vehicle_id",
    "weight",
    "revenue",
)


def recent_events(events: DataFrame, n: int = 15) -> DataFrame:
    """The ``n`` events with the greatest timestamp text (compared as text, NULL last)."""
    order = [F.desc_nulls_last("timestamp")] + [F.asc_nulls_last(c) for c in RECENT_EVENT_ORDER]
    top = events.orderBy(*order).limit(n)
    return _positioned(top, order).select(
        "position",
        "timestamp",
        "shipment_id",
        "priority",
        "origin",
        "destination",
        "vehicle_id",
        "weight",
        "status",
        "revenue",
    )


def event_log_table(events: DataFrame, n: int = 15) -> DataFrame:
    """The live event log: the ``n`` most recent events with display column names."""
    return report_columns(recent_events(events, n), {"position": "position", **EVENT_LOG_LABELS})


def top_vehicles(events: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` vehicles with the most events, ties by vehicle id."""
    counts = (
        events.where(F.col("vehicle_id").isNotNull())
        .groupBy("vehicle_id")
        .agg(F.count(F.lit(1)).alias("events"))
    )
    order = [F.desc("events"), F.asc("vehicle_id")]
    return _positioned(counts.orderBy(*order).limit(n), order).select("position", "vehicle_id", "events")


def report_columns(df: DataFrame, labels: dict[str, str]) -> DataFrame:
    """Pick, order and relabel report columns: ``labels`` maps column name to display label."""
    return df.select(*[F.col(c).alias(label) for c, label in labels.items()])


def table_audit(spark: SparkSession, tables: dict[str, str]) -> DataFrame:
    """Per named table: whether it exists at its path and how many rows it holds."""
    parts = []
    for name, path in tables.items():
        current = current_path(spark, path)
        if current is not None:
            parts.append(
                spark.read.parquet(current).agg(
                    F.lit(name).alias("table_name"),
                    F.lit(True).alias("present"),
                    F.count(F.lit(1)).alias("row_count"),
                )
            )
        else:
            parts.append(
                spark.createDataFrame([(name, False, 0)], "table_name string, present boolean, row_count bigint")
            )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

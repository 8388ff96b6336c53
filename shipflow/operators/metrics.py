"""Aggregates over shipment events: headline KPIs, per-city, per-status, per-vehicle,
per-lane, per-day and per-window measures.

Every aggregate is a hash aggregate with a partial (map-side) step before its
shuffle, so a hot key such as one vehicle carrying a large share of events is
collapsed on the map side. Distinct counts use Spark's two-phase plan, which
shuffles on (key, value) before the per-key count. The functions take and return
DataFrames and also run on streams where Spark allows the aggregate.

"Shipments" in the headline measures means events: an event counts when its
shipment_id is not NULL, so a delivered shipment counts once per status change.
Money and weight are doubles; a NaN input makes its sum or mean NaN.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shipflow.functions import event_time
from shipflow.functions.formats import TIME_FORMAT
from shipflow.schema import HIGH_PRIORITY


def _event_measures() -> list[Column]:
    return [
        F.count("shipment_id").alias("shipment_count"),
        F.sum("revenue").alias("revenue"),
        F.avg("weight").alias("avg_weight"),
    ]


def overall_kpis(events: DataFrame) -> DataFrame:
    """One row: events with a shipment id, total revenue and mean weight. No input gives (0, NULL, NULL)."""
    return events.agg(
        F.count("shipment_id").alias("total_shipments"),
        F.sum("revenue").alias("total_revenue"),
        F.avg("weight").alias("avg_weight"),
    )


def headline_numbers(events: DataFrame) -> DataFrame:
    """One pass, one row: the three KPIs and the exact unique-vehicle count (NULL counted once).

    NULL revenue or weight shows as 0.0 and an empty input gives (0, 0.0, 0.0, 0).
    """
    return events.agg(
        F.count("shipment_id").alias("total_shipments"),
        F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("total_revenue"),
        F.coalesce(F.avg("weight"), F.lit(0.0)).alias("avg_weight"),
        (
            F.count_distinct("vehicle_id")
            + F.coalesce(F.max(F.col("vehicle_id").isNull().cast(T.LongType())), F.lit(0))
        ).alias("unique_vehicles"),
    )


def city_metrics(events: DataFrame, by: str = "destination") -> DataFrame:
    """Per city (exact text, NULL its own group): event count, revenue and mean weight."""
    return events.groupBy(by).agg(*_event_measures())


def status_metrics(events: DataFrame) -> DataFrame:
    """Rows per status text, counting rows whose shipment id is NULL too: a cumulative funnel."""
    return events.groupBy("status").agg(F.count(F.lit(1)).alias("count"))


def vehicle_event_counts(events: DataFrame) -> DataFrame:
    """Rows per vehicle text; NULL is a vehicle of its own."""
    return events.groupBy("vehicle_id").agg(F.count(F.lit(1)).alias("count"))


def unique_vehicles(events: DataFrame) -> DataFrame:
    """Exact number of distinct vehicle ids, where NULL counts as one more value if present."""
    return events.agg(
        (
            F.count_distinct("vehicle_id")
            + F.coalesce(F.max(F.col("vehicle_id").isNull().cast(T.LongType())), F.lit(0))
        ).alias("unique_vehicles")
    )


def high_priority_metrics(events: DataFrame, priority: str = HIGH_PRIORITY) -> DataFrame:
    """Per destination, count and mean weight of events whose priority equals ``priority`` exactly."""
    return (
        events.where(F.col("priority") == F.lit(priority))
        .groupBy("destination")
        .agg(F.count("shipment_id").alias("shipment_count"), F.avg("weight").alias("avg_weight"))
    )


def windowed(events: DataFrame, size: str, by: str, time_col: str = "timestamp_parsed") -> DataFrame:
    """Per epoch-aligned ``[start, end)`` window and ``by`` value: event count and mean weight.

    Rows with a NULL event time are left out; empty windows are absent. The
    window stays a struct so a stream can keep it as state; see ``flatten_window``.
    """
    return events.groupBy(F.window(time_col, size).alias("window"), F.col(by)).agg(
        F.count("shipment_id").alias("shipment_count"), F.avg("weight").alias("avg_weight")
    )


def flatten_window(df: DataFrame, by: str = "destination") -> DataFrame:
    """Replace the window struct by 'yyyy-MM-dd HH:mm:ss' text bounds."""
    return df.select(
        F.date_format("window.start", TIME_FORMAT).alias("window_start"),
        F.date_format("window.end", TIME_FORMAT).alias("window_end"),
        F.col(by),
        *[c for c in df.columns if c not in ("window", by)],
    )


def tumbling_metrics(events: DataFrame, size: str = "10 seconds", by: str = "destination") -> DataFrame:
    """Event count and mean weight per tumbling event-time window and ``by`` value, bounds as text."""
    timed = events.withColumn("timestamp_parsed", event_time("timestamp"))
    return flatten_window(windowed(timed.where(F.col("timestamp_parsed").isNotNull()), size, by), by)


def latest_tumbling_metrics(events: DataFrame, rows: int) -> DataFrame:
    """The rows of ``tumbling_metrics`` for the last days of the log, as many days as ``rows`` rows need.

    Only the event times are read over the whole log. The stretch that is aggregated starts at a midnight, which no
    10-second window crosses, and doubles until it holds enough rows. Its bound on the text lets the scan
    skip older data by the statistics of the files.
    """
    time = event_time("timestamp")
    first, last = events.agg(F.to_date(F.min(time)), F.to_date(F.max(time))).first()
    if last is None:
        return tumbling_metrics(events.where(F.lit(False)))
    days = 1
    while True:
        start = last - dt.timedelta(days=days - 1)
        # A time zone in the text can put its date a day before the UTC date.
        recent = events.where(F.col("timestamp") >= F.lit(str(start - dt.timedelta(days=1)))).where(time >= F.lit(start))
        windows = tumbling_metrics(recent)
        if start <= first or windows.limit(rows).count() == rows:
            return windows
        days *= 2


def partial_measures(events: DataFrame) -> DataFrame:
    """Counts and sums from one pass, small enough to roll every headline table up from.

    There is a row per destination, status and whether the priority is High (``per_vehicle`` false), and one per
    vehicle (``per_vehicle`` true).
    """
    keys = ["destination", "status", "high", "vehicle_id"]
    return events.withColumn("high", F.col("priority").eqNullSafe(HIGH_PRIORITY)).groupingSets(
        [[F.col(k) for k in keys[:3]], [F.col("vehicle_id")]], *keys
    ).agg(
        (F.grouping("vehicle_id") == 0).alias("per_vehicle"),
        F.count(F.lit(1)).alias("rows"),
        F.count("shipment_id").alias("shipments"),
        F.sum("revenue").alias("revenue"),
        F.sum("weight").alias("weight"),
        F.count("weight").alias("weights"),
    )


def roll_up(partial: DataFrame) -> dict[str, DataFrame]:
    """The headline tables, equal to those of the functions above, from ``partial_measures``."""
    cells = partial.where(~F.col("per_vehicle"))
    shipments = F.coalesce(F.sum("shipments"), F.lit(0))
    revenue, weight = F.sum("revenue"), F.try_divide(F.sum("weight"), F.sum("weights")).alias("avg_weight")
    return {
        "kpis": cells.agg(shipments.alias("total_shipments"), revenue.alias("total_revenue"), weight),
        "city_metrics": cells.groupBy("destination").agg(shipments.alias("shipment_count"), revenue.alias("revenue"), weight),
        "status_metrics": cells.groupBy("status").agg(F.sum("rows").alias("count")),
        "vehicle_metrics": partial.agg(F.count_if("per_vehicle").alias("unique_vehicles")),
        "high_priority_metrics": cells.where("high").groupBy("destination").agg(shipments.alias("shipment_count"), weight),
    }


def revenue_by_priority(events: DataFrame) -> DataFrame:
    """Per priority text: events, revenue, mean weight and percent of all revenue."""
    grouped = events.groupBy("priority").agg(
        F.count("shipment_id").alias("event_count"),
        F.sum("revenue").alias("revenue"),
        F.avg("weight").alias("avg_weight"),
    )
    # One row per priority text, so this window covers a handful of rows.
    total = F.sum("revenue").over(Window.partitionBy())
    # A total of exactly zero leaves shares undefined: NULL rather than an error.
    return grouped.withColumn("revenue_share", F.try_divide(F.lit(100.0) * F.col("revenue"), total))


def lane_matrix(events: DataFrame) -> DataFrame:
    """Per (origin, destination) lane: events, distinct shipments, revenue and mean weight."""
    return events.groupBy("origin", "destination").agg(
        F.count("shipment_id").alias("events"),
        F.count_distinct("shipment_id").alias("shipments"),
        F.sum("revenue").alias("revenue"),
        F.avg("weight").alias("avg_weight"),
    )


def _with_day(events: DataFrame) -> DataFrame:
    t = event_time("timestamp")
    return events.withColumn("day", F.to_date(t)).where(F.col("day").isNotNull())


def daily_kpis(events: DataFrame) -> DataFrame:
    """Per UTC event day: events, revenue, mean weight, distinct shipments and vehicles."""
    return _with_day(events).groupBy("day").agg(
        F.count("shipment_id").alias("events"),
        F.sum("revenue").alias("revenue"),
        F.avg("weight").alias("avg_weight"),
        F.count_distinct("shipment_id").alias("shipments"),
        F.count_distinct("vehicle_id").alias("vehicles"),
    )


def cumulative_daily_revenue(events: DataFrame) -> DataFrame:
    """Revenue per event day and its running total in date order.

    The running total is a window over the per-day table, whose size is the
    number of calendar days covered, not the number of events.
    """
    daily = _with_day(events).groupBy("day").agg(F.sum("revenue").alias("revenue"))
    w = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn("running_revenue", F.sum("revenue").over(w))


def vehicle_utilization(events: DataFrame) -> DataFrame:
    """Per vehicle: events, distinct shipments and destinations, first and last event time."""
    t = event_time("timestamp")
    return (
        events.where(F.col("vehicle_id").isNotNull())
        .withColumn("_t", t)
        .groupBy("vehicle_id")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_distinct("shipment_id").alias("shipments"),
            F.count_distinct("destination").alias("destinations"),
            F.min("_t").alias("first_event_time"),
            F.max("_t").alias("last_event_time"),
        )
    )


def priority_mix_by_day(events: DataFrame) -> DataFrame:
    """Per UTC event day and priority text: created shipments and their percent of the day.

    A created shipment is a distinct shipment id with a 'Shipment Created' row
    that day; the day's total is a window over the small per-day table.
    """
    created = _with_day(events).where(
        F.col("shipment_id").isNotNull() & (F.col("status") == F.lit("Shipment Created"))
    )
    per_priority = created.groupBy("day", "priority").agg(F.count_distinct("shipment_id").alias("shipments"))
    day_total = F.sum("shipments").over(Window.partitionBy("day"))
    return per_priority.withColumn("pct_of_day", F.lit(100.0) * F.col("shipments") / day_total)

"""Data-quality checks on the log and the message stream: column profile, attribute
conflicts, price-rule breaks, repeated payloads and events, late arrivals and
ingest validation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shipflow.functions import event_time, price
from shipflow.operators.events import parse_events
from shipflow.schema import EVENT_COLUMNS
from shipflow.session import checkpoint_root

_MICROS = 1_000_000.0


def log_quality_profile(events: DataFrame, columns: tuple[str, ...] = EVENT_COLUMNS) -> DataFrame:
    """One row per column: rows, NULLs, NaNs, distinct non-NULL values, and all-NULL rows.

    Row, NULL and NaN counts come from one pass. Each column's distinct count is
    its own aggregate over that column alone: on a columnar table every such
    scan reads a single column, and no row is copied once per column as a
    combined multi-column distinct aggregate would do.
    """
    types = {f.name: f.dataType for f in events.schema.fields}
    all_null = F.lit(True)
    for c in columns:
        all_null = all_null & F.col(c).isNull()
    measures = [F.count(F.lit(1)).alias("rows"), F.count(F.when(all_null, 1)).alias("all_null_rows")]
    for i, c in enumerate(columns):
        is_float = isinstance(types[c], (T.DoubleType, T.FloatType))
        measures += [
            F.count(F.when(F.col(c).isNull(), 1)).alias(f"nulls_{i}"),
            (F.count(F.when(F.isnan(c), 1)) if is_float else F.lit(0).cast(T.LongType())).alias(f"nans_{i}"),
        ]
    counts = events.agg(*measures)
    per_column = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.col(f"nulls_{i}").alias("nulls"),
                    F.col(f"nans_{i}").alias("nans"),
                )
                for i, c in enumerate(columns)
            ]
        )
    )
    counted = counts.select("rows", "all_null_rows", per_column.alias("p")).select(
        "p.column_name", "rows", "p.nulls", "p.nans", "all_null_rows"
    )
    distinct = None
    for c in columns:
        one = events.select(F.lit(c).alias("column_name"), F.count_distinct(c).alias("distinct_values"))
        distinct = one if distinct is None else distinct.unionByName(one)
    # Nine rows on each side.
    return counted.join(F.broadcast(distinct), "column_name").select(
        "column_name", "rows", "nulls", "nans", "distinct_values", "all_null_rows"
    )


FIXED_ATTRIBUTES = ("origin", "destination", "vehicle_id", "weight", "priority", "revenue")


def shipment_attribute_conflicts(events: DataFrame, columns: tuple[str, ...] = FIXED_ATTRIBUTES) -> DataFrame:
    """Shipments and attribute columns holding more than one distinct non-NULL value.

    Least and greatest values tell which shipments have a conflict at all; only the rows of
    those few go into the distinct counts, which copy each row once per column.
    """
    differs = F.lit(False)
    for c in columns:
        differs = differs | F.coalesce(F.min(c) != F.max(c), F.lit(False))
    known = events.where(F.col("shipment_id").isNotNull())
    suspects = known.groupBy("shipment_id").agg(differs.alias("differs")).where("differs").select("shipment_id")
    per_shipment = (
        known.join(suspects, "shipment_id", "left_semi")
        .groupBy("shipment_id")
        .agg(*[F.count_distinct(c).alias(f"d_{i}") for i, c in enumerate(columns)])
    )
    per_column = F.explode(
        F.array(
            *[
                F.struct(F.lit(c).alias("column_name"), F.col(f"d_{i}").alias("distinct_values"))
                for i, c in enumerate(columns)
            ]
        )
    )
    return (
        per_shipment.select("shipment_id", per_column.alias("p"))
        .select("shipment_id", "p.column_name", "p.distinct_values")
        .where(F.col("distinct_values") > 1)
    )


def revenue_rule_violations(events: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Rows whose revenue differs from the price rule by more than ``tolerance``."""
    usable = (
        F.col("weight").isNotNull()
        & F.col("revenue").isNotNull()
        & ~F.isnan("weight")
        & ~F.isnan("revenue")
    )
    return (
        events.where(usable)
        .withColumn("expected_revenue", price("weight", "priority"))
        .where(F.abs(F.col("revenue") - F.col("expected_revenue")) > F.lit(tolerance))
    )


def duplicate_messages(messages: DataFrame) -> DataFrame:
    """Payloads sent two or more times: copies, first and last id, time span.

    Payloads are told apart by their SHA-256 digest, so the shuffle carries 32 bytes of each.
    """
    return (
        messages.where(F.col("value").isNotNull())
        .groupBy(F.unhex(F.sha2("value", 256)).alias("digest"))
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("message_id").alias("first_message_id"),
            F.max("message_id").alias("last_message_id"),
            F.min("msg_timestamp").alias("_first"),
            F.max("msg_timestamp").alias("_last"),
        )
        .where(F.col("copies") > 1)
        .select(
            "first_message_id",
            "last_message_id",
            "copies",
            ((F.unix_micros("_last") - F.unix_micros("_first")) / F.lit(_MICROS)).alias("span_seconds"),
        )
    )


def distinct_events(parsed: DataFrame) -> DataFrame:
    """One row per distinct parsed event with a shipment id: first message id and copy count.

    Events are equal when all nine fields are (NULL equals NULL, NaN equals NaN).
    """
    return (
        parsed.where(F.col("shipment_id").isNotNull())
        .groupBy(*EVENT_COLUMNS)
        .agg(F.min("message_id").alias("first_message_id"), F.count(F.lit(1)).alias("copies"))
        .select("first_message_id", *EVENT_COLUMNS, "copies")
    )


def late_arrivals(
    messages: DataFrame,
    delay_seconds: float = 10.0,
) -> DataFrame:
    """Messages whose event time is more than ``delay_seconds`` behind the latest event time
    already received (arrival order: msg_timestamp, then message_id).

    The running maximum over arrival order is computed as a distributed prefix
    scan: messages are range-partitioned by arrival into buckets of like size, a
    window gives the maximum of earlier rows inside each bucket, and a running
    maximum over the small per-bucket table carries in everything received in
    earlier buckets. A burst that arrives at one moment is split by message id.
    The narrow (id, arrival, event time) table is checkpointed before the range
    bounds are sampled, so payloads are parsed once, and again with its buckets,
    so both parts see the same ones.
    """
    checkpoint_root(messages.sparkSession)
    parsed = parse_events(messages, "value", keep=("message_id", "msg_timestamp"))
    timed = (
        parsed.select(
            "message_id",
            "msg_timestamp",
            event_time("timestamp").alias("event_time"),
        )
        .where(F.col("event_time").isNotNull())
        .checkpoint()
        .repartitionByRange("msg_timestamp", "message_id")
        .withColumn("bucket", F.spark_partition_id())
        .checkpoint()
    )
    inside = Window.partitionBy("bucket").orderBy("msg_timestamp", "message_id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    with_inside = timed.withColumn("inside_max", F.max("event_time").over(inside))
    bucket_max = timed.groupBy("bucket").agg(F.max("event_time").alias("bucket_max"))
    # One row per bucket, of which there are as many as shuffle partitions.
    carried = bucket_max.withColumn(
        "carry_max",
        F.max("bucket_max").over(Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)),
    ).select("bucket", "carry_max")
    prior = with_inside.join(carried, "bucket").withColumn(
        "prior_max", F.greatest("inside_max", "carry_max")
    )
    lateness = (F.unix_micros("prior_max") - F.unix_micros("event_time")) / F.lit(_MICROS)
    return (
        prior.withColumn("lateness_seconds", lateness)
        .where(F.col("lateness_seconds") > F.lit(float(delay_seconds)))
        .select("message_id", "event_time", "prior_max", "lateness_seconds")
    )


def validate_events(parsed: DataFrame) -> DataFrame:
    """Add ``reason`` (why an event cannot enter the log, NULL if it can) and ``valid``."""
    reason = F.when(F.col("shipment_id").isNull(), F.lit("missing_shipment_id")).when(
        event_time("timestamp").isNull(), F.lit("bad_event_time")
    )
    return parsed.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull())


def validate_messages(messages: DataFrame) -> DataFrame:
    """Per message: whether its parsed event may enter the log, and if not, why."""
    parsed = parse_events(messages, "value", keep=("message_id",))
    return validate_events(parsed).select("message_id", "valid", "reason")


__all__ = [
    "distinct_events",
    "duplicate_messages",
    "late_arrivals",
    "log_quality_profile",
    "revenue_rule_violations",
    "shipment_attribute_conflicts",
    "validate_events",
    "validate_messages",
]

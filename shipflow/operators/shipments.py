"""One row per shipment, and what follows from it: the load of each vehicle and the daily backlog.

The log has a row per event, so weight and revenue summed over it count a shipment several times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shipflow.functions import event_time, stage_position
from shipflow.schema import EVENT_COLUMNS

ATTRIBUTES = ("origin", "destination", "vehicle_id", "weight", "priority", "revenue")
STAGE_TIMES = ("created_time", "assigned_time", "in_transit_time", "out_for_delivery_time", "delivered_time")


def shipment_facts(events: DataFrame) -> DataFrame:
    """Each shipment's attributes and the earliest time of each of its stages.

    An attribute is the value that most of the shipment's distinct rows carry, the least one of several,
    leaving out NULL and NaN. Rows are counted per shipment and value before any value is chosen, so
    a shipment with very many rows needs no more memory than another. Rows alike in all attributes become
    one before that, as each row is then counted once for every attribute.
    """
    time, stage = event_time("timestamp"), stage_position("status")
    distinct = events.where(F.col("shipment_id").isNotNull()).select(*EVENT_COLUMNS).distinct()
    alike = distinct.groupBy("shipment_id", *ATTRIBUTES).agg(
        F.count("*").alias("n"), *[F.min(F.when(stage == k, time)).alias(name) for k, name in enumerate(STAGE_TIMES)])
    counts = alike.groupingSets([[F.col("shipment_id"), F.col(name)] for name in ATTRIBUTES], "shipment_id", *ATTRIBUTES).agg(
        F.sum("n").alias("n"), *[F.min(name).alias(name) for name in STAGE_TIMES])

    def usual(name: str):
        known = F.col(name).isNotNull()
        if name in ("weight", "revenue"):
            known = known & ~F.isnan(name)
        return F.min(F.when(known, F.struct(-F.col("n"), F.col(name).alias("value"))))["value"].alias(name)

    return counts.groupBy("shipment_id").agg(
        *[usual(name) for name in ATTRIBUTES], *[F.min(name).alias(name) for name in STAGE_TIMES])


def vehicle_peak_load(events: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """Per vehicle, the greatest total weight aboard at one moment, and the start of a span with that load.

    A shipment is aboard from ``in_transit_time`` until before ``delivered_time``, or for good. The changes
    of a vehicle's load are summed in order within buckets of time, and what is aboard at the start of a
    bucket is carried over from those before it, so that a busy vehicle is spread over many tasks.
    """
    facts = shipment_facts(events).where(
        F.col("vehicle_id").isNotNull() & F.col("in_transit_time").isNotNull() & (F.col("weight") > 0)
        & (F.col("weight") < float("inf")) & (F.col("delivered_time").isNull() | (F.col("delivered_time") > F.col("in_transit_time"))))
    change = F.explode(F.array(F.struct(F.col("in_transit_time").alias("time"), F.col("weight").alias("change")),
                               F.struct(F.col("delivered_time").alias("time"), (-F.col("weight")).alias("change"))))
    changes = facts.select("vehicle_id", change.alias("c")).select("vehicle_id", "c.*").where("time is not null").groupBy(
        "vehicle_id", F.floor(F.unix_seconds("time") / bucket_seconds).alias("bucket"), "time").agg(F.sum("change").alias("change"))
    in_order = Window.partitionBy("vehicle_id", "bucket").orderBy("time").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    buckets = changes.withColumn("load", F.sum("change").over(in_order)).groupBy("vehicle_id", "bucket").agg(
        F.sum("change").alias("change"), F.max(F.struct("load", "time")).alias("peak"))
    before = Window.partitionBy("vehicle_id").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = F.coalesce(F.sum("change").over(before), F.lit(0.0))
    return buckets.select("vehicle_id", (carried + F.col("peak.load")).alias("load"), F.col("peak.time").alias("time")).groupBy(
        "vehicle_id").agg(F.max(F.struct("load", "time")).alias("peak")).select(
        "vehicle_id", F.col("peak.load").alias("peak_weight"), F.col("peak.time").alias("peak_time"))


def daily_backlog(events: DataFrame) -> DataFrame:
    """Per destination and day with a creation or delivery: shipments created, delivered, and open at the day's end."""
    facts = shipment_facts(events).where(F.col("created_time").isNotNull())
    days = F.explode(F.array(F.struct(F.to_date("created_time").alias("day"), F.lit(1).alias("created"), F.lit(0).alias("delivered")),
                             F.struct(F.to_date("delivered_time").alias("day"), F.lit(0).alias("created"), F.lit(1).alias("delivered"))))
    counts = facts.select("destination", days.alias("d")).select("destination", "d.*").where("day is not null").groupBy("destination", "day").agg(
        F.sum("created").alias("created"), F.sum("delivered").alias("delivered"))
    upto = Window.partitionBy("destination").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return counts.withColumn("open_shipments", F.sum(F.col("created") - F.col("delivered")).over(upto))

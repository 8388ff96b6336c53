"""Per-shipment state over the message stream: the set of active shipments and a
current-state row per shipment.

The state store keeps, per shipment, the highest stage reached (a maximum, so
late or repeated events never lower it), the latest event time and the event
count. Update mode emits only shipments changed by a micro-batch, and those are
logged in a keyed table (see ``shipflow.streaming.keyed_tables``), so what a
batch writes follows the batch, not the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from shipflow.functions import event_time, stage_name, stage_position
from shipflow.schema import DELIVERED_IDX
from shipflow.streaming.keyed_tables import KeyedTableWriter
from shipflow.streaming.pipeline import with_trigger

SHIPMENT_STATE_SCHEMA = T.StructType(
    [
        T.StructField("shipment_id", T.StringType(), True),
        T.StructField("status", T.StringType(), True),
        T.StructField("stage_idx", T.IntegerType(), True),
        T.StructField("last_event_time", T.TimestampType(), True),
        T.StructField("event_count", T.LongType(), True),
    ]
)

ACTIVE_SHIPMENTS_SCHEMA = T.StructType(
    [
        T.StructField("shipment_id", T.StringType(), True),
        T.StructField("status", T.StringType(), True),
    ]
)


def shipment_state_updates(events: DataFrame) -> DataFrame:
    """Streaming aggregate of per-shipment state, keyed by shipment id."""
    return (
        events.where(F.col("shipment_id").isNotNull())
        .groupBy("shipment_id")
        .agg(
            F.max(stage_position("status")).alias("stage_idx"),
            F.max(event_time("timestamp")).alias("last_event_time"),
            F.count(F.lit(1)).alias("event_count"),
        )
        .select(
            "shipment_id",
            stage_name("stage_idx").alias("status"),
            F.col("stage_idx").cast(T.IntegerType()).alias("stage_idx"),
            "last_event_time",
            "event_count",
        )
    )


def start_shipment_state(
    events: DataFrame,
    target: str,
    checkpoint: str,
    interval: str = "2 seconds",
    available_now: bool = False,
) -> StreamingQuery:
    """Keep one current-state row per shipment in ``target``, upserted every micro-batch."""

    writer = (
        shipment_state_updates(events)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(KeyedTableWriter(target, ["shipment_id"], SHIPMENT_STATE_SCHEMA))
    )
    return with_trigger(writer, interval, available_now).start()


def start_active_shipments(
    events: DataFrame,
    target: str,
    checkpoint: str,
    interval: str = "2 seconds",
    available_now: bool = False,
) -> StreamingQuery:
    """Keep the set of shipments not yet delivered, with their current stage, in ``target``.

    A shipment enters when its first stage event arrives and leaves when any
    Delivered event arrives; a late earlier-stage event cannot bring it back
    because the stored stage is a maximum.
    """

    upsert = KeyedTableWriter(
        target,
        ["shipment_id"],
        ACTIVE_SHIPMENTS_SCHEMA,
        keep=F.col("stage_idx").isNotNull() & (F.col("stage_idx") < DELIVERED_IDX),
        prepare=lambda changes: changes.select("shipment_id", "status", "stage_idx"),
    )
    writer = (
        shipment_state_updates(events)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(upsert)
    )
    return with_trigger(writer, interval, available_now).start()

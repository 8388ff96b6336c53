"""Jobs over the producer's records (``shipment_records``): pricing, labels, formats
and publishing them as event messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from shipflow.operators import events as ev
from shipflow.plans.inputs import records
from shipflow.session import new_work_dir
from shipflow.sources.sinks import kafka_sink, publish_messages


def price_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue of each record under the price rule."""
    return ev.price_shipments(records(spark, data_dir))


def stage_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage name of each record's stage number."""
    return ev.stage_label(records(spark, data_dir))


def format_event_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text shipment and vehicle ids and whole-second event time of each record."""
    return ev.format_event_fields(records(spark, data_dir))


PUBLISHED_SCHEMA = T.StructType(
    [
        T.StructField("record_id", T.LongType(), True),
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
    ]
)


def publish_records(spark: SparkSession, data_dir: str, topic_path: str) -> None:
    """Publish every record as a keyless JSON event message to the topic at ``topic_path``."""
    publish_messages(ev.event_messages(records(spark, data_dir)), topic_path)


def publish_to_kafka(spark: SparkSession, data_dir: str, servers: str, topic: str) -> None:
    """Publish every record as a keyless JSON event message to a Kafka topic."""
    kafka_sink(ev.event_messages(records(spark, data_dir)), servers, topic)


def publish_shipment_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the records as messages, then read the topic back and parse each message.

    Returns the published message contents with their record id.
    """
    topic = f"{new_work_dir(spark, 'publish')}/shipment-events"
    publish_records(spark, data_dir, topic)
    published = spark.read.schema(PUBLISHED_SCHEMA).parquet(topic)
    return ev.parse_events(published, "value", keep=("record_id",))

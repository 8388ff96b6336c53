"""Jobs that keep clean tables: events from raw messages, bills, and one history over all sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from shipflow.operators import cleaning
from shipflow.operators.events import records_to_events
from shipflow.plans.inputs import log, messages, parsed_messages, records
from shipflow.session import new_work_dir
from shipflow.sources.tables import read_result_table
from shipflow.sources.versions import version_path, versions

BILL_SCHEMA = T.StructType(
    [
        T.StructField("shipment_id", T.StringType(), True),
        T.StructField("delivered_time", T.TimestampType(), True),
        T.StructField("weight", T.DoubleType(), True),
        T.StructField("priority", T.StringType(), True),
        T.StructField("amount", T.DoubleType(), True),
    ]
)


def write_clean_events(raw: DataFrame, out_root: str) -> DataFrame:
    """Write ``events`` and ``unusable_messages`` (with their raw value) into the new folder ``out_root``.

    Messages are parsed once, into ``readable``; the spelling of cities depends on all of them. The spellings
    are read back from a file, so Spark broadcasts them only if that file is small.
    """
    spark = raw.sparkSession
    cleaning.readable_events(raw).write.parquet(f"{out_root}/readable")
    readable = spark.read.parquet(f"{out_root}/readable")
    cleaning.rare_spellings(readable).write.parquet(f"{out_root}/city_spellings")
    spellings = spark.read.parquet(f"{out_root}/city_spellings")
    readable.where("not usable").select("message_id", "value").write.parquet(f"{out_root}/unusable_messages")
    cleaning.distinct_clean_events(readable, spellings).write.parquet(f"{out_root}/events")
    return spark.read.schema(cleaning.CLEAN_SCHEMA).parquet(f"{out_root}/events")


def clean_shipment_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean event table from the raw messages; unusable messages are set aside."""
    return write_clean_events(messages(spark, data_dir), new_work_dir(spark, "clean-events"))


def write_bills(events: DataFrame, out_root: str) -> DataFrame:
    """Add bills for delivered shipments to the table ``bills``, leaving out those that it already holds.

    Delivered shipments without a weight go to a new version of ``unbilled``. Running the job again, also after a
    run that broke off, bills no shipment twice: new bills appear together when their write is complete.
    """
    spark = events.sparkSession
    delivered = cleaning.delivery_bills(events).select(*BILL_SCHEMA.fieldNames())
    billed = read_result_table(spark, f"{out_root}/bills", BILL_SCHEMA).select("shipment_id")
    new = delivered.where("weight is not null").join(billed, "shipment_id", "left_anti")
    new.select(*BILL_SCHEMA.fieldNames()).write.mode("append").parquet(f"{out_root}/bills")
    number = max(versions(spark, f"{out_root}/unbilled", complete=False), default=-1) + 1
    delivered.where("weight is null").select("shipment_id", "delivered_time").write.parquet(
        version_path(f"{out_root}/unbilled", number))
    return read_result_table(spark, f"{out_root}/bills", BILL_SCHEMA)


def bill_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """One bill per delivered shipment on the message stream, at the price rule."""
    return write_bills(clean_shipment_events(spark, data_dir), new_work_dir(spark, "bills"))


def merge_event_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Producer records, messages and stored log as one event history, with each source's copies."""
    return cleaning.merge_sources(
        record=records_to_events(records(spark, data_dir)),
        message=parsed_messages(spark, data_dir),
        log=log(spark, data_dir),
    )

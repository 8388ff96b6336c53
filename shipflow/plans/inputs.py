"""Typed reads of the input tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shipflow.operators.events import parse_messages
from shipflow.schema import EVENT_SCHEMA, MESSAGE_SCHEMA, RECORD_SCHEMA
from shipflow.session import configure
from shipflow.sources.tables import read_table


def log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored, already parsed event log (nine columns)."""
    configure(spark)
    return read_table(spark, data_dir, "shipment_log", EVENT_SCHEMA)


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored broker messages."""
    configure(spark)
    return read_table(spark, data_dir, "shipment_messages", MESSAGE_SCHEMA)


def parsed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message parsed into its id and nine event fields."""
    return parse_messages(messages(spark, data_dir))


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The producer's status-change records."""
    configure(spark)
    return read_table(spark, data_dir, "shipment_records", RECORD_SCHEMA)


def stage_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return read_table(spark, data_dir, "stage_catalog")

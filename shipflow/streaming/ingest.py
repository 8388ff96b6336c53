"""Ingest jobs: parse the message stream into the event log, optionally validating
each event and sending the rest to a quarantine table with a reason."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shipflow.operators.events import parse_events
from shipflow.operators.quality import validate_events
from shipflow.schema import EVENT_COLUMNS
from shipflow.streaming.pipeline import start_ingest, with_trigger


def start_log_ingest(
    messages: DataFrame,
    target: str,
    checkpoint: str,
    interval: str = "1 second",
    available_now: bool = False,
) -> StreamingQuery:
    """Parse every message against the nine-field schema and append it to the log.

    Unparseable messages become all-NULL rows and repeats stay repeated; each
    non-empty micro-batch is written once per batch id, so a restart from the
    checkpoint neither loses nor repeats rows.
    """
    return start_ingest(parse_events(messages, "value"), target, checkpoint, interval, available_now)


def start_validated_ingest(
    messages: DataFrame,
    log_target: str,
    quarantine_target: str,
    checkpoint: str,
    interval: str = "1 second",
    available_now: bool = False,
) -> StreamingQuery:
    """Send events with a shipment id and a readable event time to the log, and every other
    message, with its raw value and the reason, to the quarantine table."""
    parsed = validate_events(parse_events(messages, "value", keep=("message_id", "value")))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            if batch.isEmpty():
                return
            part = f"batch_id={int(batch_id)}"
            valid = batch.where(F.col("valid")).select("message_id", *EVENT_COLUMNS)
            valid.write.mode("overwrite").parquet(f"{log_target}/{part}")
            rejected = batch.where(~F.col("valid")).select("message_id", "value", "reason")
            rejected.write.mode("overwrite").parquet(f"{quarantine_target}/{part}")
        finally:
            batch.unpersist()

    writer = parsed.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return with_trigger(writer, interval, available_now).start()

"""Reading and writing tables, message streams and SQL databases."""

from shipflow.sources.tables import (
    read_message_stream,
    read_result_table,
    read_table,
    table_exists,
    table_path,
)
from shipflow.sources.sinks import (
    append_batch,
    jdbc_sink,
    kafka_sink,
    kafka_source,
    publish_messages,
    snapshot_batch,
)

__all__ = [
    "append_batch",
    "jdbc_sink",
    "kafka_sink",
    "kafka_source",
    "publish_messages",
    "read_message_stream",
    "read_result_table",
    "read_table",
    "snapshot_batch",
    "table_exists",
    "table_path",
]

"""Helpers that lay out message files as a stream source, one file per micro-batch."""

from __future__ import annotations

import json
import os
import tempfile
import time

import pyarrow as pa
import pyarrow.parquet as pq

MESSAGE_ARROW_SCHEMA = pa.schema(
    [
        ("message_id", pa.int64()),
        ("msg_partition", pa.int32()),
        ("msg_offset", pa.int64()),
        ("msg_timestamp", pa.timestamp("us")),
        ("msg_key", pa.binary()),
        ("value", pa.binary()),
    ]
)


def payload(event: tuple | None) -> bytes | None:
    """JSON bytes of a nine-field event tuple (None stays None)."""
    if event is None:
        return None
    keys = ("shipment_id", "origin", "destination", "vehicle_id", "weight", "priority", "revenue", "status", "timestamp")
    return json.dumps(dict(zip(keys, event))).encode("utf-8")


def new_source(base: str | None = None) -> str:
    """A fresh data folder whose ``shipment_messages.parquet`` is a folder of files."""
    root = tempfile.mkdtemp(prefix="stream-src-", dir=base)
    os.makedirs(f"{root}/shipment_messages.parquet")
    return root


def add_batch(root: str, values: list[bytes | None], first_id: int) -> int:
    """Write one file of messages; later files get later modification times."""
    folder = f"{root}/shipment_messages.parquet"
    n = len(os.listdir(folder))
    ids = list(range(first_id, first_id + len(values)))
    table = pa.table(
        {
            "message_id": ids,
            "msg_partition": [0] * len(values),
            "msg_offset": ids,
            "msg_timestamp": [1_700_000_000_000_000 + i * 1_000_000 for i in ids],
            "msg_key": [None] * len(values),
            "value": values,
        },
        schema=MESSAGE_ARROW_SCHEMA,
    )
    path = f"{folder}/part-{n:05d}.parquet"
    pq.write_table(table, path)
    stamp = time.time() - 1000 + n
    os.utime(path, (stamp, stamp))
    return first_id + len(values)

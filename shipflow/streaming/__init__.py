"""Structured Streaming jobs: ingest, running aggregates, stateful shipment tracking,
and the fan-out of one event stream to the result tables."""

from shipflow.streaming.pipeline import (
    DEFAULT_TRIGGERS,
    append_sink,
    for_each_batch,
    run_bounded,
    snapshot_sink,
    start_pipeline,
    with_trigger,
)
from shipflow.streaming.running import RUNNING_METRICS, running_aggregate, start_running_aggregate

__all__ = [
    "DEFAULT_TRIGGERS",
    "RUNNING_METRICS",
    "append_sink",
    "for_each_batch",
    "snapshot_sink",
    "with_trigger",
    "run_bounded",
    "running_aggregate",
    "start_pipeline",
    "start_running_aggregate",
]

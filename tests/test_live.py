"""The live command, the options of its Kafka source, and snapshots read while they change."""

from __future__ import annotations

import os
import tempfile
from types import SimpleNamespace

import pytest

from shipflow import live
from shipflow.schema import EVENT_SCHEMA, RESULT_SCHEMAS
from shipflow.sources.sinks import kafka_messages, kafka_source, snapshot_batch
from shipflow.sources.tables import read_result_table
from shipflow.sources.versions import version_path
from tests.golden import GOLDEN_EVENTS
from tests.streams import add_batch, new_source, payload


class Reader:
    """Records the calls made on a stream reader."""

    def __init__(self):
        self.options = {}

    def format(self, name):
        self.options["format"] = name
        return self

    def option(self, key, value):
        self.options[key] = value
        return self

    def load(self):
        return self.options


def test_live_run_writes_log_and_aggregates_until_the_timeout(spark):
    root, out = new_source(), tempfile.mkdtemp()
    add_batch(root, [payload(e) for e in GOLDEN_EVENTS], 0)
    assert live.main([out, "--messages", root, "--timeout", "30"]) == 0
    assert read_result_table(spark, f"{out}/tables/shipments", EVENT_SCHEMA).count() == len(GOLDEN_EVENTS)
    kpis = read_result_table(spark, f"{out}/tables/kpis", RESULT_SCHEMAS["kpis"]).collect()
    assert [r["total_shipments"] for r in kpis] == [len(GOLDEN_EVENTS)]


@pytest.mark.parametrize("args", [[], ["--servers", "a:1"], ["--servers", "a:1", "--topic", "t", "--messages", "m"]])
def test_live_needs_one_source(args):
    with pytest.raises(SystemExit):
        live.main(["out", *args])


def test_kafka_source_reads_a_topic_from_its_start():
    options = kafka_source(SimpleNamespace(readStream=Reader()), "a:1,b:1", "events", max_offsets_per_trigger=500)
    assert options == {
        "format": "kafka", "kafka.bootstrap.servers": "a:1,b:1", "subscribe": "events",
        "startingOffsets": "earliest", "failOnDataLoss": "true", "maxOffsetsPerTrigger": "500",
    }


def test_kafka_messages_have_no_key_and_bytes_as_value(spark):
    frame = kafka_messages(spark.createDataFrame([("{}", 1), (None, 2)], "value string, extra int"))
    assert frame.dtypes == [("key", "binary"), ("value", "binary")]
    assert [tuple(r) for r in frame.collect()] == [(None, bytearray(b"{}")), (None, None)]


def test_reader_sees_the_old_snapshot_until_the_new_one_is_complete(spark):
    target, schema = f"{tempfile.mkdtemp()}/kpis", RESULT_SCHEMAS["kpis"]

    def total():
        return [r["total_shipments"] for r in read_result_table(spark, target, schema).collect()]

    os.makedirs(version_path(target, 0))
    assert total() == []
    write = snapshot_batch(target)
    for n in range(1, 6):
        write(spark.createDataFrame([(n, 1.0, 2.0)], schema), n)
        os.makedirs(version_path(target, n + 1), exist_ok=True)
        assert total() == [n]
        os.rmdir(version_path(target, n + 1))
    # A new run starts at batch 0 again and still replaces the table.
    snapshot_batch(target)(spark.createDataFrame([(9, 1.0, 2.0)], schema), 0)
    assert total() == [9]

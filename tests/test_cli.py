"""The command-line runner lists the jobs and writes a job's result."""

from __future__ import annotations

import tempfile

from shipflow.__main__ import main, ready_jobs
from shipflow.plans import record_reports


def test_list_names_every_job(capsys):
    assert main(["--list"]) == 0
    out = capsys.readouterr().out
    assert len(out.strip().splitlines()) == len(ready_jobs())
    assert "city_metrics: " in out


def test_job_result_is_written(spark, sf001):
    target = f"{tempfile.mkdtemp()}/funnel"
    assert main(["stage_funnel_shipments", sf001, "--output", target]) == 0
    assert spark.read.parquet(target).count() == 5


def test_events_are_published_to_kafka(spark, sf001, monkeypatch):
    sent = []
    monkeypatch.setattr(record_reports, "kafka_sink", lambda df, servers, topic: sent.append((df.count(), servers, topic)))
    assert main(["publish_shipment_events", sf001, "--kafka-servers", "broker:9092", "--topic", "events"]) == 0
    assert sent == [(spark.read.parquet(f"{sf001}/shipment_records.parquet").count(), "broker:9092", "events")]

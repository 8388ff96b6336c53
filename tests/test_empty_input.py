"""Every job runs on empty input tables and gives the documented empty-input answers."""

from __future__ import annotations

import inspect
import tempfile

import pytest

from shipflow.plans import log_reports, message_reports, record_reports, stream_jobs, tables
from shipflow.schema import EVENT_SCHEMA, MESSAGE_SCHEMA, RECORD_SCHEMA, STAGES

MODULES = (log_reports, message_reports, record_reports, stream_jobs, tables)


def _takes_spark_and_folder(fn) -> bool:
    params = list(inspect.signature(fn).parameters.values())
    return [p.name for p in params[:2]] == ["spark", "data_dir"] and all(
        p.default is not inspect.Parameter.empty for p in params[2:]
    )


def jobs():
    out = []
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                if _takes_spark_and_folder(fn):
                    out.append((name, fn))
    return out


@pytest.fixture(scope="module")
def empty_dir(spark):
    root = tempfile.mkdtemp(prefix="empty-tables-")
    for name, schema in (
        ("shipment_log", EVENT_SCHEMA),
        ("shipment_messages", MESSAGE_SCHEMA),
        ("shipment_records", RECORD_SCHEMA),
    ):
        spark.createDataFrame([], schema).coalesce(1).write.parquet(f"{root}/{name}.parquet")
    spark.createDataFrame(
        [(i, s, i == len(STAGES) - 1) for i, s in enumerate(STAGES)], "stage_idx int, status string, is_terminal boolean"
    ).coalesce(1).write.parquet(f"{root}/stage_catalog.parquet")
    return root


@pytest.mark.parametrize("name,fn", jobs(), ids=[n for n, _ in jobs()])
def test_job_runs_on_empty_input(spark, empty_dir, name, fn):
    fn(spark, empty_dir).collect()


def test_empty_input_answers(spark, empty_dir):
    assert [tuple(r) for r in log_reports.overall_kpis(spark, empty_dir).collect()] == [(0, None, None)]
    assert [tuple(r) for r in log_reports.kpi_summary(spark, empty_dir).collect()] == [(0, 0.0, 0.0, 0)]
    assert [tuple(r) for r in log_reports.unique_vehicles(spark, empty_dir).collect()] == [(0,)]
    assert [tuple(r) for r in stream_jobs.running_kpis(spark, empty_dir).collect()] == [(0, None, None)]
    assert [tuple(r) for r in stream_jobs.running_unique_vehicles(spark, empty_dir).collect()] == [(0,)]
    assert log_reports.status_share(spark, empty_dir).count() == 0
    funnel = log_reports.stage_funnel_shipments(spark, empty_dir).orderBy("stage_idx").collect()
    assert [(r["status"], r["shipments"], r["pct_of_created"]) for r in funnel] == [(s, 0, None) for s in STAGES]
    transitions = log_reports.stage_transition_times(spark, empty_dir).collect()
    assert sorted(r["shipments"] for r in transitions) == [0, 0, 0, 0]

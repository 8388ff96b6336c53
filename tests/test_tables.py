"""Stored tables: typed reads, audits, SQL export, compaction, snapshots, dashboard."""

from __future__ import annotations

import math
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from shipflow.operators import metrics, reports
from shipflow.plans import inputs, tables
from shipflow.schema import EVENT_SCHEMA, RESULT_SCHEMAS
from shipflow.sources.sinks import jdbc_sink, read_jdbc, snapshot_batch
from shipflow.sources.tables import read_result_table
from tests.compare import assert_same_rows, spark_rows
from tests.golden import ALL_NULL, GOLDEN_EVENTS, events


def test_missing_table_reads_empty_with_schema(spark):
    df = read_result_table(spark, f"{tempfile.mkdtemp()}/nothing", RESULT_SCHEMAS["kpis"])
    assert df.count() == 0
    assert df.schema == RESULT_SCHEMAS["kpis"]


def test_unreadable_table_raises(spark):
    folder = tempfile.mkdtemp()
    with open(f"{folder}/part-0.parquet", "w") as f:
        f.write("this is not parquet")
    with pytest.raises(Exception):
        read_result_table(spark, folder, EVENT_SCHEMA).collect()


def test_table_audit_reports_missing_tables(spark):
    folder = tempfile.mkdtemp()
    events(spark).write.parquet(f"{folder}/present")
    got = sorted(tuple(r) for r in reports.table_audit(spark, {"present": f"{folder}/present", "absent": f"{folder}/absent"}).collect())
    assert got == [("absent", False, 0), ("present", True, 10)]


def test_snapshot_sink_keeps_table_when_result_is_empty(spark):
    target = f"{tempfile.mkdtemp()}/kpis"
    write = snapshot_batch(target)

    def rows_of(path):
        return [tuple(r) for r in read_result_table(spark, path, RESULT_SCHEMAS["kpis"]).collect()]

    write(spark.createDataFrame([(10, 1.0, 2.0)], RESULT_SCHEMAS["kpis"]), 0)
    write(spark.createDataFrame([], RESULT_SCHEMAS["kpis"]), 1)
    assert rows_of(target) == [(10, 1.0, 2.0)]


def test_sql_table_round_trip_append_and_replace(spark):
    rows = GOLDEN_EVENTS[:3] + [ALL_NULL, ("SH-9", "Ōsaka ", "x", None, float("nan"), "high", None, None, "oops")]
    df = events(spark, rows)
    url = tables.derby_url(tempfile.mkdtemp())
    jdbc_sink(df, url, "shipments", mode="overwrite")
    back = read_jdbc(spark, url, "shipments", EVENT_SCHEMA)
    assert back.count() == 5
    odd = back.where(F.col("shipment_id") == "SH-9").first()
    assert odd["origin"] == "Ōsaka " and math.isnan(odd["weight"]) and odd["revenue"] is None
    jdbc_sink(df, url, "shipments", mode="append")
    assert read_jdbc(spark, url, "shipments", EVENT_SCHEMA).count() == 10
    jdbc_sink(df, url, "shipments", mode="overwrite")
    assert read_jdbc(spark, url, "shipments", EVENT_SCHEMA).count() == 5


def test_sql_table_is_read_by_several_tasks(spark):
    df = events(spark, GOLDEN_EVENTS + [ALL_NULL] * 6)
    url = tables.derby_url(tempfile.mkdtemp())
    jdbc_sink(df, url, "shipments", mode="overwrite", buckets=4)
    back = read_jdbc(spark, url, "shipments", EVENT_SCHEMA, buckets=4)
    assert back.columns == df.columns and back.exceptAll(df).count() == 0 and back.count() == 16
    assert back.select(F.spark_partition_id()).distinct().count() == 4


@pytest.mark.parametrize("source", ["sf001", "odd", "empty"])
def test_rolled_up_tables_equal_the_single_ones(spark, request, source):
    df = events(spark, []) if source == "empty" else inputs.log(spark, request.getfixturevalue(source))
    single = {
        "kpis": metrics.overall_kpis(df),
        "city_metrics": metrics.city_metrics(df),
        "status_metrics": metrics.status_metrics(df),
        "vehicle_metrics": metrics.unique_vehicles(df),
        "high_priority_metrics": metrics.high_priority_metrics(df),
    }
    rolled = tables.snapshot_frames(df)
    for name, want in single.items():
        assert_same_rows(*spark_rows(rolled[name]), *spark_rows(want), name)


def test_latest_windows_widen_until_enough_rows_are_found(spark):
    row = list(GOLDEN_EVENTS[0])
    times = ["2024-03-09 00:00:05", "2024-03-08T23:59:59-02:00", "2024-03-02 10:00:00", "2024-02-01", "oops", None]
    df = events(spark, [tuple(row[:8] + [t]) for t in times])
    every = metrics.tumbling_metrics(df)
    for n, found in ((1, 2), (2, 2), (3, 3), (4, 4), (9, 4)):
        assert metrics.latest_tumbling_metrics(df, n).count() == found
        assert reports.latest_windows(metrics.latest_tumbling_metrics(df, n), n).collect() == reports.latest_windows(every, n).collect()
    assert metrics.latest_tumbling_metrics(df.where("false"), 3).count() == 0


def test_sql_write_errors_are_raised(spark):
    with pytest.raises(Exception):
        jdbc_sink(events(spark), "jdbc:derby:/nonexistent-folder/db", "shipments", mode="append")


def test_compaction_is_partitioned_and_replaces_output(spark):
    target = f"{tempfile.mkdtemp()}/compact"
    df = events(spark, GOLDEN_EVENTS + GOLDEN_EVENTS[:2] + [ALL_NULL, ALL_NULL])
    tables.compact_log(df, target)
    parts = sorted(p for p in os.listdir(target) if p.startswith("event_date="))
    assert parts == ["event_date=2024-03-01", "event_date=__HIVE_DEFAULT_PARTITION__"]
    assert spark.read.parquet(target).count() == 11
    tables.compact_log(events(spark, GOLDEN_EVENTS[:1]), target)
    assert spark.read.parquet(target).count() == 1


def test_snapshot_rebuild_and_dashboard_panels(spark):
    out = f"{tempfile.mkdtemp()}/tables"
    df = events(spark)
    tables.write_snapshots(df, out)
    df.write.parquet(f"{out}/shipments")
    panels = tables.dashboard_panels(tables.read_results(spark, out))
    cards = [tuple(r) for r in panels.where("panel = 'cards'").orderBy("position").collect()]
    assert [c[3] for c in cards] == ["10", "₹34,210.00", "242.10 kg", "3"]
    assert panels.where("panel = 'recent_events'").count() == 10
    seen = []
    tables.refresh_dashboard(spark, out, lambda p: seen.append(p.count()), interval_seconds=0.0, rounds=2)
    assert len(seen) == 2 and seen[0] == seen[1]


def test_missing_results_give_zero_cards(spark):
    panels = tables.dashboard_panels(tables.read_results(spark, f"{tempfile.mkdtemp()}/none"))
    cards = [r["value"] for r in panels.where("panel = 'cards'").orderBy("position").collect()]
    assert cards == ["0", "₹0.00", "0.00 kg", "0"]

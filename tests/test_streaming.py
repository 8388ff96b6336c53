"""Streaming jobs: stream equals batch, late data per output mode, restarts, keyed state."""

from __future__ import annotations

import os
import random
import tempfile

import pytest

from shipflow.operators import events as ev
from shipflow.operators import lifecycle, metrics
from shipflow.schema import EVENT_SCHEMA, RESULT_SCHEMAS
from shipflow.sources.tables import read_message_stream, read_result_table
from shipflow.streaming import run_bounded, start_pipeline
from shipflow.streaming.ingest import start_log_ingest, start_validated_ingest
from shipflow.streaming.keyed_tables import KeyedTableWriter, read_keyed_table
from shipflow.streaming.state import (
    ACTIVE_SHIPMENTS_SCHEMA,
    SHIPMENT_STATE_SCHEMA,
    start_active_shipments,
    start_shipment_state,
)
from shipflow.streaming.watermark import start_watermarked_windows
from tests.compare import assert_same_rows
from tests.golden import ALL_NULL, GOLDEN_EVENTS
from tests.streams import add_batch, new_source, payload


def stream(spark, root):
    return read_message_stream(spark, root, max_files_per_trigger=1)


def rows(df):
    return [tuple(r) for r in df.collect()]


def same(df_a, df_b, context):
    assert_same_rows(df_a.columns, rows(df_a), df_b.columns, rows(df_b), context)


@pytest.fixture()
def work():
    return tempfile.mkdtemp(prefix="stream-work-")


def golden_source(batches=(3, 4, 4)):
    """Golden events plus junk split over several files."""
    values = [payload(e) for e in GOLDEN_EVENTS] + [b"oops", None, payload(ALL_NULL)]
    root = new_source()
    next_id, start = 0, 0
    for size in batches:
        next_id = add_batch(root, values[start : start + size], next_id)
        start += size
    if start < len(values):
        add_batch(root, values[start:], next_id)
    return root, values


@pytest.mark.parametrize("share_parse", [False, True])
def test_pipeline_tables_equal_batch_results(spark, work, share_parse):
    root, values = golden_source()
    queries = start_pipeline(
        stream(spark, root), f"{work}/out", f"{work}/ck", available_now=True, share_parse=share_parse
    )
    run_bounded(queries, 600, wait_for="all")
    batch_events = ev.parse_events(
        spark.createDataFrame([(v,) for v in values], "value binary"), "value"
    )
    log = read_result_table(spark, f"{work}/out/shipments", EVENT_SCHEMA)
    same(log, batch_events, "shipments")
    expected = {
        "kpis": metrics.overall_kpis(batch_events),
        "city_metrics": metrics.city_metrics(batch_events),
        "status_metrics": metrics.status_metrics(batch_events),
        "vehicle_metrics": metrics.unique_vehicles(batch_events),
        "high_priority_metrics": metrics.high_priority_metrics(batch_events),
        "windowed_metrics": metrics.tumbling_metrics(batch_events),
    }
    for name, want in expected.items():
        got = read_result_table(spark, f"{work}/out/{name}", RESULT_SCHEMAS[name])
        same(got, want.select(*RESULT_SCHEMAS[name].fieldNames()), name)


def late_source():
    """One destination; times are minutes:seconds after 09:00. The last batch is late."""
    def ev_at(t):
        return payload(("SH-1", "A", "B", "V-1", 1.0, "Low", 10.0, "Shipment Created", f"2024-03-01 09:{t}"))

    root = new_source()
    nid = add_batch(root, [ev_at("00:00"), ev_at("00:05")], 0)
    nid = add_batch(root, [ev_at("01:00")], nid)
    nid = add_batch(root, [ev_at("01:01")], nid)
    add_batch(root, [ev_at("00:03")], nid)
    return root


def windows(df):
    return sorted((r["window_start"][11:], r["shipment_count"]) for r in df.collect())


def test_complete_mode_counts_late_events(spark, work):
    from shipflow.streaming.running import start_running_aggregate

    events = ev.parse_events(stream(spark, late_source()), "value")
    q = start_running_aggregate(events, "windowed_metrics", f"{work}/w", f"{work}/ck", {"availableNow": True})
    run_bounded([q], 600, wait_for="all")
    got = windows(read_result_table(spark, f"{work}/w", RESULT_SCHEMAS["windowed_metrics"]))
    assert got == [("09:00:00", 3), ("09:01:00", 2)]


def test_append_mode_drops_late_events_and_withholds_open_windows(spark, work):
    events = ev.parse_events(stream(spark, late_source()), "value")
    q = start_watermarked_windows(events, f"{work}/w", f"{work}/ck", mode="append", available_now=True)
    run_bounded([q], 600, wait_for="all")
    got = windows(read_result_table(spark, f"{work}/w", RESULT_SCHEMAS["windowed_metrics"]))
    assert got == [("09:00:00", 2)]


def test_update_mode_drops_late_events(spark, work):
    events = ev.parse_events(stream(spark, late_source()), "value")
    q = start_watermarked_windows(events, f"{work}/w", f"{work}/ck", mode="update", available_now=True)
    run_bounded([q], 600, wait_for="all")
    got = windows(spark.read.parquet(f"{work}/w"))
    assert got == [("09:00:00", 2), ("09:01:00", 2)]


def test_update_mode_rewrites_only_touched_dates(spark, work):

    def at(day, t):
        return payload(("SH-1", "A", "B", "V-1", 1.0, "Low", 10.0, "In Transit", f"2024-03-0{day} {t}"))

    root = new_source()
    nid = add_batch(root, [at(1, "09:00:00"), at(2, "09:00:00")], 0)
    events = ev.parse_events(stream(spark, root), "value")
    q = start_watermarked_windows(events, f"{work}/w", f"{work}/ck", mode="update", available_now=True)
    run_bounded([q], 600, wait_for="all")
    day1 = f"{work}/w/window_date=2024-03-01"
    before = sorted(os.listdir(day1))
    add_batch(root, [at(2, "09:00:05"), at(2, "09:00:20")], nid)
    events = ev.parse_events(stream(spark, root), "value")
    q = start_watermarked_windows(events, f"{work}/w", f"{work}/ck", mode="update", available_now=True)
    run_bounded([q], 600, wait_for="all")
    assert sorted(os.listdir(day1)) == before
    got = sorted((r["window_start"], r["shipment_count"]) for r in spark.read.parquet(f"{work}/w").collect())
    assert got == [("2024-03-01 09:00:00", 1), ("2024-03-02 09:00:00", 2), ("2024-03-02 09:00:20", 1)]


def test_ingest_resumes_without_loss_or_repeats(spark, work):
    root = new_source()
    vals = [payload(e) for e in GOLDEN_EVENTS]
    nid = add_batch(root, vals[:4], 0)
    nid = add_batch(root, vals[4:6], nid)
    q = start_log_ingest(stream(spark, root), f"{work}/log", f"{work}/ck", available_now=True)
    run_bounded([q], 600, wait_for="all")
    assert read_result_table(spark, f"{work}/log", EVENT_SCHEMA).count() == 6
    add_batch(root, vals[6:] + vals[:1], nid)
    q = start_log_ingest(stream(spark, root), f"{work}/log", f"{work}/ck", available_now=True)
    run_bounded([q], 600, wait_for="all")
    log = read_result_table(spark, f"{work}/log", EVENT_SCHEMA)
    want = ev.parse_events(spark.createDataFrame([(v,) for v in vals + vals[:1]], "value binary"), "value")
    same(log, want, "resumed log")


def test_validated_ingest_splits_log_and_quarantine(spark, work):
    bad_time = ("SH-7", "A", "B", "V-1", 1.0, "Low", 10.0, "Delivered", "07/03/2024 10:00:00")
    root = new_source()
    add_batch(root, [payload(GOLDEN_EVENTS[0]), payload(bad_time), b"oops"], 0)
    q = start_validated_ingest(stream(spark, root), f"{work}/log", f"{work}/q", f"{work}/ck", available_now=True)
    run_bounded([q], 600, wait_for="all")
    assert read_result_table(spark, f"{work}/log", EVENT_SCHEMA).count() == 1
    quarantine = spark.read.parquet(f"{work}/q").select("message_id", "reason").orderBy("message_id")
    assert rows(quarantine) == [(1, "bad_event_time"), (2, "missing_shipment_id")]


def test_active_shipments_follow_late_and_repeated_events(spark, work):
    def e(sid, status, t):
        return payload((sid, "A", "B", "V-1", 1.0, "Low", 10.0, status, t))

    root = new_source()
    nid = add_batch(root, [e("SH-1", "Shipment Created", "2024-03-01 09:00:00"), e("SH-2", "Shipment Created", "2024-03-01 09:00:00")], 0)
    nid = add_batch(root, [e("SH-1", "Delivered", "2024-03-01 10:00:00"), e("SH-2", "In Transit", "2024-03-01 10:00:00")], nid)
    nid = add_batch(root, [e("SH-1", "Vehicle Assigned", "2024-03-01 09:30:00"), e("SH-3", "delivered", "2024-03-01 09:30:00")], nid)
    add_batch(root, [e("SH-2", "In Transit", "2024-03-01 10:00:00")], nid)
    events = ev.parse_events(stream(spark, root), "value")
    q1 = start_active_shipments(events, f"{work}/active", f"{work}/ck1", available_now=True)
    q2 = start_shipment_state(events, f"{work}/state", f"{work}/ck2", available_now=True)
    run_bounded([q1, q2], 600, wait_for="all")
    assert rows(read_keyed_table(spark, f"{work}/active", ["shipment_id"], ACTIVE_SHIPMENTS_SCHEMA)) == [("SH-2", "In Transit")]
    state = {r["shipment_id"]: r for r in read_keyed_table(spark, f"{work}/state", ["shipment_id"], SHIPMENT_STATE_SCHEMA).collect()}
    assert state["SH-1"]["stage_idx"] == 4 and state["SH-1"]["event_count"] == 3
    assert state["SH-2"]["status"] == "In Transit" and state["SH-2"]["event_count"] == 3
    assert state["SH-3"]["status"] is None and state["SH-3"]["stage_idx"] is None


def test_replayed_merge_changes_nothing(spark, work):
    first = spark.createDataFrame([("SH-1", "In Transit")], ACTIVE_SHIPMENTS_SCHEMA)
    second = spark.createDataFrame([("SH-2", "Shipment Created"), ("SH-1", "Out for Delivery")], ACTIVE_SHIPMENTS_SCHEMA)
    writer = KeyedTableWriter(f"{work}/t", ["shipment_id"], ACTIVE_SHIPMENTS_SCHEMA)
    writer(first, 0)
    writer(second, 1)
    once = sorted(rows(read_keyed_table(spark, f"{work}/t", ["shipment_id"], ACTIVE_SHIPMENTS_SCHEMA)))
    KeyedTableWriter(f"{work}/t", ["shipment_id"], ACTIVE_SHIPMENTS_SCHEMA)(second, 1)
    assert sorted(rows(read_keyed_table(spark, f"{work}/t", ["shipment_id"], ACTIVE_SHIPMENTS_SCHEMA))) == once
    assert once == [("SH-1", "Out for Delivery"), ("SH-2", "Shipment Created")]


def test_stream_active_shipments_equal_batch(spark, work):
    root, values = golden_source((2, 5, 3))
    events = ev.parse_events(stream(spark, root), "value")
    q = start_active_shipments(events, f"{work}/active", f"{work}/ck", available_now=True)
    run_bounded([q], 600, wait_for="all")
    batch = lifecycle.active_shipments(
        ev.parse_events(spark.createDataFrame([(v,) for v in values], "value binary"), "value")
    )
    same(read_keyed_table(spark, f"{work}/active", ["shipment_id"], ACTIVE_SHIPMENTS_SCHEMA), batch, "active shipments")


def test_unique_vehicles_stream_counts_null_once(spark, work):
    from shipflow.streaming.running import start_running_aggregate

    root, _ = golden_source()
    events = ev.parse_events(stream(spark, root), "value")
    q = start_running_aggregate(events, "vehicle_metrics", f"{work}/v", f"{work}/ck", {"availableNow": True})
    run_bounded([q], 600, wait_for="all")
    assert rows(read_result_table(spark, f"{work}/v", RESULT_SCHEMAS["vehicle_metrics"])) == [(4,)]


def test_sink_starters_append_snapshot_and_batch_ids(spark, work):
    from shipflow.streaming import append_sink, for_each_batch, snapshot_sink

    root, values = golden_source((4, 4, 5))
    events = ev.parse_events(stream(spark, root), "value")
    seen = []
    queries = [
        append_sink(events, f"{work}/log", f"{work}/ck1", available_now=True),
        snapshot_sink(metrics.status_metrics(events), f"{work}/status", f"{work}/ck2", available_now=True),
        for_each_batch(events, lambda df, batch_id: seen.append((batch_id, df.count())), f"{work}/ck3", available_now=True),
    ]
    run_bounded(queries, 600, wait_for="all")
    assert read_result_table(spark, f"{work}/log", EVENT_SCHEMA).count() == len(values)
    batch = metrics.status_metrics(ev.parse_events(spark.createDataFrame([(v,) for v in values], "value binary"), "value"))
    same(read_result_table(spark, f"{work}/status", RESULT_SCHEMAS["status_metrics"]), batch, "status snapshot")
    assert [b for b, _ in seen] == [0, 1, 2] and sum(n for _, n in seen) == len(values)


def test_shared_parse_pipeline_follows_new_files(spark, work):
    """Processing-time mode: aggregates keep following the log as new messages arrive."""
    import time

    root = new_source()
    vals = [payload(e) for e in GOLDEN_EVENTS]
    nid = add_batch(root, vals[:5], 0)
    queries = start_pipeline(
        stream(spark, root), f"{work}/out", f"{work}/ck", triggers={k: "1 second" for k in RESULT_SCHEMAS},
        share_parse=True,
    )
    try:
        add_batch(root, vals[5:], nid)
        deadline = time.time() + 120
        while time.time() < deadline:
            for q in queries.values():
                q.processAllAvailable()
            kpis = read_result_table(spark, f"{work}/out/kpis", RESULT_SCHEMAS["kpis"]).collect()
            if kpis and kpis[0]["total_shipments"] == len(vals):
                break
            time.sleep(1)
        assert kpis[0]["total_shipments"] == len(vals)
    finally:
        for q in queries.values():
            q.stop()


def folder_bytes(path):
    return sum(os.path.getsize(f"{folder}/{name}") for folder, _, names in os.walk(path) for name in names)


def test_keyed_table_writes_follow_the_batch_and_match_a_dictionary(spark, work):
    from pyspark.sql import functions as F

    rng = random.Random(3)
    root, keys = f"{work}/t", ["shipment_id"]
    writer = KeyedTableWriter(root, keys, ACTIVE_SHIPMENTS_SCHEMA, keep=F.col("status") != "Delivered", most_changes=6)
    start = [(f"SH-{k}", f"stage {rng.random()}") for k in range(30_000)] + [(None, "a")]
    batches = [start] + [[(f"SH-{rng.randrange(30_000)}", rng.choice(["Delivered", "b", "c"]))] for _ in range(9)] + [[(None, "Delivered")]]
    want, full_tables = {}, []
    for number, batch in enumerate(batches):
        writer(spark.createDataFrame(batch, ACTIVE_SHIPMENTS_SCHEMA).coalesce(1), number)
        want.update(batch)
        full_tables.append(os.path.isdir(f"{root}/whole/v={number:020d}"))
    assert full_tables == [number == 5 for number in range(len(batches))]
    small = [folder_bytes(f"{root}/changes/v={number:020d}") for number in range(1, len(batches))]
    assert max(small) * 50 < folder_bytes(f"{root}/changes/v={0:020d}")
    got = dict(rows(read_keyed_table(spark, root, keys, ACTIVE_SHIPMENTS_SCHEMA)))
    assert got == {key: status for key, status in want.items() if status != "Delivered"}


def test_keyed_table_deletes_its_old_versions_and_survives_replays(spark, work):
    root, keys = f"{work}/t", ["shipment_id"]
    os.makedirs(f"{root}/changes/v={0:020d}")  # begun by a batch that failed
    writer = KeyedTableWriter(root, keys, ACTIVE_SHIPMENTS_SCHEMA, most_changes=2)
    for number in range(9):
        for _ in range(2):
            writer(spark.createDataFrame([(f"SH-{number}", "In Transit"), ("SH-0", str(number))], ACTIVE_SHIPMENTS_SCHEMA), number)
    got = dict(rows(read_keyed_table(spark, root, keys, ACTIVE_SHIPMENTS_SCHEMA)))
    assert got == {f"SH-{number}": "In Transit" for number in range(1, 9)} | {"SH-0": "8"}
    assert len(os.listdir(f"{root}/whole")) <= 2 and len(os.listdir(f"{root}/changes")) <= 5


def test_run_bounded_any_stops_the_rest_and_timeout_stops_all(spark, work):
    from shipflow.streaming import for_each_batch

    root, _ = golden_source()
    drained = for_each_batch(stream(spark, root), lambda df, i: None, f"{work}/ck1", available_now=True)
    endless = for_each_batch(stream(spark, root), lambda df, i: None, f"{work}/ck2", interval="1 second")
    run_bounded([drained, endless], 120, wait_for="any")
    assert not drained.isActive and not endless.isActive
    endless = for_each_batch(stream(spark, root), lambda df, i: None, f"{work}/ck3", interval="1 second")
    run_bounded([endless], 3, may_time_out=True)
    assert not endless.isActive
    endless = for_each_batch(stream(spark, root), lambda df, i: None, f"{work}/ck4", interval="1 second")
    with pytest.raises(TimeoutError):
        run_bounded([endless], 0.1)


def test_validated_ingest_resumes_without_loss_or_repeats(spark, work):
    bad_time = ("SH-7", "A", "B", "V-1", 1.0, "Low", 10.0, "Delivered", "07/03/2024 10:00:00")
    root = new_source()
    nid = add_batch(root, [payload(GOLDEN_EVENTS[0]), b"oops"], 0)
    args = (f"{work}/log", f"{work}/q", f"{work}/ck")
    run_bounded([start_validated_ingest(stream(spark, root), *args, available_now=True)], 600, wait_for="all")
    add_batch(root, [payload(GOLDEN_EVENTS[1]), payload(bad_time)], nid)
    run_bounded([start_validated_ingest(stream(spark, root), *args, available_now=True)], 600, wait_for="all")
    log = read_result_table(spark, f"{work}/log", EVENT_SCHEMA)
    assert sorted(r["shipment_id"] for r in log.collect()) == ["SH-1001", "SH-1002"]
    quarantine = spark.read.parquet(f"{work}/q").select("message_id", "reason").orderBy("message_id")
    assert rows(quarantine) == [(1, "missing_shipment_id"), (3, "bad_event_time")]

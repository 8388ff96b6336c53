"""Sorted reports give a total order: ties break on further columns, NULLs sort last."""

from __future__ import annotations

from shipflow.operators import metrics, reports
from tests.golden import events


def ev(sid, dest, prio, status, ts, weight=1.0):
    # Made-up rows for ordering checks.
    return (sid, "Origin", dest, "V-1", weight, prio, 10.0 * weight, status, ts)


ROWS = [
    ev("SH-1", "Bravo", "High", "Delivered", "2024-03-01 09:00:05"),
    ev("SH-2", "Alpha", "High", "In Transit", "2024-03-01 09:00:05"),
    ev("SH-3", None, "High", "In Transit", "2024-03-01 09:00:01"),
    ev("SH-4", "Alpha", "Low", "Delivered", "oops"),
    ev("SH-5", "Bravo", "High", "Delivered", None),
    ev("SH-6", None, "High", "Delivered", "2024-03-01T09:00:00Z"),
    ev(None, "Charlie", "Low", None, "2024-03-01 09:00:09"),
]


def test_high_priority_ranking_ties_by_destination_null_last(spark):
    got = [tuple(r)[:3] for r in reports.high_priority_ranking(metrics.high_priority_metrics(events(spark, ROWS))).collect()]
    assert got == [(1, "Bravo", 2), (2, None, 2), (3, "Alpha", 1)]


def test_cities_by_volume_ascending(spark):
    got = [tuple(r)[:3] for r in reports.cities_by_volume(metrics.city_metrics(events(spark, ROWS))).collect()]
    assert got == [(1, "Charlie", 0), (2, "Alpha", 2), (3, "Bravo", 2), (4, None, 2)]


def test_recent_events_compare_text_and_put_null_last(spark):
    got = [(r["position"], r["timestamp"], r["shipment_id"]) for r in reports.recent_events(events(spark, ROWS), n=7).collect()]
    assert got == [
        (1, "oops", "SH-4"),
        (2, "2024-03-01T09:00:00Z", "SH-6"),
        (3, "2024-03-01 09:00:09", None),
        (4, "2024-03-01 09:00:05", "SH-1"),
        (5, "2024-03-01 09:00:05", "SH-2"),
        (6, "2024-03-01 09:00:01", "SH-3"),
        (7, None, "SH-5"),
    ]


def test_latest_windows_are_rows_not_windows(spark):
    got = [(r["position"], r["window_end"][11:], r["destination"]) for r in reports.latest_windows(metrics.tumbling_metrics(events(spark, ROWS)), n=3).collect()]
    assert got == [(1, "09:00:10", "Alpha"), (2, "09:00:10", "Bravo"), (3, "09:00:10", "Charlie")]

"""Hand-checked answers on ten golden events, plus an all-NULL row and empty input."""

from __future__ import annotations

import pytest

from shipflow.operators import lifecycle, metrics, reports
from shipflow.schema import STAGES
from tests.golden import ALL_NULL, GOLDEN_EVENTS, events


def rows(df, *order):
    return [tuple(r) for r in (df.orderBy(*order) if order else df).collect()]


def test_overall_kpis_counts_events_not_shipments(spark):
    (total, revenue, weight), = rows(metrics.overall_kpis(events(spark)))
    assert total == 10
    assert revenue == pytest.approx(34210.0)
    assert weight == pytest.approx(242.1)


def test_overall_kpis_of_nothing(spark):
    assert rows(metrics.overall_kpis(events(spark, []))) == [(0, None, None)]


def test_city_metrics(spark):
    got = {r[0]: r[1:] for r in rows(metrics.city_metrics(events(spark)))}
    assert got["Delhi"] == (2, 200.0, 10.0)
    assert got["Mumbai"][:2] == (7, 11510.0)
    assert got["Mumbai"][2] == pytest.approx(901 / 7)
    assert got["Pune"] == (1, 22500.0, 1500.0)


def test_status_metrics_in_stage_order(spark):
    got = dict(rows(metrics.status_metrics(events(spark))))
    assert [got[s] for s in STAGES] == [4, 3, 1, 1, 1]


def test_vehicle_counts_and_unique_vehicles(spark):
    assert dict(rows(metrics.vehicle_event_counts(events(spark)))) == {"V-100": 7, "V-101": 2, "V-300": 1}
    assert rows(metrics.unique_vehicles(events(spark))) == [(3,)]


def test_all_null_row_adds_null_groups(spark):
    df = events(spark, GOLDEN_EVENTS + [ALL_NULL])
    assert rows(metrics.unique_vehicles(df)) == [(4,)]
    got = {r[0]: r[1:] for r in rows(metrics.city_metrics(df))}
    assert got[None] == (0, None, None)
    assert rows(metrics.overall_kpis(df))[0][0] == 10


def test_high_priority_metrics(spark):
    got = {r[0]: r[1:] for r in rows(metrics.high_priority_metrics(events(spark)))}
    assert got == {"Mumbai": (5, 100.0), "Pune": (1, 1500.0)}


def test_status_share(spark):
    got = dict((s, p) for s, _, p in rows(reports.status_share(metrics.status_metrics(events(spark)))))
    assert [got[s] for s in STAGES] == pytest.approx([40.0, 30.0, 10.0, 10.0, 10.0])


def test_active_shipments(spark):
    got = rows(lifecycle.active_shipments(events(spark)), "shipment_id")
    assert got == [("SH-1002", "Vehicle Assigned"), ("SH-1003", "Vehicle Assigned"), ("SH-1004", "Shipment Created")]


def test_tumbling_windows_boundary_opens_next_window(spark):
    got = rows(metrics.tumbling_metrics(events(spark)), "window_start", "destination")
    assert [(r[0][11:], r[2], r[3], r[4]) for r in got] == [
        ("09:00:00", "Mumbai", 3, pytest.approx(133.5)),
        ("09:00:10", "Delhi", 1, 10.0),
        ("09:00:10", "Mumbai", 2, 100.0),
        ("09:00:20", "Mumbai", 1, 100.0),
        ("09:00:20", "Pune", 1, 1500.0),
        ("09:00:40", "Delhi", 1, 10.0),
        ("09:00:40", "Mumbai", 1, 200.5),
    ]


def test_top_k_reports_break_ties(spark):
    latest = rows(reports.latest_windows(metrics.tumbling_metrics(events(spark)), n=1))
    assert latest[0][3] == "Delhi"
    recent = rows(reports.recent_events(events(spark), n=1))
    assert recent[0][2] == "SH-1002"


def test_kpi_summary_and_cards(spark):
    df = events(spark)
    summary = reports.kpi_summary(metrics.overall_kpis(df), metrics.unique_vehicles(df))
    assert rows(summary) == [(10, 34210.0, pytest.approx(242.1), 3)]
    assert rows(reports.format_kpis(summary)) == [("10", "₹34,210.00", "242.10 kg", "3")]


def test_kpi_summary_of_empty_tables(spark):
    empty = events(spark, [])
    summary = reports.kpi_summary(
        metrics.overall_kpis(empty).where("false"), metrics.unique_vehicles(empty).where("false")
    )
    assert rows(summary) == [(0, 0.0, 0.0, 0)]


def test_cities_by_volume_puts_null_last_on_ties(spark):
    df = events(spark, GOLDEN_EVENTS + [ALL_NULL, ("SH-9", "Pune", "Goa", "V-1", 1.0, "Low", 10.0, "Delivered", None)])
    got = rows(reports.cities_by_volume(metrics.city_metrics(df)))
    assert [(r[0], r[1], r[2]) for r in got][:2] == [(1, None, 0), (2, "Goa", 1)]


def test_revenue_shares_of_a_zero_total_are_null(spark):
    # Made-up rows whose revenues add up to exactly zero.
    rows = [
        ("SH-1", "A", "B", "V-1", 1.0, "High", 0.0, "Delivered", None),
        ("SH-2", "A", "B", "V-1", 1.0, "Low", 0.0, "Delivered", None),
    ]
    got = {r["priority"]: r["revenue_share"] for r in metrics.revenue_by_priority(events(spark, rows)).collect()}
    assert got == {"High": None, "Low": None}

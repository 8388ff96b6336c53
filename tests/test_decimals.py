"""Sums and means keep every digit of small values."""

from __future__ import annotations

import pytest

from shipflow.operators import metrics
from shipflow.schema import EVENT_SCHEMA


def test_values_beyond_two_decimals_count_in_full(spark):
    rows = [("SH-1", "A", "B", "V-1", 1.23456, "High", 0.00004, "In Transit", "2026-03-01 00:00:00")] * 1000
    got = metrics.overall_kpis(spark.createDataFrame(rows, EVENT_SCHEMA)).first()
    assert got["total_revenue"] == pytest.approx(0.04) and got["avg_weight"] == pytest.approx(1.23456)

"""Facts, loads and backlog of shipments against plain versions. All shipments are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest

from shipflow.operators import shipments
from shipflow.schema import EVENT_SCHEMA, STAGES

START = dt.datetime(2024, 3, 1)


def event(shipment, stage, minute, vehicle="V-1", weight=10.0, destination="Rome"):
    time = (START + dt.timedelta(minutes=minute)).strftime("%Y-%m-%d %H:%M:%S")
    return (shipment, "Oslo", destination, vehicle, weight, "Low", 100.0, STAGES[stage], time)


def test_repeated_rows_do_not_change_the_usual_value(spark):
    rows = [event("SH-1", 0, 1, weight=5.0), event("SH-1", 1, 2, weight=7.0), event("SH-1", 2, 3, weight=7.0), event("SH-1", 2, 4, weight=float("nan")),
            event("SH-2", 0, 1, destination="b"), event("SH-2", 1, 1, destination="B"), event("SH-2", 3, 1, destination=None)]
    for log in (rows, rows + rows[:1] * 5 + rows[4:5] * 3):
        facts = {row["shipment_id"]: row for row in shipments.shipment_facts(spark.createDataFrame(log, EVENT_SCHEMA)).collect()}
        assert facts["SH-1"]["weight"] == 7.0 and facts["SH-1"]["in_transit_time"] == START + dt.timedelta(minutes=3)
        assert facts["SH-2"]["destination"] == "B" and facts["SH-2"]["delivered_time"] is None


@pytest.mark.parametrize("job", [shipments.shipment_facts, shipments.daily_backlog, shipments.vehicle_peak_load])
def test_events_are_joined_by_shipment_before_they_are_multiplied(spark, job):
    frame = job(spark.createDataFrame([event("SH-1", 0, 1)], EVENT_SCHEMA))
    plan = frame._jdf.queryExecution().optimizedPlan().toString().splitlines()
    multiplied = [line for line in plan if "Expand" in line]
    assert multiplied and not any("timestamp#" in line for line in multiplied)


@pytest.mark.parametrize("bucket", [60, 3600, 10**7])
def test_peak_load_matches_a_sweep_over_all_moments(spark, bucket):
    rng = random.Random(9)
    aboard, rows = defaultdict(list), []
    for number in range(250):
        vehicle, start, stay = rng.choice(["V-1", "V-1", "V-2", "V-3"]), rng.randrange(300), rng.choice([None, 0, -5, rng.randrange(1, 200)])
        weight = float(rng.randrange(1, 100))
        rows.append(event(f"SH-{number}", 2, start, vehicle, weight))
        if stay is not None:
            rows.append(event(f"SH-{number}", 4, start + stay, vehicle, weight))
        if stay is None or stay > 0:
            aboard[vehicle].append((start, 10**9 if stay is None else start + stay, weight))
    rows += [event("SH-x", 2, 5, "V-4", 0.0), event("SH-y", 2, 5, None), event("SH-z", 2, 5, "V-5", float("inf"))]
    got = shipments.vehicle_peak_load(spark.createDataFrame(rows, EVENT_SCHEMA), bucket).collect()
    assert {row["vehicle_id"] for row in got} == set(aboard)
    for row in got:
        def load(minute, own=aboard[row["vehicle_id"]]):
            return sum(weight for start, end, weight in own if start <= minute < end)

        assert row["peak_weight"] == max(map(load, range(600)))
        assert load((row["peak_time"] - START).total_seconds() / 60) == row["peak_weight"]

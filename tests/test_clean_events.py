"""Clean events, bills and the merged history against plain Python over the same rows."""

from __future__ import annotations

import datetime as dt
import json
import math
import re
import tempfile
from collections import Counter, defaultdict

import pytest
from pyspark.sql import types as T

from shipflow.operators.events import records_to_events
from shipflow.plans import clean_events, inputs
from shipflow.schema import EVENT_COLUMNS, MESSAGE_SCHEMA, STAGES
from shipflow.sources.tables import read_result_table

NUMBER = re.compile(r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?")


def field(event, name):
    if name in event:
        return event[name]
    return next((v for k, v in reversed(event.items()) if k.lower() == name), None)


def number(v):
    if isinstance(v, str):
        v = float(v) if NUMBER.fullmatch(v) else None
    return float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) and v > 0 else None


def known(v, names):
    return {n.lower(): n for n in names}.get(str(v).strip(" ").lower())


def time_of(text):
    for pattern in ("%Y-%m-%d %H:%M:%S", "%Y-%m-%dT%H:%M:%SZ", "%Y-%m-%d", "%d/%m/%Y %H:%M:%S"):
        try:
            return dt.datetime.strptime(text or "", pattern)
        except ValueError:
            pass
    return None


def brute_clean(rows):
    read, spellings = [], Counter()
    for message_id, value in rows:
        try:
            event = json.loads(bytes(value or b"").decode())
        except ValueError:
            event = None
        event = event if isinstance(event, dict) else {}
        cities = [c if c is None else str(c).strip(" ") for c in (field(event, "origin"), field(event, "destination"))]
        spellings.update(c for c in cities if c is not None)
        read.append((message_id, field(event, "shipment_id"), *cities, field(event, "vehicle_id"), number(field(event, "weight")),
                     known(field(event, "priority"), ("High", "Medium", "Low")), number(field(event, "revenue")),
                     known(field(event, "status"), STAGES), time_of(field(event, "timestamp"))))
    usual = {}
    for city, n in sorted(spellings.items(), key=lambda x: (-x[1], x[0])):
        usual.setdefault(city.lower(), city)
    kept, unusable = {}, set()
    for row in sorted(read, key=lambda r: r[0]):
        if None in (row[1], row[8], row[9]):
            unusable.add(row[0])
            continue
        origin, destination = (c if c is None else usual[c.lower()] for c in row[2:4])
        kept.setdefault((row[1], origin, destination, *row[4:]), row[0])
    return {(n, *event) for event, n in kept.items()}, unusable


def made_up_messages(spark):
    """Made-up payloads with every kind of fault that cleaning mends or sets aside."""
    good = {"shipment_id": "S", "origin": "Oslo", "destination": "Rome", "vehicle_id": "V", "weight": 2.5,
            "priority": "High", "revenue": 37.5, "status": "Delivered", "timestamp": "2024-03-01 10:00:00"}
    events = [good, good, {**good, "origin": " OSLO", "status": "delivered ", "priority": "HIGH"}, {**good, "weight": "2.5"},
              {**good, "weight": "2.5d"}, {**good, "weight": math.inf}, {**good, "weight": "Infinity"}, {**good, "weight": math.nan},
              {**good, "weight": -1, "revenue": 0}, {**good, "timestamp": "01/03/2024 10:00:00"}, {**good, "timestamp": "32/03/2024 10:00:00"},
              {**good, "status": "Lost"}, {**good, "shipment_id": None}, {k.upper(): v for k, v in good.items()},
              {**good, "WEIGHT": 9}, {**good, "origin": "rome", "destination": None}, {**good, "priority": None}]
    values = [json.dumps(e).encode() for e in events] + [None, b"", b"oops", b"[1]", json.dumps(good).encode() + b" x"]
    return spark.createDataFrame([(n, 0, n, dt.datetime(2024, 3, 1), None, v) for n, v in enumerate(values)], MESSAGE_SCHEMA)


@pytest.mark.parametrize("source", ["made up", "sf001", "odd", "empty"])
def test_clean_events_match_brute_force(spark, request, source):
    if source in ("sf001", "odd"):
        raw = inputs.messages(spark, request.getfixturevalue(source))
    else:
        raw = made_up_messages(spark).where("true" if source == "made up" else "false")
    out = f"{tempfile.mkdtemp()}/clean"
    got = [tuple(r) for r in clean_events.write_clean_events(raw, out).collect()]
    values = {r["message_id"]: r["value"] for r in raw.select("message_id", "value").collect()}
    want, unusable = brute_clean(values.items())
    assert len(got) == len(want) and set(got) == want
    aside = {r["message_id"]: r["value"] for r in spark.read.parquet(f"{out}/unusable_messages").collect()}
    assert aside == {n: values[n] for n in unusable}


def test_bills_match_brute_force_and_are_written_once(spark, sf001):
    events = clean_events.clean_shipment_events(spark, sf001)
    by_shipment = defaultdict(list)
    for row in events.collect():
        by_shipment[row["shipment_id"]].append(row)

    def usual(rows, name):
        counts = Counter(r[name] for r in rows if r[name] not in (None, math.inf))
        return min(counts, key=lambda v: (-counts[v], v), default=None)

    want, unbilled = {}, set()
    for shipment, rows in by_shipment.items():
        times = [r["event_time"] for r in rows if r["status"] == "Delivered"]
        if times and usual(rows, "weight") is None:
            unbilled.add(shipment)
        elif times:
            want[shipment] = (min(times), usual(rows, "weight"), usual(rows, "priority"))
    out = tempfile.mkdtemp()
    some = events.where("shipment_id < 'SH-3'")
    assert 0 < clean_events.write_bills(some, out).count() < len(want)
    for _ in range(2):
        got = clean_events.write_bills(events, out).collect()
        assert len(got) == len(want) and {r[0]: tuple(r)[1:4] for r in got} == want
    assert all(abs(r["amount"] - r["weight"] * (15 if r["priority"] == "High" else 10)) < 0.00501 for r in got)
    stored = read_result_table(spark, f"{out}/unbilled", T.StructType([T.StructField("shipment_id", T.StringType())]))
    assert {r[0] for r in stored.collect()} == unbilled


def test_merged_history_counts_every_source(spark, odd):
    sources = {"record": records_to_events(inputs.records(spark, odd)), "message": inputs.parsed_messages(spark, odd), "log": inputs.log(spark, odd)}

    def key(row):
        return tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in row[:9])

    want = defaultdict(lambda: [0, 0, 0])
    for i, events in enumerate(sources.values()):
        for row in events.select(*EVENT_COLUMNS).collect():
            if any(v is not None for v in row):
                want[key(row)][i] += 1
    got = clean_events.merge_event_sources(spark, odd).collect()
    assert len(got) == len(want) and {key(r): list(r[9:]) for r in got} == want

"""Dirty payloads, event-time text, and the encode/parse round trip."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from shipflow.operators import events as ev
from shipflow.plans import inputs
from shipflow.schema import EVENT_COLUMNS

# Made-up payloads: junk, wrong types, unknown and upper-case keys.
DIRTY = [
    (1, b"not json"),
    (2, b'{"shipment_id": "SH-1", "weight": 12'),
    (3, b""),
    (4, None),
    (5, b"null"),
    (6, b"{}"),
    (7, b"[1, 2, 3]"),
    (8, b'{"shipment_id": "SH-8", "weight": "12.5", "revenue": 3, "origin": 7}'),
    (9, b'{"shipment_id": "SH-9", "weight": NaN, "WEIGHT": 5, "note": "x"}'),
    (10, '{"shipment_id": "SH-10", "destination": "K\\u0101ravali"}'.encode()),
    (11, b'{"heartbeat": true}'),
]


def parsed(spark):
    df = spark.createDataFrame(DIRTY, "message_id long, value binary")
    return {r["message_id"]: r for r in ev.parse_messages(df).collect()}


def test_junk_gives_all_null_rows(spark):
    got = parsed(spark)
    for mid in (1, 2, 3, 4, 5, 6, 7, 11):
        assert all(got[mid][c] is None for c in EVENT_COLUMNS), mid


def test_wrong_types_null_only_that_field(spark):
    got = parsed(spark)
    assert got[8]["shipment_id"] == "SH-8"
    assert got[8]["weight"] is None
    assert got[8]["revenue"] == 3.0
    assert got[8]["origin"] == "7"
    assert math.isnan(got[9]["weight"])
    assert got[10]["destination"] == "Kāravali"


def test_only_whole_json_objects_are_parsed(spark):
    # Made-up payloads: single quotes, trailing text, numbers in quotes.
    lines = [
        (1, b"{'shipment_id': 'SH-1'}"),
        (2, b'{"shipment_id": "SH-2"} junk'),
        (3, b'{"shipment_id": "SH-3", "weight": "NaN", "revenue": "Infinity"}'),
        (4, b'{"shipment_id": "SH-4", "weight": NaN} \n'),
        (5, b'{"shipment_id": "SH-5"} {"x": 1}'),
        (6, b'{"shipment_id": "SH-6"} junk}'),
        (7, b'{"shipment_id": "SH-7"}} junk'),
        (8, b'[{"shipment_id": "SH-8"}]'),
    ]
    df = spark.createDataFrame(lines, "message_id long, value binary")
    got = {r["message_id"]: r for r in ev.parse_messages(df).collect()}
    assert [n for n in got if got[n]["shipment_id"] is None] == [1, 2, 5, 6, 7, 8]
    assert (got[3]["shipment_id"], got[3]["weight"], got[3]["revenue"]) == ("SH-3", None, None)
    assert got[4]["shipment_id"] == "SH-4" and math.isnan(got[4]["weight"])


def test_event_time_reads_iso_text_only(spark):
    texts = [
        ("2024-03-01 09:00:01", dt.datetime(2024, 3, 1, 9, 0, 1)),
        ("2024-03-01T09:00:01Z", dt.datetime(2024, 3, 1, 9, 0, 1)),
        ("2024-03-01", dt.datetime(2024, 3, 1)),
        ("01/03/2024 09:00:01", None),
        ("oops", None),
        ("2024", None),
        (None, None),
    ]
    df = spark.createDataFrame([(t,) for t, _ in texts], "timestamp string")
    got = [r[0] for r in ev.with_event_time(df).select("timestamp_parsed").collect()]
    assert got == [want for _, want in texts]


def test_encode_then_parse_gives_back_the_log(spark, odd):
    log = inputs.log(spark, odd)
    encoded = ev.encode_events(log.withColumn("rid", F.monotonically_increasing_id()), keep=("rid",))
    back = ev.parse_events(encoded, "value", keep=("rid",))
    pairs = log.withColumn("rid", F.monotonically_increasing_id()).alias("a").join(back.alias("b"), "rid")
    mismatch = pairs.where(
        F.reduce(
            F.array(*[~F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in EVENT_COLUMNS]),
            F.lit(False),
            lambda acc, x: acc | x,
        )
    )
    assert back.count() == log.count()
    assert mismatch.count() == 0


def test_encoded_value_is_json_with_every_key(spark):
    df = spark.createDataFrame(
        [("SH-1", None, "Ōsaka", None, float("nan"), "High", 1.5, None, None)],
        "shipment_id string, origin string, destination string, vehicle_id string, weight double, "
        "priority string, revenue double, status string, timestamp string",
    )
    text = bytes(ev.encode_events(df).collect()[0]["value"]).decode("utf-8")
    assert '"origin":null' in text and '"weight":NaN' in text and "Ōsaka" in text
    for c in EVENT_COLUMNS:
        assert f'"{c}":' in text

"""Properties over random made-up events: round trips and laws between aggregates."""

from __future__ import annotations

import math
import tempfile

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from shipflow.operators import events as ev
from shipflow.operators import metrics, reports
from shipflow.schema import EVENT_SCHEMA, STAGES

text = st.one_of(st.none(), st.text(max_size=12), st.sampled_from(["High", "high", "High ", "Delivered", "Ōsaka"]))
number = st.one_of(
    st.none(),
    st.floats(allow_nan=True, allow_infinity=True, width=64),
    st.floats(min_value=10, max_value=1500).map(lambda x: round(x, 2)),
)
event = st.tuples(
    st.one_of(st.none(), st.sampled_from(["SH-1", "SH-2", "SH-3"])),
    text,
    st.one_of(st.none(), st.sampled_from(["Velmora", "velmora", "Kāravali", " Quorin"])),
    st.one_of(st.none(), st.sampled_from(["V-1", "V-2", "V-1000"])),
    number,
    text,
    number,
    st.one_of(st.none(), st.sampled_from(list(STAGES) + ["delivered"])),
    st.one_of(st.none(), st.sampled_from(["2024-03-01 09:00:00", "2024-03-01T09:00:10Z", "oops", "2024-03-01"])),
)
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))


def same_value(a, b):
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return True
    return a == b


@SETTINGS
@given(st.lists(event, max_size=25))
def test_parsing_undoes_encoding(spark, rows):
    df = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "rid long, " + EVENT_SCHEMA.simpleString()[7:-1].replace(":", " "))
    back = ev.parse_events(ev.encode_events(df, keep=("rid",)), "value", keep=("rid",))
    got = {r["rid"]: tuple(r)[1:] for r in back.collect()}
    assert len(got) == len(rows)
    for i, want in enumerate(rows):
        assert all(same_value(a, b) for a, b in zip(got[i], want)), (got[i], want)


@SETTINGS
@given(st.lists(event, min_size=1, max_size=25))
def test_city_counts_sum_to_kpi_total_and_shares_to_100(spark, rows):
    df = spark.createDataFrame(rows, EVENT_SCHEMA)
    total = metrics.overall_kpis(df).first()["total_shipments"]
    assert sum(r["shipment_count"] for r in metrics.city_metrics(df).collect()) == total
    statuses = metrics.status_metrics(df)
    assert sum(r["count"] for r in statuses.collect()) == len(rows)
    assert sum(r["percent"] for r in reports.status_share(statuses).collect()) == pytest.approx(100.0)
    assert metrics.vehicle_event_counts(df).count() == metrics.unique_vehicles(df).first()[0]


def test_failing_batch_writer_surfaces_its_error(spark):
    from shipflow.sources.tables import read_message_stream
    from shipflow.streaming import for_each_batch, run_bounded
    from tests.streams import add_batch, new_source, payload

    root = new_source()
    add_batch(root, [payload(("SH-1", None, None, None, None, None, None, None, None))], 0)

    def broken(df, batch_id):
        raise RuntimeError("sink is down")

    work = tempfile.mkdtemp()
    q = for_each_batch(read_message_stream(spark, root), broken, f"{work}/ck", available_now=True)
    with pytest.raises(Exception, match="sink is down"):
        run_bounded([q], 120)

"""Session settings that jobs rely on."""

from __future__ import annotations

import pytest

from shipflow.plans import log_reports
from shipflow.schema import EVENT_SCHEMA
from shipflow.session import SHUFFLE_BYTES_KEY, SHUFFLE_PARTS, SHUFFLE_PARTS_KEY, SPLIT_BYTES, SPLIT_BYTES_KEY, configure


def test_tasks_read_a_bounded_part_of_a_table(spark):
    own = spark.newSession()
    assert configure(own).conf.get(SPLIT_BYTES_KEY) == f"{SPLIT_BYTES}b"
    own.conf.set(SPLIT_BYTES_KEY, "1m")
    assert configure(own).conf.get(SPLIT_BYTES_KEY) == "1m"


@pytest.mark.parametrize("job", [log_reports.shipment_facts, log_reports.daily_backlog, log_reports.vehicle_peak_load])
def test_tasks_take_a_bounded_part_of_the_shuffled_events(spark, tmp_path, job):
    own, folder = spark.newSession(), str(tmp_path)
    own.createDataFrame([], EVENT_SCHEMA).write.parquet(f"{folder}/shipment_log.parquet")
    own.conf.set("spark.sql.shuffle.partitions", "8")
    job(own, folder)
    assert own.conf.get(SHUFFLE_BYTES_KEY) == f"{SPLIT_BYTES}b"
    assert int(own.conf.get(SHUFFLE_PARTS_KEY)) == SHUFFLE_PARTS
    own.conf.set(SHUFFLE_BYTES_KEY, "1m")
    own.conf.set(SHUFFLE_PARTS_KEY, "1000")
    job(own, folder)
    assert (own.conf.get(SHUFFLE_BYTES_KEY), own.conf.get(SHUFFLE_PARTS_KEY)) == ("1m", "1000")

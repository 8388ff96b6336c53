"""Approximate answers stay within their stated error of the exact answers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shipflow.plans import inputs, log_reports, message_reports


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_approx_unique_vehicles_within_5_percent(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    exact = inputs.parsed_messages(spark, data_dir).select(F.count_distinct("vehicle_id")).first()[0]
    approx = message_reports.approx_unique_vehicles(spark, data_dir).first()[0]
    assert abs(approx - exact) <= 0.05 * exact


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_approx_window_unique_shipments_each_within_10_percent(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    approx = message_reports.approx_window_unique_shipments(spark, data_dir)
    exact = (
        inputs.parsed_messages(spark, data_dir)
        .withColumn("t", F.expr("try_cast(timestamp as timestamp)"))
        .where("t is not null and timestamp rlike '^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?Z?$'")
        .groupBy(F.date_format(F.window("t", "1 hour").start, "yyyy-MM-dd HH:mm:ss").alias("window_start"), "destination")
        .agg(F.count_distinct("shipment_id").alias("exact"))
    )
    joined = approx.join(exact, [approx.window_start == exact.window_start, approx.destination.eqNullSafe(exact.destination)], "full")
    assert joined.where(F.col("exact").isNull() | F.col("approx_shipments").isNull()).count() == 0
    bad = joined.where(F.abs(F.col("approx_shipments") - F.col("exact")) > 0.1 * F.col("exact"))
    assert bad.count() == 0


def test_weight_quantiles_rank_within_1_percent(spark, odd):
    got = {r["destination"]: r for r in log_reports.weight_quantiles_by_destination(spark, odd).collect()}
    weights = (
        inputs.log(spark, odd)
        .where("weight is not null and not isnan(weight)")
        .groupBy("destination")
        .agg(F.sort_array(F.collect_list("weight")).alias("w"))
        .collect()
    )
    assert len(weights) == len(got)
    for row in weights:
        w = row["w"]
        n = len(w)
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            value = got[row["destination"]][name]
            lo = sum(1 for x in w if x < value)
            hi = sum(1 for x in w if x <= value)
            # Some rank the value holds lies within 1% of n of the target rank.
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1, (row["destination"], name)


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_daily_rollup_of_hourly_sketches_within_10_percent(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    approx = message_reports.daily_unique_shipments_rollup(spark, data_dir)
    exact = (
        inputs.parsed_messages(spark, data_dir)
        .withColumn("t", F.expr("try_cast(timestamp as timestamp)"))
        .where("t is not null and timestamp rlike '^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?Z?$'")
        .groupBy(F.to_date("t").alias("day"), "destination")
        .agg(F.count_distinct("shipment_id").alias("exact"))
    )
    joined = approx.join(exact, [approx.day == exact.day, approx.destination.eqNullSafe(exact.destination)], "full")
    assert joined.where(F.col("exact").isNull() | F.col("approx_shipments").isNull()).count() == 0
    assert joined.where(F.abs(F.col("approx_shipments") - F.col("exact")) > 0.1 * F.col("exact")).count() == 0

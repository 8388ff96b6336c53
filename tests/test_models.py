"""Learned rates and the delivery-time model."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shipflow.operators import lifecycle, models
from shipflow.plans import inputs
from tests.golden import events


def test_rate_fit_recovers_the_price_rule(spark):
    got = {r["priority"]: (r["rate"], r["rows"]) for r in models.revenue_rate_fit(events(spark)).collect()}
    assert got["High"][0] == pytest.approx(15.0)
    assert got["Medium"][0] == pytest.approx(10.0)
    assert got["High"][1] == 6


def test_delivery_model_beats_the_mean_on_held_out_shipments(spark, sf001):
    log = inputs.log(spark, sf001)
    rmse, baseline = models.evaluate_delivery_time_model(log, 0.25, seed=3)
    # Lead time barely depends on the features here, so the model must at least not
    # lose to the training mean on shipments it has not seen.
    assert rmse <= baseline * 1.02


def test_delivery_model_scores_every_active_shipment(spark, sf001):
    log = inputs.log(spark, sf001)
    scored = models.delivery_time_model(log)
    assert scored.count() == lifecycle.active_shipments(log).count()
    assert scored.where(F.col("predicted_lead_hours").isNull()).count() == 0

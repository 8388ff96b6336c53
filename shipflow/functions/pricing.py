"""The shipment price rule."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shipflow.schema import BASE_RATE, HIGH_PRIORITY, HIGH_RATE


def price(
    weight: Column | str = "weight",
    priority: Column | str = "priority",
    high_rate: float = HIGH_RATE,
    base_rate: float = BASE_RATE,
    high_priority: str = HIGH_PRIORITY,
) -> Column:
    """Weight times the priority's rate, to two decimals.

    Only the exact text of ``high_priority`` gets the high rate; any other
    priority, NULL included, gets the base rate.
    """
    w = F.col(weight) if isinstance(weight, str) else weight
    p = F.col(priority) if isinstance(priority, str) else priority
    rate = F.when(p == F.lit(high_priority), F.lit(high_rate)).otherwise(F.lit(base_rate))
    return F.round(w * rate, 2)

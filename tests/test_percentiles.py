"""Exact percentiles against numpy, with groups that need several passes."""

from __future__ import annotations

import random

import numpy as np
import pytest

from shipflow.operators import percentiles


@pytest.mark.parametrize(("buckets", "most"), [(4096, 1 << 20), (8, 5)])
@pytest.mark.parametrize("fraction", [0.0, 0.5, 0.9, 1.0])
def test_percentiles_match_numpy(spark, monkeypatch, buckets, most, fraction):
    monkeypatch.setattr(percentiles, "BUCKETS", buckets)
    rng = random.Random(6)
    values = {("a", None): [rng.randrange(-50, 50) for _ in range(400)], (None, "x"): [rng.randrange(10**12) for _ in range(300)],
              ("a", "x"): [7], ("b", "x"): [3, 3, 10**15], ("c", "x"): [1] * 9 + [-(10**14)]}
    rows = [(*group, v) for group, own in values.items() for v in own] + [("d", "x", None)]
    frame = spark.createDataFrame(rows, "p string, q string, v long")
    got = percentiles.exact_percentile(frame, ["p", "q"], "v", fraction, most).collect()
    assert {(row["p"], row["q"]) for row in got} == set(values) and len(got) == len(values)
    for row in got:
        own = values[row["p"], row["q"]]
        assert (row["rows"], row["total"]) == (len(own), pytest.approx(sum(own)))
        assert row["percentile"] == pytest.approx(np.percentile(own, 100 * fraction))

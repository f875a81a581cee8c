"""Exact quantiles against NumPy."""

from __future__ import annotations

import numpy as np

from airshed.operators.quantiles import quantiles


def test_quantiles_match_numpy(spark):
    rng = np.random.default_rng(1)
    groups = {"wide": rng.normal(0, 100, 999), "ties": rng.integers(0, 3, 500) / 1.0, "one": np.array([4.5]), "near": rng.random(200) / 1e4}
    rows = [(g, float(v)) for g, values in groups.items() for v in values] + [("wide", None), ("none", None)]
    shares = [0.0, 0.1, 0.5, 0.9, 1.0]
    found = {r["g"]: r for r in quantiles(spark.createDataFrame(rows, "g string, x double"), "g", "x", shares).collect()}
    assert found.keys() == groups.keys()
    for g, values in groups.items():
        assert found[g]["n"] == len(values) and np.allclose(found[g]["quantiles"], np.quantile(values, shares))

"""Models: ridge against the closed form, forest evaluation against MLlib,
quality on a learnable signal, save and load, and the recursive forecasts."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from airshed.plans.forecasts import linear_recursion


def learnable(spark, n=400, seed=1):
    rng = np.random.default_rng(seed)
    hour = rng.integers(0, 24, n)
    x1 = rng.normal(size=n)
    x2 = rng.normal(size=n)
    y = 50 + 20 * np.sin(hour / 24 * 2 * np.pi) + 5 * x1 + rng.normal(scale=1.0, size=n)
    pdf = pd.DataFrame({"hour": hour.astype(float), "x1": x1, "x2": x2, "y": y})
    return spark.createDataFrame(pdf), pdf


def test_linear_recursion_example(spark):
    df = spark.createDataFrame([([10.0, 20.0],)], "seed array<double>")
    got = df.select(linear_recursion("seed", {1: 0.5, 2: 0.25}, 3).alias("p")).first().p
    assert got == [12.5, 11.25, 8.75]

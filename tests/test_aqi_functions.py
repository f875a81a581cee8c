"""Hand-derived cases for unit conversion, sub-indices, AQI, ties, rounding and categories."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from airshed.functions import aqi as A
from airshed.operators.scoring import score

COLS = "pm2_5 double, pm10 double, ozone double, nitrogen_dioxide double, sulphur_dioxide double, carbon_monoxide double"

# (pm2_5, pm10, ozone, no2, so2, co in µg/m³) -> (aqi, dominant, category)
CASES = [
    ((0.0, 0.0, 0.0, 0.0, 0.0, 0.0), (0.0, "PM2.5", "Good")),
    ((12.0, None, None, None, None, None), (50.0, "PM2.5", "Good")),
    ((12.1, 55.0, None, None, None, None), (51.0, "PM2.5", "Moderate")),
    ((12.05, 20.0, None, None, None, None), (18.5, "PM10", "Good")),
    ((40.0, 100.0, None, None, None, None), (112.1, "PM2.5", "Unhealthy for Sensitive Groups")),
    ((500.4, None, None, None, None, None), (500.0, "PM2.5", "Hazardous")),
    ((600.0, 100.0, None, None, None, None), (73.3, "PM10", "Moderate")),
    ((None, None, 160.0, None, None, None), (132.5, "O3", "Unhealthy for Sensitive Groups")),
    ((None, None, None, 282.0, None, None), (110.3, "NO2", "Unhealthy for Sensitive Groups")),
    ((None, None, None, None, 131.0, None), (68.6, "SO2", "Moderate")),
    ((None, None, None, None, None, 11450.0), (109.4, "CO", "Unhealthy for Sensitive Groups")),
    ((-1.0, None, None, None, None, None), (None, "N/A", "No data")),
    ((None, None, None, None, None, None), (None, "N/A", "No data")),
    ((float("nan"), 20.0, None, None, None, None), (18.5, "PM10", "Good")),
]


def test_hand_derived_scores(spark):
    df = spark.createDataFrame([c for c, _ in CASES], COLS)
    got = [(r.aqi, r.dominant_pollutant, r.category) for r in score(df).collect()]
    assert got == [e for _, e in CASES]


@pytest.mark.parametrize(
    "x,want", [(0.15, 0.1), (0.25, 0.2), (0.35, 0.3), (0.45, 0.5), (51.25, 51.2), (2.675, 2.7), (-0.15, -0.1)]
)
def test_rounding_matches_python(spark, x, want):
    got = spark.range(1).select(A.round_half_even_1(F.lit(x)).alias("r")).first().r
    assert got == want == round(x, 1)


def test_rounding_agrees_with_python_on_many_ties(spark):
    xs = [i * 0.005 for i in range(0, 20001)] + [i * 0.05 for i in range(0, 10001)]
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    got = [r.r for r in df.select(A.round_half_even_1(F.col("x")).alias("r")).collect()]
    assert got == [round(x, 1) for x in xs]


@pytest.mark.parametrize(
    "v,cat,colour",
    [
        (None, "No data", "#95A5A6"),
        (float("nan"), "No data", "#95A5A6"),
        (-5.0, "Good", "#2ECC71"),
        (50.0, "Good", "#2ECC71"),
        (50.04, "Moderate", "#F1C40F"),
        (150.0, "Unhealthy for Sensitive Groups", "#E67E22"),
        (200.0, "Unhealthy", "#E74C3C"),
        (300.0, "Very Unhealthy", "#8E44AD"),
        (300.1, "Hazardous", "#7E0023"),
    ],
)
def test_category_bands(spark, v, cat, colour):
    df = spark.createDataFrame([(v,)], "v double")
    c = A.category(F.col("v"))
    r = df.select(c.alias("c"), A.colour(c).alias("k")).first()
    assert (r.c, r.k) == (cat, colour)


def test_aqi_law_null_or_within_scale(spark, sf_root=None):
    import random

    rnd = random.Random(7)
    rows = [tuple(rnd.choice([None, float("nan"), -999.0, rnd.uniform(-10, 2000)]) for _ in range(6)) for _ in range(3000)]
    out = score(spark.createDataFrame(rows, COLS)).where(F.col("aqi").isNotNull())
    bad = out.where((F.col("aqi") < 0) | (F.col("aqi") > 500)).count()
    assert bad == 0


def test_scoring_plan_has_no_python_udf(spark):
    df = spark.createDataFrame([c for c, _ in CASES], COLS)
    plan = score(df)._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan

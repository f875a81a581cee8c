"""Approximate aggregates within their stated error, and split sizes on real tables."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from airshed.functions.time import hour_index
from airshed.plans import scoring
from airshed.sources.tables import read_table

from .conftest import data_dir


def test_approx_distinct_hours_within_five_percent(spark):
    root = data_dir("odd")
    exact = {
        r.station_id: r.n
        for r in read_table(spark, root, "readings").groupBy("station_id").agg(F.countDistinct(hour_index("datetime")).alias("n")).collect()
    }
    for r in scoring.approx_distinct_hours(spark, root).collect():
        assert abs(r.approx_hours - exact[r.station_id]) <= 0.05 * exact[r.station_id]


def test_approx_percentiles_rank_condition(spark):
    root = data_dir("sf0.001")
    s = scoring.scored_readings(spark, root, only_scored=True).select(
        "station_id", F.trunc(F.to_date("datetime"), "month").alias("month"), "aqi"
    )
    groups = {}
    for r in s.collect():
        groups.setdefault((r.station_id, r.month), []).append(r.aqi)
    for r in scoring.approx_aqi_percentiles(spark, root).collect():
        vals = sorted(groups[(r.station_id, r.month)])
        n = len(vals)
        assert r.scored_rows == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= max(0.01 * n, 1)

"""Gap repair by precedence, daily index by averaging times, and pollutant forecasts against a direct solution."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from airshed.operators.repair import fill_missing_hours, from_latest
from airshed.plans import forecasts, ingest
from airshed.schemas import OBSERVATION_COLUMNS

from .conftest import data_dir


def test_missing_hours_take_one_join_a_source(spark, capsys):
    """Each join sorts both its sides in memory, so the rows of a source are joined only once."""
    from airshed.schemas import MEASURES

    rows = spark.createDataFrame([], "station_id string, datetime timestamp_ntz, " + ", ".join(f"{m} double" for m in MEASURES))
    fill_missing_hours(rows, {"csv": rows, "poll": rows}).explain()
    assert capsys.readouterr().out.count("Join") == 2


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_repaired_history(spark, tmp_dir, scale):
    root = data_dir(scale)
    found = ingest.history_gap_repair(spark, root, f"{tmp_dir}/table").cache()
    table = spark.read.parquet(f"{root}/readings.parquet").select(*OBSERVATION_COLUMNS)
    own = found.where("source = 'table'").drop("source")
    assert own.exceptAll(table).isEmpty() and table.exceptAll(own).isEmpty()
    sources = found.groupBy("station_id", F.to_date("datetime"), F.hour("datetime")).agg(F.count_distinct("source").alias("n"))
    assert sources.where("n > 1").isEmpty()
    assert {r.source for r in found.select("source").distinct().collect()} >= {"table", "csv", "backfill"}


def test_pollutant_forecast_equals_a_direct_solution(spark):
    root = data_dir("sf0.001")
    found = {(r.station_id, r.pollutant, r.step): (r.datetime, r.predicted) for r in forecasts.pollutant_forecast(spark, root).collect()}
    rows = spark.read.parquet(f"{root}/readings.parquet").select("station_id", "datetime", "ozone", "pm10").toPandas()
    for name in ("ozone", "pm10"):
        series = {}
        for r in rows.itertuples():
            x = getattr(r, name)
            if x is not None and not math.isnan(x) and x >= 0:
                series.setdefault(r.station_id, []).append((r.datetime, x))
        series = {s: sorted(v) for s, v in series.items()}
        x, y = [], []
        for values in series.values():
            v = [b for _, b in values]
            x += [v[i - 24 : i][::-1] for i in range(24, len(v))]
            y += v[24:]
        x, y = np.array(x), np.array(y)
        mean, scale = x.mean(0), x.std(0)
        z = (x - mean) / scale
        w = np.linalg.solve(z.T @ z + np.eye(24), z.T @ (y - y.mean()))
        stations = {s for s, p, _ in found if p == name}
        assert stations == {s for s, v in series.items() if len(v) >= 24} and stations
        for s in stations:
            known = [b for _, b in series[s]][-24:]
            for step in range(1, 73):
                known.append(float(y.mean() + w @ ((np.array(known[:-25:-1]) - mean) / scale)))
                when, predicted = found[s, name, step]
                assert when == series[s][-1][0] + dt.timedelta(hours=step) and math.isclose(predicted, known[-1], rel_tol=1e-6)

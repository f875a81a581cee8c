"""Recovery of stored tables after a stopped job, and reports with hand-worked results."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from airshed.plans import forecasts, quality, scoring
from airshed.schemas import MEASURES
from airshed.sources.feature_store import is_committed, read_dates, upsert_table

ROWS = "key int, date date, value int"


def day(n):
    return dt.date(2025, 1, n)


def stored(spark, path):
    return {tuple(r) for r in read_dates(spark, path).select("key", "value").collect()}


def test_first_write_that_was_stopped_is_done_again(spark, tmp_dir):
    path = f"{tmp_dir}/table"
    os.makedirs(f"{path}/data/half/_temporary/0")
    os.makedirs(f"{path}/manifests/1/_temporary/0")
    assert not is_committed(spark, path)
    upsert_table(spark, spark.createDataFrame([(1, day(1), 10)], ROWS), path, ["key"])
    assert stored(spark, path) == {(1, 10)}


def test_stopped_upsert_leaves_the_table_as_it_was(spark, tmp_dir):
    path = f"{tmp_dir}/table"
    upsert_table(spark, spark.createDataFrame([(1, day(1), 10), (2, day(2), 20)], ROWS), path, ["key"])
    # As if the job had ended after writing day 1 and while writing the manifest.
    spark.createDataFrame([(1, day(1), 11)], ROWS).write.partitionBy("date").parquet(f"{path}/data/half")
    os.makedirs(f"{path}/manifests/2/_temporary/0")
    assert stored(spark, path) == {(1, 10), (2, 20)}
    assert upsert_table(spark, spark.createDataFrame([(2, day(2), 21), (3, None, 30)], ROWS), path, ["key"]) == 2
    assert stored(spark, path) == {(1, 10), (2, 21), (3, 30)}
    assert upsert_table(spark, spark.createDataFrame([], ROWS), path, ["key"]) == 0


def tables(spark, root, readings, issued=(), stations=()):
    """Tables made up for these tests; readings give PM2.5 only."""
    blank = {m: F.lit(None).cast("double") for m in MEASURES if m != "pm2_5"}
    frame = spark.createDataFrame(readings, "station_id string, datetime timestamp_ntz, pm2_5 double").withColumns(blank)
    frame.write.parquet(f"{root}/readings.parquet")
    columns = "run_id long, station_id string, issued_at timestamp_ntz, step int, datetime timestamp_ntz, pred_aqi double, model_name string, model_version int"
    spark.createDataFrame(list(issued), columns).write.parquet(f"{root}/issued_forecasts.parquet")
    columns = "station_id string, latitude double, longitude double, commissioned_on date, decommissioned_on date"
    spark.createDataFrame(list(stations), columns).write.parquet(f"{root}/stations.parquet")


def at(d, h, m=0):
    return dt.datetime(2025, 1, d, h, m)


def test_forecasts_off_the_hour_use_their_own_hour(spark, tmp_dir):
    # PM2.5 of 12.0 scores 50, 35.4 scores 100, 55.4 scores 150.
    readings = [("s", at(1, 10, 10), 12.0), ("s", at(1, 10, 40), 35.4), ("s", at(1, 11, 20), 55.4), ("s", at(1, 11, 30), 12.0)]
    issued = [(1, "s", at(1, 9), 1, at(1, 10), 70.0, "m", 1), (2, "s", at(1, 9), 2, at(1, 10, 30), 70.0, "m", 1)]
    tables(spark, tmp_dir, readings, issued)
    found = {r["run_id"]: r["actual"] for r in forecasts.forecast_pairs(spark, tmp_dir).collect()}
    assert found == {1: 75.0, 2: 125.0}


def test_exceedance_hours_count_each_hour_once(spark, tmp_dir):
    readings = [("s", at(1, 10, 10), 35.4), ("s", at(1, 10, 40), 35.5), ("s", at(1, 10, 40), 35.5), ("s", at(1, 11), 35.4), ("s", at(1, 12), 35.45)]
    tables(spark, tmp_dir, readings)
    assert [tuple(r) for r in scoring.pollutant_exceedance_hours(spark, tmp_dir).collect()] == [("s", day(1), "PM2.5", 2, 1)]


def test_outage_of_exactly_the_limit_is_no_alert(spark, tmp_dir):
    old = dt.date(2024, 1, 1)
    stations = [(s, 1.0, 2.0, old, None) for s in ("late", "just", "never")] + [("closed", 1.0, 2.0, old, day(19))]
    tables(spark, tmp_dir, [("late", at(19, 17, 30), 1.0), ("just", at(19, 18), 1.0), ("never", at(20, 1), 1.0)], (), stations)
    found = {r["station_id"]: (r["hours_silent"], r["start_date"]) for r in quality.station_outage_alerts(spark, tmp_dir).collect()}
    assert found == {"late": (6.5, day(19)), "never": (None, dt.date(2024, 11, 1))}

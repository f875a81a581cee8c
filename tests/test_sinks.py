"""Sinks: CSV round trip, append-only history, keyed upsert touching only its dates."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from airshed.operators.validation import SchemaMismatch
from airshed.plans import ingest
from airshed.schemas import MEASURES, OBSERVATION_COLUMNS, observation_schema
from airshed.sources.feature_store import (
    create_from,
    load_version,
    read_dates,
    read_feature_table,
    read_version,
    upsert_feature_table,
    write_feature_table,
)

from .compare import spark_rows
from .conftest import data_dir

T0 = dt.datetime(2024, 1, 1, 0, 0)


def row(station, hours, value, micros=0):
    return (station, T0 + dt.timedelta(hours=hours, microseconds=micros), *([value] * len(MEASURES)))


def arrival(station, hours, value, polled, poll_id):
    base = dict(zip(OBSERVATION_COLUMNS, row(station, hours, value)))
    return (poll_id, T0 + dt.timedelta(hours=polled), *[base[c] for c in OBSERVATION_COLUMNS])


ARRIVAL_SCHEMA = "poll_id long, polled_at timestamp_ntz, station_id string, datetime timestamp_ntz, " + ", ".join(
    f"{m} double" for m in MEASURES
)


def files(df):
    return {f.rsplit("/", 1)[1]: f for f in df.inputFiles()}


def test_upsert_rewrites_only_touched_dates(spark, tmp_dir):
    path = f"{tmp_dir}/ft"
    base = spark.createDataFrame([row("a", 0, 1.0), row("a", 0, 1.0), row("a", 48, 5.0)], observation_schema())
    write_feature_table(base, path)
    before = read_feature_table(spark, path)
    untouched = files(read_dates(spark, path, [dt.date(2024, 1, 3)]))
    winners = spark.createDataFrame([row("a", 0, 7.0), row("b", 1, 3.0)], observation_schema())
    assert upsert_feature_table(spark, winners, path) == 1
    assert upsert_feature_table(spark, winners, path) == 1
    assert files(read_dates(spark, path, [dt.date(2024, 1, 3)])) == untouched
    got = sorted((r.station_id, r.datetime, r.pm2_5) for r in read_feature_table(spark, path).collect())
    assert got == [("a", T0, 7.0), ("a", T0 + dt.timedelta(hours=48), 5.0), ("b", T0 + dt.timedelta(hours=1), 3.0)]
    # A reader that began before the upserts still sees the table of then.
    assert sorted(r.pm2_5 for r in before.collect()) == [1.0, 1.0, 5.0]


def test_a_table_starts_from_a_dataset_without_a_copy(spark, tmp_dir):
    data, path = f"{tmp_dir}/readings.parquet", f"{tmp_dir}/ft"
    spark.createDataFrame([row("a", 0, 1.0), row("a", 48, 5.0), row("a", 48, 5.0)], observation_schema()).write.parquet(data)
    create_from(spark, path, data)
    assert upsert_feature_table(spark, spark.createDataFrame([row("a", 0, 7.0)], observation_schema()), path) == 1
    assert sorted(r.pm2_5 for r in read_feature_table(spark, path).collect()) == [5.0, 5.0, 7.0]
    written = [f for folder, _, names in os.walk(f"{path}/data") for f in names if "date=2024-01-03" in folder]
    assert not written
    spark.createDataFrame([("a", "x")], "station_id string, datetime string").write.parquet(f"{tmp_dir}/text")
    with pytest.raises(SchemaMismatch, match="datetime"):
        create_from(spark, f"{tmp_dir}/other", f"{tmp_dir}/text")


def test_named_versions_refuse_wrong_types(spark, tmp_dir):
    good = spark.createDataFrame([row("a", 0, 1.0), row("a", 0, 1.0), row("a", 30, 2.0)], observation_schema())
    assert load_version(good, tmp_dir, "t", 1) == []
    bad = good.withColumn("dust", F.lit("x")).withColumn("datetime", F.lit("y"))
    assert load_version(bad, tmp_dir, "t", 1) == ["datetime", "dust"] and load_version(bad, tmp_dir, "t", 2) == ["datetime", "dust"]
    assert load_version(good.limit(0).drop("dust"), tmp_dir, "t", 3) == []
    assert read_version(spark, tmp_dir, "t", 3).count() == 0 and "pm10" in read_version(spark, tmp_dir, "t", 3).columns
    assert spark_rows(read_version(spark, tmp_dir, "t", 1)) == spark_rows(good)
    assert [r.pm2_5 for r in read_version(spark, tmp_dir, "t", 1, last_dates=1).collect()] == [2.0]
    with pytest.raises(LookupError, match="version 2"):
        read_version(spark, tmp_dir, "t", 2)


def test_batches_offered_to_a_store(spark):
    root = data_dir("odd")
    got = {r.batch: r for r in ingest.feature_store_load(spark, root).collect()}
    count = lambda name: spark.read.parquet(f"{root}/{name}.parquet").count()
    assert [(got[i].accepted, got[i].stored_rows) for i in (1, 2, 3, 4)] == [
        (True, count("readings")), (False, 0), (True, count("history_csv")), (True, count("conditions"))
    ]
    assert got[2].wrong_columns == ["datetime", *MEASURES] and got[1].wrong_columns == []


def test_history_falls_back_to_csv_then_fails_clearly(spark, tmp_dir):
    import pytest

    from airshed.sources.history import HistoryNotFound, read_history

    csv = f"{tmp_dir}/history.csv"
    # Made-up CSV history for the test; it lacks the dust column on purpose.
    with open(csv, "w") as fh:
        cols = [c for c in OBSERVATION_COLUMNS if c != "dust"]
        fh.write(",".join(cols) + "\n")
        fh.write(",".join([" AQ-1 ", "2024-01-01T05:00"] + ["1.5"] * (len(cols) - 2)) + "\n")
    got = read_history(spark, f"{tmp_dir}/missing.parquet", csv).collect()
    assert len(got) == 1 and got[0].station_id == "aq-1" and got[0].dust is None and got[0].pm2_5 == 1.5
    with pytest.raises(HistoryNotFound):
        read_history(spark, f"{tmp_dir}/missing.parquet", f"{tmp_dir}/missing.csv")

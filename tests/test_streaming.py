"""Streaming jobs equal their batch counterparts, also when stopped and resumed
and when records are delivered twice."""

from __future__ import annotations

import os
import shutil

from pyspark.sql import functions as F

from airshed.plans import ingest
from airshed.sources.tables import table_path
from airshed.streaming import jobs

from .compare import assert_rows, spark_rows
from .conftest import data_dir


def land(spark, df, folder, parts):
    """Write ``df`` into ``folder`` as ``parts`` separate files, one per arrival."""
    os.makedirs(folder, exist_ok=True)
    for i, chunk in enumerate(df.randomSplit([1.0] * parts, seed=11)):
        chunk.coalesce(1).write.parquet(f"{folder}/arrival={i:03d}")


def landing_files(folder):
    return sorted(f"{folder}/{d}" for d in os.listdir(folder))


def test_ingest_resumes_and_counts_redeliveries_once(spark, tmp_dir):
    root = data_dir("sf0.001")
    polls = spark.read.parquet(os.path.join(root, "polls.parquet"))
    landing = f"{tmp_dir}/landing"
    land(spark, polls, f"{tmp_dir}/staged", 4)
    staged = landing_files(f"{tmp_dir}/staged")
    os.makedirs(landing)
    out = f"{tmp_dir}/out"
    readings = os.path.join(root, "readings.parquet")

    # First run sees two arrivals, then stops.
    for p in staged[:2]:
        os.rename(p, f"{landing}/{os.path.basename(p)}")
    jobs.run_hourly_ingest(spark, f"{landing}/*", readings, out, max_files=1)
    # Later the rest arrive, plus a redelivery of the first file.
    for p in staged[2:]:
        os.rename(p, f"{landing}/{os.path.basename(p)}")
    polls.limit(5).coalesce(1).write.parquet(f"{landing}/arrival=999")
    final = jobs.run_hourly_ingest(spark, f"{landing}/*", readings, out, max_files=1)

    assert spark_rows(final)[1] == spark_rows(ingest.feature_table_upsert(spark, root))[1]
    quarantined = spark.read.parquet(f"{out}/quarantine")
    assert quarantined.count() == quarantined.select("poll_id").distinct().count()


def test_hourly_means_stream_equals_batch(spark, tmp_dir):
    root = data_dir("sf0.001")
    readings = spark.read.parquet(os.path.join(root, "readings.parquet"))
    land(spark, readings, f"{tmp_dir}/landing", 3)
    result = jobs.run_hourly_means(spark, f"{tmp_dir}/landing/*", f"{tmp_dir}/out", max_files=1)
    cols, want = spark_rows(
        jobs.hourly_pm25_state(readings).select(
            "station_id", F.col("h"), "rows", "pm2_5_mean", "pm2_5_max"
        )
    )
    got = spark_rows(result.select("station_id", ((F.unix_micros(F.col("hour").cast("timestamp")) / 3_600_000_000).cast("long")).alias("h"), "rows", "pm2_5_mean", "pm2_5_max"))[1]
    assert_rows(got, want, 1e-9)


def test_notifications_over_batches_and_after_a_restart(spark, tmp_dir):
    landed = f"{tmp_dir}/polls"
    polls = spark.read.schema(jobs.POLLS_SCHEMA).parquet(table_path(data_dir("sf0.001"), "polls")).orderBy("landed_at", "poll_id").collect()
    want = {tuple(r) for r in jobs.air_quality_notifications(spark, data_dir("sf0.001")).collect()}
    assert want
    size = -(-len(polls) // 3)
    for at in range(0, len(polls), size):
        spark.createDataFrame(polls[at : at + size], jobs.POLLS_SCHEMA).coalesce(1).write.mode("append").parquet(landed)
        got = jobs.run_notifications(spark, landed, f"{tmp_dir}/out")
    assert {tuple(r) for r in got.collect()} == want and got.count() == len(want)
    # All polls delivered again tell nothing new.
    spark.createDataFrame(polls, jobs.POLLS_SCHEMA).coalesce(1).write.mode("append").parquet(landed)
    assert jobs.run_notifications(spark, landed, f"{tmp_dir}/out").count() == len(want)


def test_a_repeated_batch_tells_nothing_twice(spark, tmp_dir):
    out, polls = f"{tmp_dir}/out", table_path(data_dir("sf0.001"), "polls")
    want = {tuple(r) for r in jobs.run_notifications(spark, polls, out).collect()}
    # A job stopped after its writes but before its checkpoint does the same batch again.
    for written in ("updates", "memory"):
        shutil.copytree(f"{out}/{written}", f"{tmp_dir}/stopped/{written}")
    again = jobs.run_notifications(spark, polls, f"{tmp_dir}/stopped")
    assert {tuple(r) for r in again.collect()} == want and again.count() == len(want)

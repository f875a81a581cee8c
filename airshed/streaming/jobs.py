"""Streaming jobs: hourly ingest, current air quality, notifications, hourly PM2.5 aggregates.

All read a table folder as a file stream with a declared schema and
keep their progress in a checkpoint folder, so a stopped job resumes where
it left off.  Late records are accepted whenever they arrive: state is
keyed by station (and hour), not bounded by a watermark, because a
redelivered or late poll may concern any past hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from airshed.functions.cleaning import null_if_nan
from airshed.functions.time import hour_from_index, hour_index
from airshed.operators import merge
from airshed.operators.scoring import score
from airshed.operators.validation import require_schema
from airshed.plans.ingest import arrivals as poll_arrivals
from airshed.schemas import KEYS, OBSERVATION_COLUMNS, observation_schema
from airshed.session import scratch_dir
from airshed.sources import payloads
from airshed.sources.csv_history import append_if_absent, path_exists
from airshed.sources.feature_store import (
    create_from,
    is_committed,
    read_dates,
    read_feature_table,
    upsert_feature_table,
    upsert_table,
)
from airshed.sources.tables import table_path

POLLS_SCHEMA = StructType(
    [
        StructField("poll_id", LongType()),
        StructField("station_id", StringType()),
        StructField("polled_at", TimestampNTZType()),
        StructField("landed_at", TimestampType()),
        StructField("http_status", IntegerType()),
        StructField("weather_json", StringType()),
        StructField("air_json", StringType()),
    ]
)


def stream_source(spark: SparkSession, path: str, schema: StructType, max_files: int | None = None) -> DataFrame:
    """A file stream over a Parquet folder (or a single Parquet file)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        path = f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def _run(writer, checkpoint: str) -> None:
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


# Current air quality -------------------------------------------------------------


def current_aqi_state(polls: DataFrame) -> DataFrame:
    """Per station, the scored arrival with the greatest hour (ties: later poll, larger id).

    A max is insensitive to duplicates, so a redelivered poll cannot change
    the result and needs no de-duplication state.
    """
    arr = poll_arrivals(payloads.decode(polls, "poll_id", "http_status"))
    s = score(arr, keep=["poll_id", "polled_at", "station_id", "datetime", "pm2_5", "pm10", "carbon_monoxide",
                         "nitrogen_dioxide", "sulphur_dioxide", "ozone"])
    best = s.groupBy("station_id").agg(
        F.max(F.struct("datetime", "polled_at", "poll_id", "aqi", "dominant_pollutant", "category")).alias("m")
    )
    return best.select(
        "station_id",
        F.col("m.datetime").alias("datetime"),
        F.col("m.aqi").alias("aqi"),
        F.col("m.dominant_pollutant").alias("dominant_pollutant"),
        F.col("m.category").alias("category"),
        F.col("m.poll_id").alias("poll_id"),
    )


def run_current_aqi(spark: SparkSession, polls_path: str, out: str, max_files: int | None = None) -> DataFrame:
    """Run the current-AQI stream over everything landed so far; return the result table."""
    state = current_aqi_state(stream_source(spark, polls_path, POLLS_SCHEMA, max_files))
    result = f"{out}/result"

    def write(batch: DataFrame, _epoch: int) -> None:
        batch.write.mode("overwrite").parquet(result)

    _run(state.writeStream.outputMode("complete").foreachBatch(write), f"{out}/checkpoint")
    return spark.read.parquet(result)


def streaming_current_aqi(spark: SparkSession, root: str) -> DataFrame:
    """Current scored hour per station from the stream of landed polls."""
    return run_current_aqi(spark, table_path(root, "polls"), scratch_dir(spark, "current-aqi"))


# Notifications ---------------------------------------------------------------------

REMEMBERED = "station_id string, datetime timestamp_ntz, category string"


def newest_hours(polls: DataFrame, remembered: DataFrame) -> DataFrame:
    """Scored arrivals newer than all their station had before, with the category they replace.

    Polls count in the order in which they landed.  ``remembered`` holds each
    station's newest hour of earlier batches and takes part as its first arrival.
    """
    usable = payloads.decode(polls, "poll_id", "http_status").where(F.col("http_status") == 200)
    rows = payloads.latest_joined_rows(usable, "poll_id", "polled_at", ["station_id", "polled_at", "landed_at"])
    scored = score(rows, only_scored=True)
    best = F.max(F.struct("aqi", "datetime", "category")).alias("m")
    arrived = scored.groupBy("station_id", "poll_id").agg(F.min("landed_at").alias("landed_at"), best)
    arrived = arrived.select("station_id", "poll_id", "landed_at", "m.datetime", "m.category", "m.aqi")
    order = Window.partitionBy("station_id").orderBy("known", "landed_at", "poll_id")
    known = remembered.withColumn("known", F.lit(0))
    both = arrived.withColumn("known", F.lit(1)).unionByName(known, allowMissingColumns=True)
    newest = F.max("datetime").over(order.rowsBetween(Window.unboundedPreceding, -1))
    later = both.withColumn("newest", newest).where("newest is null or datetime > newest")
    later = later.withColumn("previous_category", F.lag("category").over(order)).where("known = 1")
    return later.select("station_id", "datetime", "previous_category", "category", "aqi")


def run_notifications(spark: SparkSession, polls_path: str, out: str, max_files: int | None = None) -> DataFrame:
    """Run the notification stream over everything landed so far; return all notifications.

    A batch reads what the batch before it remembered, and appends its updates and
    its own memory under its number.  A batch repeated after a stop appends the
    same rows again, which reading takes once, so none is lost or told twice.
    """
    updates, memory = f"{out}/updates", f"{out}/memory"

    def write(batch: DataFrame, epoch: int) -> None:
        before = f"{memory}/batch={epoch - 1}"
        known = spark.read.schema(REMEMBERED).parquet(before) if epoch else spark.createDataFrame([], REMEMBERED)
        found = newest_hours(batch, known.distinct())
        found.write.mode("append").parquet(f"{updates}/batch={epoch}")
        now = spark.read.schema(found.schema).parquet(f"{updates}/batch={epoch}").select(known.columns).union(known)
        last = now.groupBy("station_id").agg(F.max(F.struct("datetime", "category")).alias("m"))
        last.select("station_id", "m.datetime", "m.category").write.mode("append").parquet(f"{memory}/batch={epoch}")

    source = stream_source(spark, polls_path, POLLS_SCHEMA, max_files)
    _run(source.writeStream.foreachBatch(write), f"{out}/checkpoint")
    schema = "station_id string, datetime timestamp_ntz, previous_category string, category string, aqi double"
    if not path_exists(spark, updates):
        return spark.createDataFrame([], schema)
    found = spark.read.schema(schema).parquet(f"{updates}/batch=*")
    return found.where("category != previous_category").distinct()


def air_quality_notifications(spark: SparkSession, root: str) -> DataFrame:
    """One row for each change of a station's health category, from the stream of landed polls."""
    return run_notifications(spark, table_path(root, "polls"), scratch_dir(spark, "notifications"))


# Hourly PM2.5 aggregates -----------------------------------------------------------


def hourly_pm25_state(readings: DataFrame) -> DataFrame:
    """Rows, mean and max PM2.5 per station and clock hour; late rows update their hour."""
    pm = null_if_nan("pm2_5")
    return readings.groupBy("station_id", hour_index("datetime").alias("h")).agg(
        F.count(F.lit(1)).alias("rows"), F.avg(pm).alias("pm2_5_mean"), F.max(pm).alias("pm2_5_max")
    )


def run_hourly_means(spark: SparkSession, readings_path: str, out: str, max_files: int | None = None) -> DataFrame:
    """Run the hourly-means stream; changed hours are upserted into a date-partitioned table."""
    state = hourly_pm25_state(stream_source(spark, readings_path, observation_schema(), max_files))
    result = f"{out}/result"

    def write(batch: DataFrame, _epoch: int) -> None:
        rows = batch.select(
            "station_id",
            hour_from_index(F.col("h")).alias("hour"),
            "rows",
            "pm2_5_mean",
            "pm2_5_max",
        ).withColumn("date", F.to_date("hour"))
        upsert_table(spark, rows, result, ["station_id", "hour"])

    _run(state.writeStream.outputMode("update").foreachBatch(write), f"{out}/checkpoint")
    return read_dates(spark, result).drop("date")


def streaming_hourly_means(spark: SparkSession, root: str) -> DataFrame:
    """Hourly PM2.5 count, mean and max per station from the stream of readings."""
    return run_hourly_means(spark, table_path(root, "readings"), scratch_dir(spark, "hourly-means"))


# Hourly ingest -----------------------------------------------------------------------


def ingest_batch(spark: SparkSession, batch: DataFrame, out: str) -> None:
    """Process one micro-batch of landed polls; safe to repeat after a failure.

    Steps: skip poll ids already processed; set aside undecodable polls;
    take each poll's newest hour; check types; append unseen hours to the
    CSV history (stored row wins); upsert the feature table with the
    newest arrival per key, unless a newer arrival was applied before;
    record the poll ids.  Every step is idempotent, so replaying a batch
    changes nothing.  What is stored is split by date, and only the dates of the
    batch are read, so that a batch costs the same however long the history is.
    """
    seen_path, quarantine_path = f"{out}/seen", f"{out}/quarantine"
    winners_path, features_path, csv_path = f"{out}/winners", f"{out}/features", f"{out}/history_csv"
    polls = batch.dropDuplicates(["poll_id"]).withColumn("date", F.to_date("polled_at"))
    days = [r[0] for r in batch.select(F.to_date("polled_at")).distinct().collect()]
    if path_exists(spark, seen_path):
        # A poll that is delivered again is the same row, with the same poll time.
        seen = spark.read.schema("poll_id long, date date").parquet(seen_path).where(F.col("date").isin(days))
        polls = polls.join(seen.select("poll_id"), "poll_id", "left_anti")
    decoded = payloads.decode(polls, "poll_id", "http_status").persist()
    try:
        bad = payloads.quarantine(decoded, "poll_id", ["station_id", "date"])
        if path_exists(spark, quarantine_path):
            known = spark.read.schema("poll_id long, date date").parquet(quarantine_path).where(F.col("date").isin(days))
            bad = bad.join(known.select("poll_id"), "poll_id", "left_anti")
        bad.write.mode("append").parquet(quarantine_path)

        arrivals = poll_arrivals(decoded).persist()
        require_schema(arrivals.select(*OBSERVATION_COLUMNS), observation_schema())
        append_if_absent(spark, arrivals, csv_path)

        cand = merge.last_arrival_per_key(arrivals).join(
            arrivals.select(*KEYS, "poll_id", "polled_at"), KEYS + ["poll_id"], "inner"
        ).dropDuplicates(KEYS)
        if is_committed(spark, winners_path):
            touched = [r[0] for r in arrivals.select(F.to_date("datetime")).distinct().collect()]
            prior = read_dates(spark, winners_path, touched).select(
                *KEYS, F.col("polled_at").alias("_pt"), F.col("poll_id").alias("_pi")
            )
            cand = cand.join(prior, KEYS, "left").where(
                F.col("_pt").isNull()
                | (F.col("polled_at") > F.col("_pt"))
                | ((F.col("polled_at") == F.col("_pt")) & (F.col("poll_id") > F.col("_pi")))
            ).drop("_pt", "_pi")
        cand = cand.persist()
        if not cand.isEmpty():
            upsert_feature_table(spark, cand, features_path)
            upsert_table(
                spark,
                cand.select(*KEYS, "polled_at", "poll_id").withColumn("date", F.to_date("datetime")),
                winners_path,
                KEYS,
            )
        cand.unpersist()
        arrivals.unpersist()
        polls.select("poll_id", "date").write.mode("append").partitionBy("date").parquet(seen_path)
    finally:
        decoded.unpersist()


def run_hourly_ingest(
    spark: SparkSession, polls_path: str, readings_path: str, out: str, max_files: int | None = None
) -> DataFrame:
    """Stream landed polls into the feature table under ``out``; return the table.

    On first start the feature table begins with the stored readings, which are
    referred to, not copied.
    """
    features_path = f"{out}/features"
    if not is_committed(spark, features_path):
        create_from(spark, features_path, readings_path)
    polls = stream_source(spark, polls_path, POLLS_SCHEMA, max_files)
    writer = polls.writeStream.foreachBatch(lambda b, _e: ingest_batch(spark, b, out))
    _run(writer, f"{out}/checkpoint")
    return read_feature_table(spark, features_path)


def hourly_ingest(spark: SparkSession, root: str) -> DataFrame:
    """The feature table after streaming every landed poll into it."""
    return run_hourly_ingest(
        spark, table_path(root, "polls"), table_path(root, "readings"), scratch_dir(spark, "hourly-ingest")
    )

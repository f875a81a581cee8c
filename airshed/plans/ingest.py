"""Ingest jobs over landed poll responses and backfill chunks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.functions.time import epoch_micros
from airshed.operators import merge, repair
from airshed.plans.cleaning import coerce_schema
from airshed.schemas import AIR, OBSERVATION_COLUMNS, WEATHER
from airshed.session import materialize, scratch_dir
from airshed.sources import payloads
from airshed.sources.csv_history import read_history_csv, write_history_csv
from airshed.sources.feature_store import (
    create_from,
    is_committed,
    load_version,
    read_feature_table,
    read_version,
    upsert_feature_table,
)
from airshed.sources.tables import read_table, table_path

POLL_CARRY = ["station_id", "polled_at"]


def distinct_polls(spark: SparkSession, root: str) -> DataFrame:
    """Landed polls with each poll_id once (a redelivered record is an exact copy)."""
    return read_table(spark, root, "polls").dropDuplicates(["poll_id"])


def decoded_polls(spark: SparkSession, root: str) -> DataFrame:
    return payloads.decode(distinct_polls(spark, root), "poll_id", "http_status")


def set_aside(bad: DataFrame, purpose: str) -> str:
    """Write undecodable payloads with their reason to a fresh folder under the checkpoint location."""
    path = scratch_dir(bad.sparkSession, f"quarantine-{purpose}")
    bad.write.parquet(path)
    return path


def usable_feed_rows(spark: SparkSession, root: str, feed: str) -> DataFrame:
    """Rows of one feed's usable payloads; polls that cannot be decoded are set aside."""
    decoded = decoded_polls(spark, root)
    set_aside(payloads.quarantine(decoded, "poll_id", ["station_id"]), feed)
    return payloads.feed_rows(decoded.where(F.col("http_status") == 200), feed, ["poll_id", "station_id"])


def weather_payload_rows(spark: SparkSession, root: str) -> DataFrame:
    """One typed row per hour of every usable weather payload."""
    return usable_feed_rows(spark, root, "weather")


def air_payload_rows(spark: SparkSession, root: str) -> DataFrame:
    """One typed row per hour of every usable air-quality payload."""
    return usable_feed_rows(spark, root, "air")


def join_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Each poll's weather and air rows joined on the hour: 20-measure observations."""
    d = decoded_polls(spark, root).where(F.col("http_status") == 200)
    return payloads.joined_rows(d, "poll_id", ["station_id"])


def payload_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Polls that cannot be decoded, with the first reason and the feed at fault."""
    return payloads.quarantine(decoded_polls(spark, root), "poll_id", ["station_id"])


def arrivals(decoded: DataFrame) -> DataFrame:
    """Per usable poll, the joined row(s) of the newest hour not after the poll time."""
    ok = decoded.where(F.col("http_status") == 200)
    rows = payloads.latest_joined_rows(ok, "poll_id", "polled_at", POLL_CARRY)
    return rows.select("poll_id", "polled_at", "station_id", "datetime", *WEATHER, *AIR)


def latest_as_of(spark: SparkSession, root: str) -> DataFrame:
    """What one hourly ingest run stores for each poll."""
    return arrivals(decoded_polls(spark, root))


def new_rows_only(spark: SparkSession, root: str) -> DataFrame:
    """Arrivals whose (station, hour) is not yet stored, earliest arrival per key."""
    first = merge.first_arrival_per_key(latest_as_of(spark, root))
    new = merge.not_stored(first, read_table(spark, root, "readings"))
    return new.select("poll_id", *OBSERVATION_COLUMNS)


def append_if_absent(spark: SparkSession, root: str) -> DataFrame:
    """The CSV history of the stored rows plus arrivals for unseen hours; stored rows always win."""
    history = read_table(spark, root, "readings").select(*OBSERVATION_COLUMNS)
    merged = history.unionByName(new_rows_only(spark, root).select(*OBSERVATION_COLUMNS))
    return through_csv(merged, "csv-history")


def feature_table_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The feature table after upserting arrivals: the newest arrival replaces a key.

    The table starts from the stored readings without copying them; only dates with
    arrivals are written anew, under the checkpoint location.
    """
    path = f"{scratch_dir(spark, 'features')}/table"
    create_from(spark, path, table_path(root, "readings"))
    upsert_feature_table(spark, materialize(merge.last_arrival_per_key(latest_as_of(spark, root))), path)
    return read_feature_table(spark, path)


def offer_batches(spark: SparkSession, batches: list[tuple[DataFrame, str, int]], store: str) -> DataFrame:
    """Offer (batch, table name, version) one after another to a store and report what became of each."""
    report = []
    for number, (batch, name, version) in enumerate(batches, 1):
        wrong = load_version(batch, store, name, version)
        rows = read_version(spark, store, name, version).count() if is_committed(spark, f"{store}/{name}/{version}") else 0
        report.append((number, name, version, not wrong, wrong, rows))
    columns = "batch int, table_name string, version int, accepted boolean, wrong_columns array<string>, stored_rows bigint"
    return spark.createDataFrame(report, columns)


def feature_store_load(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Load the observation history and the comparison table into named, versioned feature tables.

    The CSV history is offered as the text it is, which the store refuses, and then
    typed.  ``store`` is by default a fresh folder under the checkpoint location.
    """
    batches = [
        (read_table(spark, root, "readings"), "observations", 1),
        (read_table(spark, root, "history_csv"), "observations", 2),
        (coerce_schema(spark, root), "observations", 2),
        (read_table(spark, root, "conditions"), "comparison", 1),
    ]
    return offer_batches(spark, batches, store or scratch_dir(spark, "feature-store"))


def ingest_lag_by_station(spark: SparkSession, root: str) -> DataFrame:
    """Delivery delay of polls per station, in seconds, and how many were over an hour late.

    The poll time is local wall-clock; the payload's ``utc_offset_seconds``
    turns it into an instant comparable with the UTC landing time.
    """
    p = distinct_polls(spark, root).select(
        "station_id",
        "polled_at",
        "landed_at",
        F.from_json("weather_json", payloads.payload_schema(WEATHER),
                    {"columnNameOfCorruptRecord": "_corrupt_record"}).alias("_w"),
    )
    usable = p.where(F.col("_w").isNotNull() & F.col("_w._corrupt_record").isNull() & F.col("_w.utc_offset_seconds").isNotNull())
    delay = (
        F.unix_micros(F.col("landed_at")) - (epoch_micros("polled_at") - F.col("_w.utc_offset_seconds").cast("long") * 1_000_000)
    ).cast("double") / F.lit(1e6)
    d = usable.select("station_id", delay.alias("delay"))
    return d.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("polls"),
        F.count_if(F.col("delay") > 3600).alias("late_polls"),
        F.max("delay").alias("max_delay_s"),
        F.avg("delay").alias("mean_delay_s"),
    )


def backfill_chunks(
    spark: SparkSession, root: str, start: str = "2024-11-01", end: str = "2025-01-31", days: int = 31
) -> DataFrame:
    """Request plan: each station's active part of the period in chunks of at most 31 days."""
    s = read_table(spark, root, "stations")
    first = F.greatest(F.to_date(F.lit(start)), F.col("commissioned_on"))
    last = F.least(F.to_date(F.lit(end)), F.coalesce(F.col("decommissioned_on"), F.to_date(F.lit(end))))
    r = s.select("station_id", first.alias("_a"), last.alias("_b")).where(F.col("_a") <= F.col("_b"))
    starts = F.sequence(F.col("_a"), F.col("_b"), F.expr(f"INTERVAL {days} DAYS"))
    c = r.select("station_id", "_b", F.posexplode(starts).alias("_i", "start_date"))
    return c.select(
        "station_id",
        (F.col("_i") + 1).cast("int").alias("chunk_no"),
        "start_date",
        F.least(F.date_add("start_date", days - 1), F.col("_b")).alias("end_date"),
    )


def decoded_chunks(spark: SparkSession, root: str) -> DataFrame:
    return payloads.decode(read_table(spark, root, "archive_chunks"), "chunk_id")


def backfill_rows(decoded: DataFrame) -> DataFrame:
    """Joined hourly rows of every usable chunk, tagged with the chunk's station."""
    rows = payloads.joined_rows(decoded, "chunk_id", ["station_id"])
    return rows.select(*OBSERVATION_COLUMNS)


def history_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Hourly CSV history built from landed backfill chunks (overlaps kept); bad chunks are set aside."""
    decoded = decoded_chunks(spark, root)
    set_aside(payloads.quarantine(decoded, "chunk_id", ["station_id"]), "backfill")
    return through_csv(backfill_rows(decoded), "backfill")


def backfill_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Backfill chunks that cannot be decoded, with the first reason."""
    return payloads.quarantine(decoded_chunks(spark, root), "chunk_id", ["station_id"])


def through_csv(rows: DataFrame, purpose: str) -> DataFrame:
    """Write observations as sorted, headered CSV to a fresh folder under the checkpoint location and read them back."""
    path = scratch_dir(rows.sparkSession, purpose)
    write_history_csv(rows, path)
    return read_history_csv(rows.sparkSession, path)


def csv_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """The history written as sorted headered CSV and read back with the declared schema."""
    return through_csv(read_table(spark, root, "readings"), "csv-round-trip")


def history_gap_repair(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The stored history with the hours it lacks taken from its CSV copy, backfill chunks, then polls.

    ``source`` names each row's origin; stored rows stay as they are.  Of chunks that
    give the same station and time the one fetched last counts, and of polls the
    last.  Chunks and polls that cannot be decoded are set aside with a reason.
    The repaired table is written to ``out``, partitioned by date; by default a fresh
    folder under the checkpoint location.
    """
    chunks, polls = decoded_chunks(spark, root), decoded_polls(spark, root)
    set_aside(payloads.quarantine(chunks, "chunk_id", ["station_id"]), "repair-chunks")
    set_aside(payloads.quarantine(polls, "poll_id", ["station_id"]), "repair-polls")
    backfill = payloads.joined_rows(chunks, "chunk_id", ["station_id", "fetched_at"])
    polled = payloads.joined_rows(polls.where(F.col("http_status") == 200), "poll_id", POLL_CARRY)
    others = {
        "csv": coerce_schema(spark, root).where(F.col("datetime").isNotNull()),
        "backfill": repair.from_latest(backfill, [F.desc("fetched_at"), F.desc("chunk_id")]),
        "poll": repair.from_latest(polled.where(F.col("datetime") <= F.col("polled_at")), [F.desc("polled_at"), F.desc("poll_id")]),
    }
    repaired = repair.fill_missing_hours(read_table(spark, root, "readings"), others)
    path = out or f"{scratch_dir(spark, 'repaired')}/table"
    dated = repaired.withColumn("date", F.to_date("datetime"))
    dated.hint("rebalance", "date").write.partitionBy("date").parquet(path)
    return spark.read.parquet(path).select(*repaired.columns)

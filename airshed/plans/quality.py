"""Data-quality reports over the stored history and its CSV copy."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airshed.functions.cleaning import is_missing, null_if_nan, parse_decimal, parse_wall_clock
from airshed.functions.time import epoch_micros, hour_from_index, hour_index
from airshed.operators.topk import tail_rows
from airshed.plans.cleaning import coerce_text_history
from airshed.schemas import KEYS, MEASURES, OBSERVATION_COLUMNS
from airshed.sources.tables import read_table


def _sum_int(conds) -> F.Column:
    return reduce(lambda a, b: a + b, [F.when(c, 1).otherwise(0) for c in conds])


def validation_report(text: DataFrame) -> DataFrame:
    """Per text column: rows, missing, bad (unreadable), ok and a pass flag.

    One aggregate over the table computes every count; the result is then
    turned into one row per column.
    """
    cols = ["datetime"] + MEASURES
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in cols:
        v = F.col(c)
        missing = v.isNull() | (F.trim(v) == "") | (F.lower(F.trim(v)) == "nan")
        parsed = parse_wall_clock(c) if c == "datetime" else parse_decimal(c)
        aggs += [F.count_if(missing).alias(f"_m_{c}"), F.count_if(~missing & parsed.isNull()).alias(f"_b_{c}")]
    totals = text.agg(*aggs)
    rows = F.explode(
        F.array(
            *[
                F.struct(F.lit(c).alias("column"), F.col(f"_m_{c}").alias("missing"), F.col(f"_b_{c}").alias("bad"))
                for c in cols
            ]
        )
    ).alias("r")
    out = totals.select(F.col("_rows").alias("rows"), rows)
    return out.select(
        "r.column",
        "rows",
        F.col("r.missing").alias("missing"),
        F.col("r.bad").alias("bad"),
        (F.col("rows") - F.col("r.missing") - F.col("r.bad")).alias("ok"),
        (F.col("r.bad") == 0).alias("valid"),
    )


def validate_schema(spark: SparkSession, root: str) -> DataFrame:
    """Validation report of the text CSV history against the declared types."""
    return validation_report(read_table(spark, root, "history_csv"))


def table_profile(spark: SparkSession, root: str) -> DataFrame:
    """Rows, column count, first and last timestamp per station."""
    r = read_table(spark, root, "readings")
    ncols = len(r.columns)
    return r.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.lit(ncols).cast("int").alias("columns"),
        F.min("datetime").alias("first_datetime"),
        F.max("datetime").alias("last_datetime"),
    )


def station_data_quality(spark: SparkSession, root: str) -> DataFrame:
    """Repeated rows, revised keys and missing/NaN/negative cells per station.

    Three aggregates, each much smaller than the last: distinct rows with
    their multiplicity, then keys with their number of versions, then
    stations.  Grouping by whole rows spreads a busy station over many
    groups, and every step combines partially before its shuffle.
    """
    r = read_table(spark, root, "readings").select(*OBSERVATION_COLUMNS)
    per_row = r.select(
        *OBSERVATION_COLUMNS,
        _sum_int([F.col(m).isNull() for m in MEASURES]).alias("_nulls"),
        _sum_int([F.isnan(F.col(m)) for m in MEASURES]).alias("_nans"),
        _sum_int([F.col(m) < 0 for m in MEASURES]).alias("_negs"),
    )
    distinct_rows = per_row.groupBy(*OBSERVATION_COLUMNS).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("_nulls").alias("nulls"),
        F.sum("_nans").alias("nans"),
        F.sum("_negs").alias("negs"),
    )
    per_key = distinct_rows.groupBy(*KEYS).agg(
        F.sum("n").alias("n"),
        F.count(F.lit(1)).alias("versions"),
        F.sum("nulls").alias("nulls"),
        F.sum("nans").alias("nans"),
        F.sum("negs").alias("negs"),
    )
    return per_key.groupBy("station_id").agg(
        F.sum("n").cast("long").alias("rows"),
        F.sum("versions").cast("long").alias("distinct_rows"),
        F.count(F.lit(1)).alias("keys"),
        F.count_if(F.col("versions") > 1).alias("revised_keys"),
        F.sum("nulls").cast("long").alias("null_cells"),
        F.sum("nans").cast("long").alias("nan_cells"),
        F.sum("negs").cast("long").alias("negative_cells"),
    )


def duplicate_readings_audit(spark: SparkSession, root: str) -> DataFrame:
    """Keys stored more than once, with row count and distinct versions."""
    r = read_table(spark, root, "readings").select(*OBSERVATION_COLUMNS)
    versions = r.groupBy(*OBSERVATION_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    per_key = versions.groupBy(*KEYS).agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("versions"))
    return per_key.where(F.col("rows") > 1).select(
        *KEYS, F.col("rows").cast("long"), F.col("versions").cast("long")
    )


def present_hours(r: DataFrame) -> DataFrame:
    """Distinct (station, clock hour index) pairs with at least one row."""
    return r.select("station_id", hour_index("datetime").alias("h")).distinct()


def missing_hour_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Maximal runs of clock hours without any reading, inside each station's span.

    Consecutive present hours more than one hour apart bound a gap.  The
    window runs over distinct present hours, at most one row per station and
    hour, so its size depends on the time span only.
    """
    hours = present_hours(read_table(spark, root, "readings"))
    w = Window.partitionBy("station_id").orderBy("h")
    gaps = hours.select("station_id", "h", F.lag("h").over(w).alias("prev")).where(
        F.col("h") - F.col("prev") > 1
    )
    return gaps.select(
        "station_id",
        hour_from_index(F.col("prev") + 1).alias("gap_start"),
        hour_from_index(F.col("h") - 1).alias("gap_end"),
        (F.col("h") - F.col("prev") - 1).cast("int").alias("missing_hours"),
    )


def station_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Daily rows, hours with a reading and hours with a complete reading.

    Every date from a station's first to its last reading appears, with
    zeros for days without rows.
    """
    r = read_table(spark, root, "readings").select(*OBSERVATION_COLUMNS)
    complete = reduce(lambda a, b: a & b, [~is_missing(m) for m in MEASURES])
    per_hour = r.groupBy("station_id", hour_index("datetime").alias("h")).agg(
        F.count(F.lit(1)).alias("n"), F.max(F.when(complete, 1).otherwise(0)).alias("c")
    )
    per_day = per_hour.groupBy("station_id", F.to_date(hour_from_index(F.col("h"))).alias("date")).agg(
        F.sum("n").alias("rows"), F.count(F.lit(1)).alias("hours_present"), F.sum("c").alias("complete_hours")
    )
    span = per_day.groupBy("station_id").agg(F.min("date").alias("d0"), F.max("date").alias("d1"))
    grid = span.select("station_id", F.explode(F.sequence("d0", "d1", F.expr("INTERVAL 1 DAY"))).alias("date"))
    j = grid.join(per_day, ["station_id", "date"], "left")
    return j.select(
        "station_id",
        "date",
        F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
        F.coalesce(F.col("hours_present"), F.lit(0)).cast("int").alias("hours_present"),
        F.coalesce(F.col("complete_hours"), F.lit(0)).cast("int").alias("complete_hours"),
    )


def latest_rows(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The ``n`` most recent stored rows of every station, as stored.

    ``row_number() <= n`` is planned as a window group limit that keeps only
    the top ``n`` per station inside each task before the shuffle.
    """
    r = read_table(spark, root, "readings").select(*OBSERVATION_COLUMNS)
    return tail_rows(r, ["station_id"], "datetime", n)


def csv_history_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Per station: keys only in the CSV, only in the table, and shared keys
    whose CSV rows all match a table row (agree) or not (differ).

    The table is touched twice: once to count its distinct keys per station
    (two partial aggregates), once through a semi-join against the small CSV
    key set to fetch the rows compared value by value.  No join ever pairs
    the whole table with anything.
    """
    csv = coerce_text_history(read_table(spark, root, "history_csv")).where(F.col("datetime").isNotNull())
    table = read_table(spark, root, "readings").select(
        "station_id", "datetime", *[null_if_nan(m).alias(m) for m in MEASURES]
    )
    csv_versions = csv.select(*OBSERVATION_COLUMNS).distinct()
    csv_keys = csv_versions.select(*KEYS).distinct()
    shared_rows = table.join(csv_keys, KEYS, "left_semi").select(*OBSERVATION_COLUMNS).distinct()
    shared_keys = shared_rows.select(*KEYS).distinct().withColumn("_t", F.lit(1))

    cond = [csv_versions[k] == shared_rows[k] for k in KEYS] + [
        csv_versions[m].eqNullSafe(shared_rows[m]) for m in MEASURES
    ]
    unmatched = csv_versions.join(shared_rows, cond, "left_anti").select(*KEYS).distinct().withColumn("_bad", F.lit(1))

    per_csv = (
        csv_keys.join(shared_keys, KEYS, "left")
        .join(unmatched, KEYS, "left")
        .groupBy("station_id")
        .agg(
            F.count_if(F.col("_t").isNull()).alias("only_csv"),
            F.count_if(F.col("_t").isNotNull()).alias("_shared"),
            F.count_if(F.col("_t").isNotNull() & F.col("_bad").isNull()).alias("agree"),
            F.count_if(F.col("_t").isNotNull() & F.col("_bad").isNotNull()).alias("differ"),
        )
    )
    per_table = table.select(*KEYS).distinct().groupBy("station_id").agg(F.count(F.lit(1)).alias("_keys"))
    j = per_table.join(per_csv, "station_id", "full")
    zero = F.lit(0).cast("long")
    return j.select(
        "station_id",
        F.coalesce("only_csv", zero).alias("only_csv"),
        (F.coalesce("_keys", zero) - F.coalesce("_shared", zero)).alias("only_table"),
        F.coalesce("agree", zero).alias("agree"),
        F.coalesce("differ", zero).alias("differ"),
    )


def station_outage_alerts(
    spark: SparkSession, root: str, at: str = "2025-01-20 00:00:00", max_age_hours: float = 6, since: str = "2024-11-01"
) -> DataFrame:
    """Stations in service whose latest reading at time ``at`` is older than ``max_age_hours``, or missing.

    ``start_date`` to ``end_date`` is what a backfill request should cover.
    """
    now = F.lit(at).cast("timestamp_ntz")
    today = F.to_date(now)
    open_ = (F.col("commissioned_on") <= today) & (F.col("decommissioned_on").isNull() | (F.col("decommissioned_on") >= today))
    stations = read_table(spark, root, "stations").where(open_)
    last = read_table(spark, root, "readings").where(F.col("datetime") <= now)
    last = last.groupBy("station_id").agg(F.max("datetime").alias("last_datetime"))
    silent = (epoch_micros(now) - epoch_micros("last_datetime")) / F.lit(3_600_000_000)
    rows = stations.join(last, "station_id", "left").withColumn("hours_silent", silent)
    start = F.coalesce(F.to_date("last_datetime"), F.greatest("commissioned_on", F.to_date(F.lit(since))))
    return rows.where(F.col("hours_silent").isNull() | (F.col("hours_silent") > max_age_hours)).select(
        "station_id", "latitude", "longitude", "last_datetime", "hours_silent", start.alias("start_date"), today.alias("end_date")
    )

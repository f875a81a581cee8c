"""AQI reports over the stored readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airshed.functions import aqi as A
from airshed.functions.time import hour_from_index, hour_index, month_start
from airshed.operators.scoring import aqi_tenths, from_subindices, mean_from_tenths, score
from airshed.sources.tables import read_table

POLLUTANT_INPUTS = ["pm2_5", "pm10", "carbon_monoxide", "nitrogen_dioxide", "sulphur_dioxide", "ozone"]


def scored_readings(
    spark: SparkSession, root: str, extra: list[str] | None = None, only_scored: bool = False
) -> DataFrame:
    """Readings rows with aqi, dominant_pollutant and category (repeats kept).

    ``only_scored`` drops rows without an AQI.
    """
    cols = ["station_id", "datetime"] + (extra or []) + POLLUTANT_INPUTS
    return score(read_table(spark, root, "readings"), keep=list(dict.fromkeys(cols)), only_scored=only_scored)


def convert_units(spark: SparkSession, root: str) -> DataFrame:
    """Gas concentrations in index units: CO in ppm, NO2/SO2/O3 in ppb."""
    conc = A.converted()
    r = read_table(spark, root, "readings")
    return r.select(
        "station_id",
        "datetime",
        conc["pm25"].alias("pm2_5"),
        conc["pm10"].alias("pm10"),
        conc["co"].alias("co_ppm"),
        conc["no2"].alias("no2_ppb"),
        conc["so2"].alias("so2_ppb"),
        conc["o3"].alias("o3_ppb"),
    )


def aqi_subindices(spark: SparkSession, root: str) -> DataFrame:
    """The six unrounded sub-indices of every reading."""
    r = read_table(spark, root, "readings")
    return r.select("station_id", "datetime", *A.subindex_columns())


def aqi_scores(spark: SparkSession, root: str) -> DataFrame:
    """Overall AQI, dominant pollutant and health category of every reading."""
    return scored_readings(spark, root).select("station_id", "datetime", "aqi", "dominant_pollutant", "category")


def pollutant_exceedance_hours(spark: SparkSession, root: str) -> DataFrame:
    """Clock hours per station and month in which a pollutant's sub-index exceeds 100, and in which it has one.

    The index steps from 100 to 101 between bands, so anything past the middle
    of that step exceeds.
    """
    r = read_table(spark, root, "readings")
    subs = r.select("station_id", hour_index("datetime").alias("h"), *A.subindex_columns())
    hourly = subs.groupBy("station_id", "h").agg(*[F.max(c).alias(c) for c in A.SUBINDEX_COLUMNS])
    labelled = [F.struct(F.lit(label).alias("pollutant"), F.col(f"sub_{p}").alias("sub")) for p, label in A.POLLUTANT_LABELS]
    rows = hourly.select("station_id", month_start(hour_from_index(F.col("h"))).alias("month"), F.inline(F.array(*labelled)))
    return rows.where("sub is not null").groupBy("station_id", "month", "pollutant").agg(
        F.count("*").alias("scored_hours"), F.count_if(F.col("sub") > 100.5).alias("exceedance_hours")
    )


def aqi_category_colour(spark: SparkSession, root: str) -> DataFrame:
    """Health category and colour of every stored forecast value."""
    f = read_table(spark, root, "issued_forecasts")
    cat = A.category(F.col("pred_aqi"))
    return f.select("run_id", "step", "pred_aqi", cat.alias("category"), A.colour(cat).alias("colour"))


def current_by_station(scored: DataFrame) -> DataFrame:
    """Per station, the scored row with the greatest datetime (ties: highest aqi).

    ``scored`` must hold only rows with an AQI.

    A max over a struct is an ordinary aggregate with a map-side partial step,
    so a station holding a large share of the rows is reduced before the
    shuffle instead of landing in one task.
    """
    latest = (
        scored.groupBy("station_id")
        .agg(F.max(F.struct("datetime", "aqi")).alias("m"))
    )
    cat = A.category(F.col("m.aqi"))
    return latest.select(
        "station_id",
        F.col("m.datetime").alias("datetime"),
        F.col("m.aqi").alias("aqi"),
        cat.alias("category"),
        A.colour(cat).alias("colour"),
    )


def station_current_aqi(spark: SparkSession, root: str) -> DataFrame:
    """Latest non-missing AQI per station with its category and colour."""
    return current_by_station(scored_readings(spark, root, only_scored=True))


def daily_aqi_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per station and day: scored rows, mean and peak AQI, top pollutant.

    One aggregate per (station, date, pollutant) carries count, tenths-sum and
    max; a second, much smaller aggregate per (station, date) combines them
    and picks the most frequent pollutant (ties in pollutant order).
    """
    s = scored_readings(spark, root, only_scored=True)
    per_pollutant = s.groupBy("station_id", F.to_date("datetime").alias("date"), "dominant_pollutant").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(aqi_tenths()).alias("t"),
        F.max("aqi").alias("mx"),
    )
    daily = per_pollutant.groupBy("station_id", "date").agg(
        F.sum("n").alias("scored_rows"),
        F.sum("t").alias("t"),
        F.max("mx").alias("max_aqi"),
        F.max(F.struct(F.col("n"), (-A.pollutant_rank(F.col("dominant_pollutant"))).alias("r"), F.col("dominant_pollutant"))).alias("top"),
    )
    return daily.select(
        "station_id",
        "date",
        F.col("scored_rows").cast("long").alias("scored_rows"),
        mean_from_tenths(F.col("t"), F.col("scored_rows")).alias("mean_aqi"),
        "max_aqi",
        A.category(F.col("max_aqi")).alias("category"),
        F.col("top.dominant_pollutant").alias("top_pollutant"),
    )


def _with_share(counts: DataFrame, group: list[str]) -> DataFrame:
    """rows / total rows of the group; the window runs over aggregated counts."""
    w = Window.partitionBy(*group)
    return counts.withColumn("share", F.col("rows") / F.sum("rows").over(w))


def monthly_category_hours(spark: SparkSession, root: str) -> DataFrame:
    """Rows per health category, station and month, with their share."""
    s = scored_readings(spark, root)
    counts = s.groupBy("station_id", month_start("datetime").alias("month"), "category").agg(
        F.count(F.lit(1)).alias("rows")
    )
    return _with_share(counts, ["station_id", "month"])


def dominant_pollutant_share(spark: SparkSession, root: str) -> DataFrame:
    """How often each pollutant drives the index, per station."""
    s = scored_readings(spark, root, only_scored=True)
    counts = s.groupBy("station_id", "dominant_pollutant").agg(F.count(F.lit(1)).alias("rows"))
    return _with_share(counts, ["station_id"])


def hourly_max_aqi(scored: DataFrame) -> DataFrame:
    """Largest AQI per station and clock hour (as an hour index); NULLs ignored."""
    return (
        scored.groupBy("station_id", hour_index("datetime").alias("h"))
        .agg(F.max("aqi").alias("aqi"))
    )


def runs_of_hours(hours: DataFrame, extra_aggs: list) -> DataFrame:
    """Group consecutive hour indices of each station into maximal runs.

    Gaps-and-islands: ``h - row_number`` is constant along a run.  The window
    runs over at most one row per station and clock hour, so its size is
    bounded by the time span, not by how many readings a station sends.
    """
    w = Window.partitionBy("station_id").orderBy("h")
    g = hours.withColumn("g", F.col("h") - F.row_number().over(w))
    return g.groupBy("station_id", "g").agg(
        F.min("h").alias("h0"), F.max("h").alias("h1"), F.count(F.lit(1)).alias("n"), *extra_aggs
    )


def unhealthy_episodes(spark: SparkSession, root: str, threshold: float = 150.0) -> DataFrame:
    """Maximal runs of consecutive clock hours with hourly AQI above 150."""
    hourly = hourly_max_aqi(scored_readings(spark, root, only_scored=True)).where(F.col("aqi") > F.lit(threshold))
    runs = runs_of_hours(hourly, [F.max("aqi").alias("peak_aqi")])
    return runs.select(
        "station_id",
        hour_from_index(F.col("h0")).alias("start"),
        hour_from_index(F.col("h1")).alias("end"),
        F.col("n").cast("int").alias("hours"),
        "peak_aqi",
    )


def network_daily_aqi(spark: SparkSession, root: str) -> DataFrame:
    """Daily AQI per monitoring network.

    Readings are first reduced to one row per station and day; only that
    small table meets the station registry, so the join never sees raw rows.
    """
    s = scored_readings(spark, root, only_scored=True)
    per_station = s.groupBy("station_id", F.to_date("datetime").alias("date")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(aqi_tenths()).alias("t"), F.max("aqi").alias("mx")
    )
    stations = read_table(spark, root, "stations").select("station_id", "network")
    joined = per_station.join(stations, "station_id", "inner")
    daily = joined.groupBy("network", "date").agg(
        F.count(F.lit(1)).alias("stations"),
        F.sum("n").alias("scored_rows"),
        F.sum("t").alias("t"),
        F.max("mx").alias("max_aqi"),
    )
    return daily.select(
        "network",
        "date",
        F.col("stations").cast("long"),
        F.col("scored_rows").cast("long"),
        mean_from_tenths(F.col("t"), F.col("scored_rows")).alias("mean_aqi"),
        "max_aqi",
    )


def approx_aqi_percentiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median, p90 and p99 of AQI per station and month.

    ``percentile_approx`` merges quantile sketches map-side, so the shuffle
    carries one sketch per group and task; rank error is at most n/accuracy.
    """
    s = scored_readings(spark, root, only_scored=True)
    agg = s.groupBy("station_id", month_start("datetime").alias("month")).agg(
        F.count(F.lit(1)).alias("scored_rows"),
        F.percentile_approx("aqi", [0.5, 0.9, 0.99], accuracy).alias("p"),
    )
    return agg.select(
        "station_id",
        "month",
        "scored_rows",
        F.col("p")[0].alias("p50"),
        F.col("p")[1].alias("p90"),
        F.col("p")[2].alias("p99"),
    )


def approx_distinct_hours(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Approximate count of distinct clock hours with a reading, per station."""
    r = read_table(spark, root, "readings")
    return r.groupBy("station_id").agg(
        F.approx_count_distinct(hour_index("datetime"), rsd).cast("long").alias("approx_hours")
    )


# Decimals that concentrations are cut to before they are looked up in the index tables.
BAND_DECIMALS = {"pm25": 1, "pm10": 0, "o3": 0, "no2": 0, "so2": 0, "co": 1}
# Hours a daily mean needs, and length and least hours of the moving means.
DAY_HOURS, MOVING_HOURS, MOVING_LEAST = 18, 8, 6


def cut_to_bands(conc, pollutant: str) -> F.Column:
    """A concentration rounded to 6 decimals, then cut off (never rounded up) to the precision of its bands."""
    exact = F.round(conc, 6).cast("decimal(20,6)")
    scale = 10 ** BAND_DECIMALS[pollutant]
    return F.floor(exact * scale).cast("double") / F.lit(float(scale))


def daily_concentrations(readings: DataFrame) -> DataFrame:
    """Per station and date, each pollutant's concentration over the averaging time of its index table.

    PM2.5 and PM10 take the mean of the day's hourly means, ozone and carbon monoxide
    the largest mean over 8 hours in a row within the day, the other gases the largest
    hour.  Too few hours give null, as do nulls, NaN and negative values alone.
    """
    valid = {c: F.when((F.col(c) >= 0) & ~F.isnan(c), F.col(c)) for c in POLLUTANT_INPUTS}
    conc = A.converted(valid)
    hourly = readings.groupBy("station_id", F.to_date("datetime").alias("date"), F.hour("datetime").alias("hour")).agg(
        *[F.avg(conc[p]).alias(p) for p in BAND_DECIMALS]
    )
    # At most 24 rows a station and date.
    moving = [F.collect_list(F.when(F.col(p).isNotNull(), F.struct("hour", F.col(p).alias("x")))).alias(f"_{p}") for p in ("o3", "co")]
    daily = [F.when(F.count(p) >= DAY_HOURS, F.avg(p)).alias(p) for p in ("pm25", "pm10")]
    days = hourly.groupBy("station_id", "date").agg(*daily, F.max("no2").alias("no2"), F.max("so2").alias("so2"), *moving)

    def moving_mean(hours: str) -> F.Column:
        def mean(start):
            inside = F.filter(hours, lambda h: h["hour"].between(start, start + MOVING_HOURS - 1))
            total = F.aggregate(inside, F.lit(0.0), lambda s, h: s + h["x"])
            return F.when(F.size(inside) >= MOVING_LEAST, total / F.size(inside))

        return F.array_max(F.transform(F.sequence(F.lit(0), F.lit(24 - MOVING_HOURS)), mean))

    return days.select("station_id", "date", "pm25", "pm10", "no2", "so2", moving_mean("_o3").alias("o3"), moving_mean("_co").alias("co"))


def daily_standard_aqi(spark: SparkSession, root: str) -> DataFrame:
    """Daily AQI per station from the averaging times that the index tables are meant for.

    Comparable with officially published values, unlike the index of single hours.
    Days without any sub-index have no row.
    """
    days = daily_concentrations(read_table(spark, root, "readings"))
    cut = days.select("station_id", "date", *[cut_to_bands(F.col(p), p).alias(p) for p in BAND_DECIMALS])
    subs = cut.select("station_id", "date", *[A.subindex(p, p).alias(f"sub_{p}") for p in BAND_DECIMALS])
    return from_subindices(subs, ["station_id", "date"], only_scored=True)

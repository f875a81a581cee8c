"""Reports over stored forecasts, their accuracy, and the linear recursive forecast."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airshed.functions import aqi as A
from airshed.functions.cleaning import null_if_nan
from airshed.functions.formatting import one_decimal_text
from airshed.functions.time import add_hours, epoch_micros, hour_from_index, hour_index
from airshed.operators.lag_models import column_series, forecast_series
from airshed.operators.lags import forecast_seeds, lag_rows_serve
from airshed.operators.metrics import regression_metrics
from airshed.operators.quantiles import quantiles
from airshed.operators.scoring import aqi_tenths, mean_from_tenths, score
from airshed.plans.ingest import decoded_polls
from airshed.plans.timeseries import trend
from airshed.session import scratch_dir
from airshed.sources.payloads import joined_rows
from airshed.sources.tables import read_table

TODAY = "2025-01-20"
A_INPUTS = ["pm2_5", "pm10", "carbon_monoxide", "nitrogen_dioxide", "sulphur_dioxide", "ozone"]
ALLOWED_OFFSETS = (0, 1, 2)


def distinct_forecasts(spark: SparkSession, root: str) -> DataFrame:
    """Stored forecast rows with each (run_id, step) once; copies are identical."""
    return read_table(spark, root, "issued_forecasts").dropDuplicates(["run_id", "step"])


def latest_run_rows(forecasts: DataFrame, as_of: str) -> DataFrame:
    """Rows of each station's latest run issued at or before ``as_of`` (ties: larger run_id).

    The run choice is an aggregate over (station, run) pairs; the chosen
    run ids are a small table that selects rows with a semi-join.
    """
    cut = F.lit(as_of).cast("timestamp_ntz")
    runs = forecasts.where(F.col("issued_at") <= cut).select("station_id", "run_id", "issued_at").distinct()
    chosen = runs.groupBy("station_id").agg(F.max(F.struct("issued_at", "run_id")).alias("m")).select(
        "station_id", F.col("m.run_id").alias("run_id")
    )
    return forecasts.join(chosen, ["station_id", "run_id"], "left_semi")


def _day(today: str, k: int) -> dt.date:
    if k not in ALLOWED_OFFSETS:
        raise ValueError(f"day offset must be one of {ALLOWED_OFFSETS}, got {k}")
    return dt.date.fromisoformat(today) + dt.timedelta(days=k)


def day_report(forecasts: DataFrame, today: str = TODAY, k: int = 0) -> DataFrame:
    rows = latest_run_rows(forecasts, f"{today} 00:00:00")
    day = _day(today, k)
    sel = rows.where(F.to_date("datetime") == F.lit(day))
    return sel.select(
        "station_id",
        "run_id",
        "datetime",
        "pred_aqi",
        A.category(F.col("pred_aqi")).alias("category"),
        one_decimal_text(null_if_nan("pred_aqi")).alias("pred_text"),
    )


def forecast_day_report(spark: SparkSession, root: str, today: str = TODAY, k: int = 0) -> DataFrame:
    """Hourly forecast of day ``today + k`` from each station's latest run, with categories.

    Also exports the day as CSV, one folder per station, under the checkpoint location.
    """
    report = day_report(distinct_forecasts(spark, root), today, k)
    export_forecast_day(report, scratch_dir(spark, "forecast-day"))
    return report


def export_forecast_day(report: DataFrame, path: str) -> None:
    """Write a day report as headered CSV (datetime, AQI (pred), AQI Category), one folder per station."""
    (
        report.repartition("station_id").sortWithinPartitions("station_id", "datetime")
        .select("station_id", "datetime", F.col("pred_text").alias("AQI (pred)"), F.col("category").alias("AQI Category"))
        .write.partitionBy("station_id")
        .options(header=True, timestampNTZFormat="yyyy-MM-dd HH:mm:ss")
        .csv(path)
    )


def daily_forecast_summary(spark: SparkSession, root: str, today: str = TODAY) -> DataFrame:
    """Mean predicted AQI per day of each station's latest run, with its category."""
    rows = latest_run_rows(distinct_forecasts(spark, root), f"{today} 00:00:00")
    p = null_if_nan("pred_aqi")
    daily = rows.groupBy("station_id", F.to_date("datetime").alias("date")).agg(
        F.count(p).alias("hours"), F.avg(p).alias("mean_pred_aqi")
    )
    return daily.withColumn("category", A.category(F.col("mean_pred_aqi")))


def forecast_vs_actual(spark: SparkSession, root: str, today: str = TODAY) -> DataFrame:
    """One day's forecast next to that day's gap-filled actual AQI, hour by hour.

    The actual side only computes the trend of stations that have a forecast
    that day: readings are semi-joined to that small station set first.
    """
    fc = day_report(distinct_forecasts(spark, root), today, 0).select("station_id", "datetime", "pred_aqi")
    stations = fc.select("station_id").distinct()
    r = read_table(spark, root, "readings").join(stations, "station_id", "left_semi")
    actual = (
        trend(lag_rows_serve(r).select("station_id", "datetime", "aqi"))
        .where(F.to_date("datetime") == F.lit(dt.date.fromisoformat(today)))
        .select("station_id", "datetime", F.col("aqi").alias("actual_aqi"))
    )
    return fc.join(actual, ["station_id", "datetime"], "full").select(
        "station_id", "datetime", "pred_aqi", "actual_aqi"
    )


def history_with_forecast(spark: SparkSession, root: str, today: str = TODAY, n: int = 200) -> DataFrame:
    """Per station, its last ``n`` complete actual AQI rows and its latest stored forecast.

    ``row_number() <= n`` in descending order is planned as a window group
    limit, so each task keeps only its top ``n`` rows per station before the
    shuffle.
    """
    as_of = f"{today} 00:00:00"
    # Lags only look back, so later readings can go before the lags are built.
    until = F.col("datetime") <= F.lit(as_of).cast("timestamp_ntz")
    kept = lag_rows_serve(read_table(spark, root, "readings").where(until))
    w = Window.partitionBy("station_id").orderBy(F.col("_pos").desc())
    actual = kept.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).select(
        "station_id", "datetime", F.col("aqi").alias("value"), F.lit("actual").alias("series")
    )
    fc = latest_run_rows(distinct_forecasts(spark, root), as_of).select(
        "station_id", "datetime", F.col("pred_aqi").alias("value"), F.lit("forecast").alias("series")
    )
    return actual.unionByName(fc)


def with_actuals(forecasts: DataFrame, readings: DataFrame) -> DataFrame:
    """Forecast rows plus ``actual``, the station's mean AQI in the hour that begins at their ``datetime``.

    Rows without one are left out.  Most forecasts are for full hours and share
    one mean per station and clock hour.  The others are matched with the single
    readings of the two clock hours that their 60 minutes touch.  The AQI is
    summed as exact tenths.
    """
    s = score(readings.select("station_id", "datetime", *A_INPUTS), only_scored=True)
    s = s.select("station_id", hour_index("datetime").alias("h"), F.col("datetime").alias("at"), aqi_tenths().alias("tenths"))
    mean = mean_from_tenths(F.sum("tenths"), F.count(F.lit(1))).alias("actual")
    f = forecasts.withColumn("h", hour_index("datetime"))

    full = hour_from_index(F.col("h")) == F.col("datetime")
    on_hour = f.where(full).join(s.groupBy("station_id", "h").agg(mean), ["station_id", "h"]).select(*forecasts.columns, "actual")
    times = f.where(~full).select("station_id", "datetime", F.explode(F.array("h", F.col("h") + 1)).alias("h")).distinct()
    within = (F.col("at") >= F.col("datetime")) & (F.col("at") < add_hours("datetime", F.lit(1)))
    means = times.join(s, ["station_id", "h"]).where(within).groupBy("station_id", "datetime").agg(mean)
    off_hour = f.where(~full).join(means, ["station_id", "datetime"]).select(*forecasts.columns, "actual")
    return on_hour.union(off_hour)


def forecast_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Stored forecasts with a prediction, paired with the mean actual AQI of the hour that begins at their time."""
    columns = ["run_id", "station_id", "issued_at", "step", "datetime", "pred_aqi", "model_name", "model_version"]
    f = distinct_forecasts(spark, root).where(null_if_nan("pred_aqi").isNotNull())
    return with_actuals(f.select(*columns), read_table(spark, root, "readings"))


def feed_forecast_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Errors of the hours ahead that the feed itself predicts in each poll, per hour ahead.

    A yardstick for stored forecasts: a model that does no better than the
    feed's own outlook adds nothing.  Part hours ahead round up.
    """
    decoded = decoded_polls(spark, root).where(F.col("http_status") == 200)
    hours = F.ceil((epoch_micros("datetime") - epoch_micros("polled_at")) / 3_600_000_000).cast("int")
    ahead = joined_rows(decoded, "poll_id", ["station_id", "polled_at"]).where(F.col("datetime") > F.col("polled_at"))
    ahead = score(ahead.select("station_id", "datetime", hours.alias("hours_ahead"), *A_INPUTS), only_scored=True)
    predicted = ahead.select("station_id", "datetime", "hours_ahead", F.col("aqi").alias("predicted"))
    pairs = with_actuals(predicted, read_table(spark, root, "readings"))
    m = regression_metrics(pairs, ["hours_ahead"], "actual", "predicted")
    return m.select("hours_ahead", F.col("n").alias("pairs"), "mae", "rmse")


def forecast_bands(spark: SparkSession, root: str, low: float = 0.1, high: float = 0.9) -> DataFrame:
    """Each station's latest stored forecast with a range from the errors of earlier runs.

    Errors of all stations are pooled by forecast day (steps 1-24, 25-48, 49-72);
    a station's latest run adds none.  The range is the prediction plus the
    ``low`` and ``high`` quantile of its day's errors, null without errors.
    """
    forecasts = distinct_forecasts(spark, root)
    latest = forecasts.groupBy("station_id").agg(F.max(F.struct("issued_at", "run_id"))["run_id"].alias("run_id"))
    day = F.floor((F.col("step") - 1) / 24).alias("day")
    earlier = forecast_pairs(spark, root).join(latest, ["station_id", "run_id"], "left_anti")
    pools = quantiles(earlier.select(day, (F.col("actual") - F.col("pred_aqi")).alias("error")), "day", "error", [low, high])
    rows = forecasts.join(latest, ["station_id", "run_id"], "left_semi").withColumn("pred_aqi", null_if_nan("pred_aqi"))
    return rows.withColumn("day", day).join(pools, "day", "left").select(
        "station_id", "run_id", "step", "datetime", "pred_aqi",
        F.coalesce("n", F.lit(0)).cast("long").alias("errors"),
        (F.col("pred_aqi") + F.col("quantiles")[0]).alias("low"),
        (F.col("pred_aqi") + F.col("quantiles")[1]).alias("high"),
    )


def forecast_accuracy_by_step(spark: SparkSession, root: str) -> DataFrame:
    """MAE, RMSE, R² and accuracy of stored forecasts per horizon step."""
    m = regression_metrics(forecast_pairs(spark, root), ["step"], "actual", "pred_aqi")
    return m.select("step", F.col("n").alias("pairs"), "mae", "rmse", "r2", "accuracy")


def aqi_forecast_accuracy_by_horizon_day(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy of stored forecasts by calendar days from issue to target, to size the useful horizon."""
    days = F.datediff(F.to_date("datetime"), F.to_date("issued_at"))
    pairs = forecast_pairs(spark, root).withColumn("days_ahead", days)
    m = regression_metrics(pairs, ["days_ahead"], "actual", "pred_aqi")
    return m.select("days_ahead", F.col("n").alias("pairs"), "mae", "rmse", "r2", "accuracy")


def forecast_accuracy_by_model_version(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy of stored forecasts per registered model version."""
    pairs = forecast_pairs(spark, root)
    m = regression_metrics(pairs, ["model_name", "model_version"], "actual", "pred_aqi")
    runs = pairs.groupBy("model_name", "model_version").agg(F.countDistinct("run_id").alias("runs"))
    return m.join(runs, ["model_name", "model_version"]).select(
        "model_name", "model_version", "runs", F.col("n").alias("pairs"), "mae", "rmse"
    )


def forecast_run_catalog(spark: SparkSession, root: str) -> DataFrame:
    """One row per stored run: station, issue time, version, horizon, span, gaps, copies."""
    f = read_table(spark, root, "issued_forecasts")
    per_step = f.groupBy("run_id", "step").agg(
        F.count(F.lit(1)).alias("n"),
        F.first("station_id").alias("station_id"),
        F.first("issued_at").alias("issued_at"),
        F.first("model_version").alias("model_version"),
        F.min("datetime").alias("d0"),
        F.max("datetime").alias("d1"),
        F.max(null_if_nan("pred_aqi").isNull().cast("int")).alias("null_pred"),
    )
    per_run = per_step.groupBy("run_id").agg(
        F.first("station_id").alias("station_id"),
        F.first("issued_at").alias("issued_at"),
        F.first("model_version").alias("model_version"),
        F.count(F.lit(1)).cast("int").alias("steps"),
        F.max("step").cast("int").alias("horizon"),
        F.min("d0").alias("first_datetime"),
        F.max("d1").alias("last_datetime"),
        F.sum("null_pred").cast("int").alias("null_preds"),
        F.sum("n").alias("_rows"),
    )
    return per_run.select(
        "run_id", "station_id", "issued_at", "model_version", "steps", "horizon",
        "first_datetime", "last_datetime", "null_preds",
        (F.col("_rows") / F.col("steps")).cast("int").alias("copies"),
    )


# Weights of the fixed linear forecaster: lag number to coefficient.
LINEAR_WEIGHTS = {1: 0.5, 2: 0.25, 24: 0.25}


def linear_recursion(seed_col: str, weights: dict[int, float], horizon: int) -> F.Column:
    """Predictions of a linear model on lags, each fed back as the newest lag.

    Runs as one ``aggregate`` over ``sequence(1, horizon)`` inside the JVM:
    the state is the window of the latest values (latest last) and the list
    of predictions made so far.
    """
    width = max(weights)

    def predict(hist):
        terms = [F.lit(w) * F.element_at(hist, -lag) for lag, w in sorted(weights.items())]
        out = terms[0]
        for t in terms[1:]:
            out = out + t
        return out

    init = F.struct(F.col(seed_col).alias("h"), F.array().cast("array<double>").alias("p"))

    def step(acc, _k):
        v = predict(acc["h"])
        return F.struct(
            F.slice(F.concat(acc["h"], F.array(v)), 2, width).alias("h"),
            F.concat(acc["p"], F.array(v)).alias("p"),
        )

    return F.aggregate(F.sequence(F.lit(1), F.lit(horizon)), init, step)["p"]


def aqi_forecast_linear(spark: SparkSession, root: str, horizon: int = 72) -> DataFrame:
    """72-hour recursive forecast per station with the fixed linear model on lags."""
    kept = lag_rows_serve(read_table(spark, root, "readings"))
    s = forecast_seeds(kept, max(LINEAR_WEIGHTS)).select("station_id", "t0", "seed")
    preds = s.select("station_id", "t0", F.posexplode(linear_recursion("seed", LINEAR_WEIGHTS, horizon)).alias("_i", "pred_aqi"))
    return preds.select(
        "station_id",
        (F.col("_i") + 1).cast("int").alias("step"),
        add_hours("t0", F.col("_i") + 1).alias("datetime"),
        "pred_aqi",
    )


def pollutant_forecast(spark: SparkSession, root: str, horizon: int = 72) -> DataFrame:
    """72-hour forecast of each pollutant's concentration at every station, from its own last 24 values.

    Shows which pollutant will drive the coming air quality.  Predictions are fed
    back unrounded and unclipped.
    """
    series = column_series(read_table(spark, root, "readings"), A_INPUTS)
    found = forecast_series(series, horizon)
    return found.select(
        "station_id", F.col("name").alias("pollutant"), "step", add_hours("last", F.col("step")).alias("datetime"), "predicted"
    )

"""Cleaning jobs: typed history from text, fills, imputation, calendar fields."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.functions.calendar import calendar_columns, weekday_columns
from airshed.functions.cleaning import parse_decimal, parse_wall_clock
from airshed.operators.fill import drop_incomplete as _drop_incomplete
from airshed.operators.fill import fill_across, impute_mean as _impute_mean
from airshed.operators.sequence import forward_fill_strict
from airshed.schemas import MEASURES, OBSERVATION_COLUMNS, POLLUTANTS
from airshed.sources.tables import read_table


def coerce_text_history(df: DataFrame) -> DataFrame:
    """Typed rows from an all-text observation table; unreadable values become NULL.

    station_id is trimmed and lower-cased; datetime accepts ``YYYY-MM-DD``,
    a space or ``T``, ``HH:MM`` with optional ``:SS`` and an optional
    ``+00:00``; measures accept plain decimal text only.  A measure column
    the text lacks comes out as NULL.
    """
    return df.select(
        F.lower(F.trim(F.col("station_id"))).alias("station_id"),
        parse_wall_clock("datetime").alias("datetime"),
        *[(parse_decimal(m) if m in df.columns else F.lit(None).cast("double")).alias(m) for m in MEASURES],
    )


def coerce_schema(spark: SparkSession, root: str) -> DataFrame:
    """The text CSV history as typed observation rows."""
    return coerce_text_history(read_table(spark, root, "history_csv"))


def drop_incomplete(spark: SparkSession, root: str) -> DataFrame:
    """Readings with a value (not NULL, not NaN) in every column."""
    return _drop_incomplete(read_table(spark, root, "readings").select(*OBSERVATION_COLUMNS))


def fill_across_features(spark: SparkSession, root: str) -> DataFrame:
    """Each missing measure takes the nearest present measure to its left, else 0."""
    return fill_across(read_table(spark, root, "readings").select(*OBSERVATION_COLUMNS), MEASURES)


def impute_mean(spark: SparkSession, root: str) -> DataFrame:
    """Comparison table with missing pollutants set to the station's mean."""
    return _impute_mean(read_table(spark, root, "conditions"), ["station_id"], POLLUTANTS)


def forward_fill(spark: SparkSession, root: str) -> DataFrame:
    """Comparison table with every column carried forward in time per station."""
    c = read_table(spark, root, "conditions")
    cols = [x for x in c.columns if x not in ("station_id", "datetime")]
    return forward_fill_strict(c, ["station_id"], "datetime", cols)


def calendar_features(spark: SparkSession, root: str) -> DataFrame:
    """hour, day, month, dow (Monday 0) and is_weekend of every reading."""
    r = read_table(spark, root, "readings")
    return r.select("station_id", "datetime", *calendar_columns(), *weekday_columns())

"""Filling the hours that a history lacks from other copies of it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airshed.functions.time import hour_index
from airshed.schemas import KEYS, OBSERVATION_COLUMNS

HOUR_KEYS = ["station_id", "_hour"]


def from_latest(rows: DataFrame, order: list[Column]) -> DataFrame:
    """Of rows that share a station and time, those first in ``order``; all of them where they tie."""
    w = Window.partitionBy(*KEYS).orderBy(*order)
    return rows.withColumn("_rank", F.rank().over(w)).where(F.col("_rank") == 1).drop("_rank")


def fill_missing_hours(table: DataFrame, others: dict[str, DataFrame], name: str = "table") -> DataFrame:
    """``table`` with rows of ``others`` in the clock hours of a station that it lacks.

    ``others`` come in order of precedence: a row is added only if no earlier source
    has any row of its station in that hour, even one without values.  ``source``
    names where each row came from.  The table's own rows are neither changed nor
    shuffled: only its distinct hours are, to find the first source of each hour.
    """
    rows = None
    for order, (source, df) in enumerate(others.items()):
        part = df.select(*OBSERVATION_COLUMNS, F.lit(source).alias("source"), F.lit(order).alias("_order"))
        rows = part if rows is None else rows.unionByName(part)
    rows = rows.withColumn("_hour", hour_index("datetime"))
    stored = table.select("station_id", hour_index("datetime").alias("_hour"), F.lit(-1).alias("_order"))
    first = stored.unionByName(rows.select(*HOUR_KEYS, "_order")).groupBy(*HOUR_KEYS).agg(F.min("_order").alias("_order"))
    added = rows.join(first.where(F.col("_order") >= 0), [*HOUR_KEYS, "_order"], "left_semi")
    columns = [*OBSERVATION_COLUMNS, "source"]
    return table.withColumn("source", F.lit(name)).select(*columns).unionByName(added.select(*columns))

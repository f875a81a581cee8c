"""Linear forecasts of many series from their own last values.

Any numeric column becomes a series per station.  One regression per column
serves all stations; all of them are fitted from one aggregate, a matrix of
products per column that each task sums up over its rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airshed.operators.sequence import positions, row_lags, with_time_buckets

SERIES = ["station_id", "name"]


def column_series(df: DataFrame, columns: list[str]) -> DataFrame:
    """``station_id``, ``name``, ``datetime`` and ``value`` of every usable value of the columns.

    Nulls, NaN and negative values (sensors report faults as -1 or -999) are left out.
    """
    values = F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).cast("double").alias("value")) for c in columns])
    rows = df.select("station_id", "datetime", F.inline(values))
    return rows.where((F.col("value") >= 0) & ~F.isnan("value"))


def lagged_series(series: DataFrame, n: int) -> DataFrame:
    """Adds the position ``_pos`` in the series and ``lag_1`` to ``lag_n``, the values that many rows before."""
    bucketed = with_time_buckets(series, SERIES, "datetime")
    placed = positions(bucketed, SERIES, [F.col("datetime").asc(), F.col("value").asc()], F.col("_tb")).drop("_tb")
    return row_lags(placed, SERIES, "_pos", "value", n, "lag_")


def product_sums(lagged: DataFrame, columns: list[str]) -> dict[str, np.ndarray]:
    """Per series name, the sums of products of all pairs of (1, columns) over its rows."""

    def sums(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: dict[str, np.ndarray] = {}
        for frame in frames:
            for name, part in frame.groupby("name"):
                x = np.column_stack([np.ones(len(part)), part[columns].to_numpy(np.float64)])
                total[name] = total.get(name, 0) + x.T @ x
        for name, m in total.items():
            i, j = np.indices(m.shape)
            yield pd.DataFrame({"name": name, "i": i.ravel(), "j": j.ravel(), "total": m.ravel()})

    parts = lagged.select("name", *columns).mapInPandas(sums, "name string, i int, j int, total double")
    found = parts.groupBy("name", "i", "j").agg(F.sum("total").alias("total")).toPandas()
    size = len(columns) + 1
    return {n: g.sort_values(["i", "j"])["total"].to_numpy().reshape(size, size) for n, g in found.groupby("name")}


def ridge_from_sums(m: np.ndarray, alpha: float) -> tuple[float, np.ndarray]:
    """Intercept and coefficients of the last column on the others, from :func:`product_sums`.

    The regression is fitted on z-scored columns (population deviation; a constant
    one is divided by 1) with ``alpha`` times the squared coefficients as penalty
    and a free intercept; the result applies to the columns as they are.
    """
    n, mean = m[0, 0], m[0, 1:] / m[0, 0]
    covariance = m[1:, 1:] / n - np.outer(mean, mean)
    constant = np.diag(covariance) <= 1e-14 * np.maximum(np.diag(m)[1:] / n, 1e-300)
    scale = np.where(constant, 1.0, np.sqrt(np.where(constant, 1.0, np.diag(covariance))))[:-1]
    z = n * covariance[:-1, :-1] / np.outer(scale, scale)
    w = np.linalg.solve(z + alpha * np.eye(len(z)), n * covariance[:-1, -1] / scale) / scale
    return float(mean[-1] - w @ mean[:-1]), w


def forecast_series(series: DataFrame, horizon: int, lags: int = 24, alpha: float = 1.0) -> DataFrame:
    """``horizon`` steps of every series, each prediction fed back as the newest value.

    Returns ``station_id``, ``name``, ``step``, ``last`` (the time of the last value) and
    ``predicted``.  Series of fewer than ``lags`` values have no rows.
    """
    names = [f"lag_{i}" for i in range(1, lags + 1)]
    sums = product_sums(lagged_series(series, lags).where(F.col("_pos") >= lags), [*names, "value"])
    # Coefficients run from the oldest lag to the newest, as the values of a seed do.
    models = [(name, b, w[::-1].tolist()) for name, (b, w) in ((n, ridge_from_sums(m, alpha)) for n, m in sums.items())]
    models = series.sparkSession.createDataFrame(models, "name string, intercept double, weights array<double>")

    newest = Window.partitionBy(*SERIES).orderBy(F.desc("datetime"), F.desc("value"))
    last = series.withColumn("_n", F.row_number().over(newest)).where(F.col("_n") <= lags)
    values = F.transform(F.sort_array(F.collect_list(F.struct((-F.col("_n")).alias("at"), "value"))), lambda x: x["value"])
    seeds = last.groupBy(*SERIES).agg(F.max("datetime").alias("last"), values.alias("seed")).where(F.size("seed") == lags)

    def step(known, _):
        products = F.zip_with(F.slice(known, -lags, lags), "weights", lambda x, w: x * w)
        return F.concat(known, F.array(F.aggregate(products, F.col("intercept"), lambda s, x: s + x)))

    grown = F.aggregate(F.sequence(F.lit(1), F.lit(horizon)), F.col("seed"), step)
    rows = seeds.join(models, "name").select(*SERIES, "last", F.posexplode(F.slice(grown, lags + 1, horizon)).alias("i", "predicted"))
    return rows.select(*SERIES, (F.col("i") + 1).alias("step"), "last", "predicted")

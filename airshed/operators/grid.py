"""Hourly grids: resampling, interpolation in time and trailing means.

Raw readings are first reduced to one row per station and clock hour (a
partial aggregate, so a station that reports many times per hour is combined
map-side).  Everything after that works on the grid, whose size per station
is bounded by its time span rather than by how many readings it sends, so
the per-station windows here stay small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airshed.functions.cleaning import null_if_nan
from airshed.functions.time import hour_from_index, hour_index


def hourly_means(df: DataFrame, key: str, time_col: str, cols: list[str]) -> DataFrame:
    """Mean of each column's non-NULL, non-NaN values per key and clock hour (``h``)."""
    return df.groupBy(key, hour_index(time_col).alias("h")).agg(*[F.avg(null_if_nan(c)).alias(c) for c in cols])


def complete_grid(per_hour: DataFrame, key: str) -> DataFrame:
    """Every clock hour from each key's first to its last hour, joined to the data.

    Hours without data are present with NULL values.
    """
    span = per_hour.groupBy(key).agg(F.min("h").alias("_h0"), F.max("h").alias("_h1"))
    grid = span.select(key, F.explode(F.sequence("_h0", "_h1")).alias("h"))
    return grid.join(per_hour, [key, "h"], "left")


def interpolate(df: DataFrame, key: str, cols: list[str], extend_last: bool = True) -> DataFrame:
    """Linear interpolation in time (hour index ``h``) of NULL grid values.

    A gap between two values is filled on the straight line between the
    nearest value before and after it.  After the last value the last value
    repeats (when ``extend_last``); before the first it stays NULL.  The
    previous value comes from a running frame in ascending order and the
    next one from a running frame in descending order, so no frame reaches
    to the end of the partition (which Spark would recompute for every row).
    """
    asc = Window.partitionBy(key).orderBy("h").rowsBetween(Window.unboundedPreceding, 0)
    desc = Window.partitionBy(key).orderBy(F.col("h").desc()).rowsBetween(Window.unboundedPreceding, 0)

    def at(c):
        return F.when(F.col(c).isNotNull(), F.col("h"))

    prev = df.select(
        "*",
        *[F.last(at(c), True).over(asc).alias(f"_pt_{c}") for c in cols],
        *[F.last(c, True).over(asc).alias(f"_pv_{c}") for c in cols],
    )
    nxt = prev.select(
        "*",
        *[F.last(at(c), True).over(desc).alias(f"_nt_{c}") for c in cols],
        *[F.last(c, True).over(desc).alias(f"_nv_{c}") for c in cols],
    )
    out = []
    for c in df.columns:
        if c in cols:
            pt, pv, nt, nv = (F.col(f"_{k}_{c}") for k in ("pt", "pv", "nt", "nv"))
            line = pv + (nv - pv) * ((F.col("h") - pt).cast("double") / (nt - pt).cast("double"))
            filled = F.when(F.col(c).isNotNull(), F.col(c)).when(pt.isNotNull() & nt.isNotNull(), line)
            if extend_last:
                filled = filled.when(pt.isNotNull(), pv)
            out.append(filled.alias(c))
        else:
            out.append(F.col(c))
    return nxt.select(*out)


def trailing_mean(df: DataFrame, key: str, col: str, n: int, name: str) -> DataFrame:
    """Mean of ``col`` over the grid row and the ``n - 1`` rows before it.

    NULL unless all ``n`` values exist (a short history or a NULL inside the
    window gives NULL).
    """
    w = Window.partitionBy(key).orderBy("h").rowsBetween(1 - n, 0)
    return df.withColumn(name, F.when(F.count(F.col(col)).over(w) == n, F.avg(F.col(col)).over(w)))


def with_datetime(df: DataFrame) -> Column:
    """The grid hour ``h`` of ``df`` as its TIMESTAMP_NTZ start, named ``datetime``."""
    return hour_from_index(df["h"]).alias("datetime")

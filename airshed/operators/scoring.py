"""AQI scoring of observation tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.functions import aqi as A


def with_subindices(df: DataFrame) -> DataFrame:
    """Add ``sub_pm25`` ... ``sub_co`` from the raw pollutant columns."""
    return df.select("*", *A.subindex_columns())


def score(
    df: DataFrame, keep: list[str] | None = None, subindices: bool = False, only_scored: bool = False
) -> DataFrame:
    """Add ``aqi``, ``dominant_pollutant`` and ``category`` to each row.

    The projection is staged: sub-indices, then their maximum, then rounding,
    tie-break and category, each stage referring to the previous one by name.
    Catalyst keeps the stages apart rather than inlining a large expression
    several times, so the generated code stays small.  ``keep`` selects the
    input columns carried through (all of them by default).

    ``only_scored`` keeps only rows with an AQI.  The filter is applied to the
    unrounded maximum, never to ``aqi`` itself: a filter on ``aqi`` would be
    pushed below the projection with the whole rounding expression inlined.
    """
    base = df if keep is None else df.select(*keep)
    cols = list(base.columns)
    return from_subindices(with_subindices(base), cols, subindices, only_scored)


def from_subindices(subs: DataFrame, cols: list[str], subindices: bool = False, only_scored: bool = False) -> DataFrame:
    """``cols`` with ``aqi``, ``dominant_pollutant`` and ``category`` from the six ``sub_`` columns; see :func:`score`."""
    top = subs.select("*", A.overall().alias("_top"))
    if only_scored:
        top = top.where(F.col("_top").isNotNull())
    scored = top.select(
        *cols,
        *([F.col(c) for c in A.SUBINDEX_COLUMNS] if subindices else []),
        A.round_half_even_1(F.col("_top")).alias("aqi"),
        A.dominant(F.col("_top")).alias("dominant_pollutant"),
    )
    return scored.withColumn("category", A.category(F.col("aqi")))


def aqi_tenths(c: str = "aqi"):
    """An AQI (already rounded to one decimal) as an exact count of tenths.

    Summing tenths as integers makes means independent of summation order, so
    a mean is the same on every partitioning of the data.
    """
    return F.round(F.col(c) * F.lit(10.0)).cast("long")


def mean_from_tenths(sum_tenths, n):
    return sum_tenths.cast("double") / (n.cast("double") * F.lit(10.0))

"""First and last rows per key in time order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def tail_rows(df: DataFrame, keys: list[str], time_col: str, n: int) -> DataFrame:
    """The ``n`` latest rows of each key.

    ``row_number() <= n`` is planned as a window group limit, which keeps
    only ``n`` rows per key in each task before the shuffle.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(time_col).desc())
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn")


def head_rows(df: DataFrame, time_col: str, n: int) -> DataFrame:
    """The ``n`` earliest rows of the whole table (a preview or example row)."""
    return df.orderBy(F.col(time_col).asc()).limit(n)

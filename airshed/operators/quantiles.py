"""Exact quantiles of large groups without gathering a group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def quantiles(df: DataFrame, group: str, value: str, shares: list[float], cell: float = 0.01) -> DataFrame:
    """``group``, ``n`` and ``quantiles``, one for each of ``shares``, of the non-null values.

    The quantile of share ``p`` lies at position ``p * (n - 1)`` of the sorted
    values, counted from 0, interpolated between its neighbours.  Values are first
    counted in cells of width ``cell``; only the cells that hold a wanted position
    are then sorted, as distinct values with their counts.
    """
    rows = df.where(F.col(value).isNotNull()).select(group, F.col(value).alias("v"), F.floor(F.col(value) / cell).alias("cell"))
    whole, up_to = Window.partitionBy(group), Window.partitionBy(group).orderBy("cell")
    cells = rows.groupBy(group, "cell").agg(F.count("*").alias("held")).select(
        group, "cell", "held", F.sum("held").over(whole).alias("n"), (F.sum("held").over(up_to) - F.col("held")).alias("before")
    )
    at = [(F.col("n") - 1) * F.lit(float(p)) for p in shares]
    ends = [F.struct(F.lit(i).alias("share"), f(x).alias("place"), (x - F.floor(x)).alias("part"), F.lit(f is F.ceil).alias("upper"))
            for i, x in enumerate(at) for f in (F.floor, F.ceil)]
    wanted = cells.select("*", F.explode(F.array(*ends)).alias("w")).where("w.place >= before and w.place < before + held")

    chosen = rows.join(wanted.select(group, "cell").distinct(), [group, "cell"], "left_semi")
    within = Window.partitionBy(group, "cell").orderBy("v")
    values = chosen.groupBy(group, "cell", "v").agg(F.count("*").alias("copies")).withColumn("last", F.sum("copies").over(within))
    found = wanted.join(values, [group, "cell"]).where("w.place - before < last and w.place - before >= last - copies")
    share = found.groupBy(group, "n", "w.share").agg(
        F.max(F.when(~F.col("w.upper"), F.col("v"))).alias("lower"),
        F.max(F.when(F.col("w.upper"), F.col("v"))).alias("higher"),
        F.max("w.part").alias("part"),
    )
    point = F.col("lower") + (F.col("higher") - F.col("lower")) * F.col("part")
    points = F.array_sort(F.collect_list(F.struct("share", point.alias("v"))))
    return share.groupBy(group, "n").agg(F.transform(points, lambda x: x["v"]).alias("quantiles"))

"""The stored observation history: feature table first, CSV copy second."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.schemas import OBSERVATION_COLUMNS


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


class HistoryNotFound(FileNotFoundError):
    """Neither the feature table nor the CSV history exists."""


def read_history(spark: SparkSession, table_path: str, csv_path: str | None = None) -> DataFrame:
    """Observation rows from the Parquet feature table, else from the CSV copy.

    The CSV is read with a declared all-text schema and coerced the same way
    as any text history (unreadable values become NULL).  With neither
    source present the job stops with an error naming both locations.
    """
    if _exists(spark, table_path):
        return spark.read.parquet(table_path).select(*OBSERVATION_COLUMNS)
    if csv_path and _exists(spark, csv_path):
        from airshed.plans.cleaning import coerce_text_history

        text = spark.read.option("header", True).csv(csv_path)
        text = text.select(*[F.col(c).cast("string") for c in text.columns])
        from airshed.operators.fill import ensure_columns

        present = [c for c in OBSERVATION_COLUMNS if c in text.columns]
        return ensure_columns(coerce_text_history(text.select(*present)), OBSERVATION_COLUMNS).select(*OBSERVATION_COLUMNS)
    raise HistoryNotFound(f"no feature table at {table_path!r} and no CSV history at {csv_path!r}")

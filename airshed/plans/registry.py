"""Queries over the model registry table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from airshed.functions.cleaning import null_if_nan
from airshed.sources.tables import read_table

METRIC_KEYS = ["mae", "rmse", "r2", "r2_pct", "accuracy"]

# Example lookups: (model_name, requested version); version 0 means latest.
DEFAULT_REQUESTS = [
    ("aqi_forecast_rf", 0),
    ("aqi_forecast_rf", 6),
    ("aqi_forecast_rf", 3),
    ("pm25_estimator", 0),
    ("pm25_estimator", 9),
    ("aqi_forecast_rf_small", 2),
    ("no_such_model", 0),
]


def registry(spark: SparkSession, root: str) -> DataFrame:
    """Registered versions, each (model_name, version) once (repeats are copies)."""
    return read_table(spark, root, "model_versions").dropDuplicates(["model_name", "version"])


def metric(name: str) -> F.Column:
    """A metric from the map; NULL when absent or NaN."""
    return null_if_nan(F.try_element_at(F.col("metrics"), F.lit(name)))


def model_metrics_table(spark: SparkSession, root: str) -> DataFrame:
    """One typed row of metrics per registered version."""
    r = registry(spark, root)
    return r.select("model_name", "version", "created_at", *[metric(k).alias(k) for k in METRIC_KEYS])


def best_model_version(spark: SparkSession, root: str) -> DataFrame:
    """Per model, the version with the highest recorded R² (ties: lower version)."""
    r = registry(spark, root).select("*", metric("r2").alias("r2")).where(F.col("r2").isNotNull())
    best = r.groupBy("model_name").agg(
        F.max(F.struct(F.col("r2"), (-F.col("version")).alias("nv"), "version", "algorithm", "artifact_path")).alias("b")
    )
    return best.select("model_name", "b.version", "b.r2", "b.algorithm", "b.artifact_path")


def resolve(reg: DataFrame, requests: DataFrame) -> DataFrame:
    """Match requests (model_name, requested_version) to registry rows; 0 = latest."""
    latest = reg.groupBy("model_name").agg(F.max("version").alias("_latest"))
    q = requests.join(latest, "model_name", "left").select(
        "model_name",
        "requested_version",
        F.when(F.col("requested_version") == 0, F.col("_latest")).otherwise(F.col("requested_version")).alias("_v"),
    )
    j = q.join(
        reg.select("model_name", F.col("version").alias("_v"), "version", "artifact_path", "metrics"),
        ["model_name", "_v"],
        "left",
    )
    return j.select(
        "model_name", "requested_version", F.col("version").alias("resolved_version"), "artifact_path", "metrics"
    )


def model_resolve(spark: SparkSession, root: str, requests: list[tuple[str, int]] | None = None) -> DataFrame:
    """What each model lookup would load; NULLs when nothing matches."""
    schema = StructType([StructField("model_name", StringType()), StructField("requested_version", IntegerType())])
    req = spark.createDataFrame(requests or DEFAULT_REQUESTS, schema)
    return resolve(registry(spark, root), req)

"""A model registry kept as a Parquet table of versions, plus saved pipelines.

Each registered version is one row: name, version, creation time, metrics,
description, one example feature row (JSON), artifact path and algorithm.
The artifact is an MLlib ``PipelineModel`` saved with its feature order and
preprocessing, so loading it is enough to score new rows.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

REGISTRY_SCHEMA = StructType(
    [
        StructField("model_name", StringType()),
        StructField("version", IntegerType()),
        StructField("created_at", TimestampNTZType()),
        StructField("metrics", MapType(StringType(), DoubleType())),
        StructField("description", StringType()),
        StructField("input_example", StringType()),
        StructField("artifact_path", StringType()),
        StructField("algorithm", StringType()),
    ]
)


def next_version(registries: list[DataFrame | None], name: str) -> int:
    """One more than the highest version of ``name`` across the given registries."""
    best = 0
    for r in registries:
        if r is None:
            continue
        v = r.where(F.col("model_name") == name).agg(F.max("version")).first()[0]
        best = max(best, v or 0)
    return best + 1


def register(
    spark: SparkSession,
    registry_path: str,
    name: str,
    version: int,
    metrics: dict[str, float],
    description: str,
    example: dict,
    artifact_path: str,
    algorithm: str,
) -> DataFrame:
    """Append one version row to the registry table and return it."""
    row = [
        (
            name,
            int(version),
            dt.datetime.now().replace(microsecond=0),
            {k: float(v) for k, v in metrics.items()},
            description,
            json.dumps(example, default=str),
            artifact_path,
            algorithm,
        )
    ]
    df = spark.createDataFrame(row, REGISTRY_SCHEMA)
    df.write.mode("append").parquet(registry_path)
    return df


def save_pipeline(model: PipelineModel, path: str) -> str:
    model.write().overwrite().save(path)
    return path


def load_pipeline(path: str) -> PipelineModel:
    return PipelineModel.load(path)


class ModelNotFound(LookupError):
    """No registered version answers a request."""


def resolve_version(registries: list[DataFrame | None], name: str, version: int = 0) -> tuple[int, str]:
    """(version, artifact path) of a registered model; version 0 is the latest.

    A version that was registered again counts as it was registered last.
    """
    found = []
    for r in registries:
        if r is not None:
            rows = r.where((F.col("model_name") == name) & ((F.col("version") == version) | F.lit(version == 0)))
            best = rows.agg(F.max(F.struct("version", "created_at", "artifact_path"))).first()[0]
            found += [best] if best else []
    if not found:
        raise ModelNotFound(f"no {'version' if version == 0 else f'version {version}'} of model {name!r} is registered")
    best = max(found)
    return best["version"], best["artifact_path"]

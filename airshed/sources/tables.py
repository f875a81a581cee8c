"""Stored tables, one Parquet dataset per table name under a root folder.

Reads are lazy: Catalyst prunes the columns each job uses and pushes its
filters into the Parquet scan, so a job that needs two columns of ``readings``
reads two columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The stored table ``name`` under ``root``."""
    return spark.read.parquet(table_path(root, name))

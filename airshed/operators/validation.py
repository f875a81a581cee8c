"""Schema checks for batches about to be stored."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructType, TimestampNTZType, TimestampType

from airshed.schemas import MEASURES, TIME


class SchemaMismatch(ValueError):
    """A batch does not carry the declared column types."""


def require_schema(df: DataFrame, expected: StructType) -> DataFrame:
    """Return ``df`` unchanged if every declared column exists with its type.

    A batch whose time or measure columns have another type is rejected
    before anything is written, so a bad batch never reaches the table.
    """
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for f in expected.fields:
        if f.name not in actual:
            problems.append(f"{f.name}: missing")
        elif actual[f.name] != f.dataType:
            problems.append(f"{f.name}: {actual[f.name].simpleString()} != {f.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch("batch rejected: " + "; ".join(problems))
    return df


def wrong_columns(df: DataFrame) -> list[str]:
    """Columns that keep a batch out of a feature table, in the batch's order.

    The time must be a timestamp, and every measure that the batch has a double.
    """
    times = (TimestampNTZType, TimestampType)
    wrong = [f.name for f in df.schema if (f.name == TIME and not isinstance(f.dataType, times)) or (f.name in MEASURES and not isinstance(f.dataType, DoubleType))]
    return wrong if TIME in df.columns else [*wrong, TIME]

"""Feature tables in Parquet whose versions are named by manifests.

A table is a folder with data, written once and never changed, and manifests.  The
latest finished manifest says which folder holds each date.  An upsert writes the
dates that it touches to a new folder and then a manifest that points to it; other
dates stay where they are.  Readers therefore see a table before or after an
upsert, never half of one, and a job that stops in between leaves no trace but
unused files.  One writer at a time is assumed.

A table may start from an existing Parquet dataset, which is referred to, not copied.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.operators.validation import SchemaMismatch, wrong_columns
from airshed.schemas import OBSERVATION_COLUMNS

PARTITION = "date"
# One row for each date, and one without a date for the dataset that holds all others.
MANIFEST = "date date, path string, base boolean"


def _manifests(spark: SparkSession, path: str) -> dict[int, bool]:
    """Numbers of the table's manifests, and whether each was written to its end."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/manifests")
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(folder):
        return {}
    found = [status.getPath() for status in files.listStatus(folder)]
    done = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return {int(p.getName()): files.exists(done(p, "_SUCCESS")) for p in found}


def is_committed(spark: SparkSession, path: str) -> bool:
    """Whether the table has a finished version."""
    return any(_manifests(spark, path).values())


def _entries(spark: SparkSession, path: str) -> list:
    """The latest finished manifest: as many rows as the table has dates."""
    done = [n for n, finished in _manifests(spark, path).items() if finished]
    return spark.read.schema(MANIFEST).parquet(f"{path}/manifests/{max(done)}").collect() if done else []


def _publish(spark: SparkSession, path: str, entries: list) -> None:
    number = max(_manifests(spark, path), default=0) + 1
    spark.createDataFrame(entries, MANIFEST).coalesce(1).write.parquet(f"{path}/manifests/{number}")


def _write(df: DataFrame, path: str) -> list:
    """Write rows to a new folder, split by date; the manifest entries of their dates."""
    folder = f"{path}/data/{uuid.uuid4().hex}"
    df.hint("rebalance", PARTITION).write.partitionBy(PARTITION).parquet(folder)
    written = df.sparkSession.read.schema(df.schema).parquet(folder)
    dates = [r[0] for r in written.select(PARTITION).distinct().collect()]
    if not dates:
        # A file without rows keeps the columns.
        dates, folder = [None], f"{path}/data/{uuid.uuid4().hex}"
        df.limit(0).write.parquet(folder)
    return [(date, folder, False) for date in dates]


def read_dates(spark: SparkSession, path: str, dates: list[dt.date] | None = None) -> DataFrame:
    """The table with its ``date`` column; only the files of ``dates``, if given, are read."""
    folders: dict[str, list] = {}
    entries, base = _entries(spark, path), None
    for date, folder, is_base in entries:
        if is_base:
            base = folder
        elif dates is None or date in dates:
            folders.setdefault(folder, []).append(date)
    day = F.col(PARTITION)
    chosen = lambda some: day.isin([d for d in some if d]) | (day.isNull() if None in some else F.lit(False))
    parts = [spark.read.parquet(folder).withColumn(PARTITION, day.cast("date")).where(chosen(some)) for folder, some in folders.items()]
    if base:
        rows, moved = spark.read.parquet(base), [date for date, _, is_base in entries if not is_base]
        if dates:
            # A range of times is pushed into the scan; the dates themselves are not.
            rows = rows.where((F.col("datetime") >= F.lit(min(dates))) & (F.col("datetime") < F.lit(max(dates) + dt.timedelta(days=1))))
        rows = rows.withColumn(PARTITION, F.to_date("datetime")).where(~chosen(moved))
        parts.append(rows if dates is None else rows.where(chosen(dates)))
    if not parts:
        parts = [spark.read.parquet(entries[0]["path"]).withColumn(PARTITION, day.cast("date")).where(F.lit(False))]
    table = parts[0]
    for part in parts[1:]:
        table = table.unionByName(part)
    return table


def read_feature_table(spark: SparkSession, path: str) -> DataFrame:
    return read_dates(spark, path).select(*OBSERVATION_COLUMNS)


def create_from(spark: SparkSession, path: str, dataset: str) -> None:
    """Start the table from an existing Parquet dataset of observations, without copying it."""
    wrong = wrong_columns(spark.read.parquet(dataset))
    if wrong:
        raise SchemaMismatch(f"{dataset} cannot become a feature table; wrong types: {', '.join(wrong)}")
    _publish(spark, path, [(None, dataset, True)])


def write_feature_table(df: DataFrame, path: str) -> None:
    """Create the feature table from observation rows, or replace its content."""
    _publish(df.sparkSession, path, _write(df.select(*OBSERVATION_COLUMNS).withColumn(PARTITION, F.to_date("datetime")), path))


def upsert_table(spark: SparkSession, updates: DataFrame, path: str, keys: list[str]) -> int:
    """Replace the stored rows of every key in ``updates`` by the update rows; create the table if need be.

    ``updates`` carries the column ``date``, which follows from the keys.  Only the dates
    that the updates fall in are read and written.  Returns how many those are.
    """
    dates = [r[0] for r in updates.select(PARTITION).distinct().collect()]
    if not dates:
        return 0
    entries, merged = _entries(spark, path), updates
    if entries:
        old = read_dates(spark, path, dates)
        kept = old.join(updates.select(*keys).distinct(), keys, "left_anti")
        merged = kept.unionByName(updates.select(*old.columns))
    others = [tuple(e) for e in entries if e["base"] or e["date"] not in dates]
    _publish(spark, path, others + _write(merged, path))
    return len(dates)


def upsert_feature_table(spark: SparkSession, winners: DataFrame, path: str) -> int:
    """Replace the stored rows of every (station, hour) in ``winners`` by the winner.

    ``winners`` holds at most one row per key.  Returns the number of dates
    rewritten.
    """
    w = winners.select(*OBSERVATION_COLUMNS).withColumn(PARTITION, F.to_date("datetime"))
    return upsert_table(spark, w, path, ["station_id", "datetime"])


# Named versions -------------------------------------------------------------------


def load_version(df: DataFrame, store: str, name: str, version: int) -> list[str]:
    """Store a batch as version ``version`` of table ``name``; other versions stay as they are.

    A batch with wrong types is refused as a whole before anything is written.
    Returns its offending columns, none if it was accepted.
    """
    wrong = wrong_columns(df)
    if not wrong:
        path = f"{store}/{name}/{version}"
        _publish(df.sparkSession, path, _write(df.withColumn(PARTITION, F.to_date("datetime")), path))
    return wrong


def read_version(spark: SparkSession, store: str, name: str, version: int, last_dates: int | None = None) -> DataFrame:
    """A stored table by name and version: all rows, or only those of its last dates."""
    path = f"{store}/{name}/{version}"
    if not is_committed(spark, path):
        raise LookupError(f"there is no version {version} of table {name!r} in {store}")
    dates = sorted(e["date"] for e in _entries(spark, path) if e["date"])
    return read_dates(spark, path, dates[-last_dates:] if last_dates else None).drop(PARTITION)

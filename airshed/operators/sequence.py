"""Ordered per-station operations that stay parallel under skew.

A window partitioned only by station sends all of a station's rows to one
task; a dense reference site can hold a large share of all readings.  These
operators split each station's series into time buckets sized to hold about
a hundred thousand rows each (see :func:`with_time_buckets`), work inside each
(station, bucket) partition, and stitch the buckets together through a small
per-bucket summary table — the classic segmented scan.  The result is exactly
what a single per-station window would give.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airshed.functions.time import epoch_micros

BUCKET = "_bucket"


# Rows aimed at per (key, time bucket) by the adaptive bucketing below.
TARGET_BUCKET_ROWS = 100_000


def day_bucket(time_col: str) -> Column:
    return F.to_date(F.col(time_col))


def with_time_buckets(
    df: DataFrame,
    keys: list[str],
    time_col: str,
    target_rows: int = TARGET_BUCKET_ROWS,
    basis: DataFrame | None = None,
) -> DataFrame:
    """Add ``_tb``: a time bucket whose width is chosen per key.

    A small aggregate gives each key's row count and time span; the span is
    cut into ``ceil(rows / target_rows)`` equal-width buckets, so a key with
    a third of all rows gets proportionally more, narrower buckets while a
    sparse key keeps one.  Bucket numbers grow with time, as the ordered
    operators require.  The per-key table is broadcast: it holds a few numbers per
    key, while a shuffle by key would send all rows of a busy key to one task.  Widths may be sized from ``basis``, a
    cheaper table with the same keys and times (e.g. the unfiltered source):
    any width gives correct results, the width only balances the work.
    """
    t = epoch_micros(time_col)
    stats = (df if basis is None else basis).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_kn"), F.min(t).alias("_t0"), F.max(t).alias("_t1")
    )
    pieces = F.ceil(F.col("_kn") / F.lit(target_rows))
    width = F.greatest(F.lit(1), F.ceil((F.col("_t1") - F.col("_t0") + F.lit(1)) / pieces))
    widths = stats.select(*keys, "_t0", width.cast("long").alias("_tw"))
    j = df.join(F.broadcast(widths), keys, "inner")
    return j.withColumn("_tb", F.floor((t - F.col("_t0")) / F.col("_tw")).cast("long")).drop("_t0", "_tw")


def _missing(df: DataFrame, c: str) -> Column:
    col = F.col(c)
    if dict(df.dtypes)[c] in ("double", "float"):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def _present(df: DataFrame, c: str) -> Column:
    return F.when(~_missing(df, c), F.col(c))


def forward_fill_strict(
    df: DataFrame,
    keys: list[str],
    time_col: str,
    cols: list[str],
    bucket: Column | None = None,
    target_rows: int = TARGET_BUCKET_ROWS,
) -> DataFrame:
    """Fill each missing value (NULL or NaN) from the latest strictly earlier row.

    For every column in ``cols``, a missing value takes the value of the same
    column from the latest row of the same key with an earlier ``time_col``
    that has one.  Rows sharing a time do not fill each other.  Leading gaps
    stay NULL.  Present values are unchanged.  Buckets default to adaptive
    time buckets (:func:`with_time_buckets`).
    """
    if bucket is None:
        b = with_time_buckets(df, keys, time_col, target_rows).withColumnRenamed("_tb", BUCKET)
    else:
        b = df.withColumn(BUCKET, bucket)
    b = b.withColumn("_t", epoch_micros(time_col))

    # Last present value of each column within each (key, bucket).
    last_aggs = [F.max_by(_present(b, c), F.when(~_missing(b, c), F.col("_t"))).alias(f"_last_{c}") for c in cols]
    summary = b.groupBy(*keys, BUCKET).agg(*last_aggs)
    # Carry from earlier buckets: one row per (key, bucket), so this window is small.
    w_sum = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(
        *keys, BUCKET, *[F.last(f"_last_{c}", ignorenulls=True).over(w_sum).alias(f"_carry_{c}") for c in cols]
    )
    j = b.join(carry, keys + [BUCKET], "inner")
    w_in = Window.partitionBy(*keys, BUCKET).orderBy("_t").rangeBetween(Window.unboundedPreceding, -1)
    out = []
    for c in df.columns:
        if c in cols:
            filled = F.coalesce(
                _present(j, c), F.last(_present(j, c), ignorenulls=True).over(w_in), F.col(f"_carry_{c}")
            )
            out.append(filled.alias(c))
        else:
            out.append(F.col(c))
    return j.select(*out)


def positions(df: DataFrame, keys: list[str], order: list[Column], bucket: Column, name: str = "_pos") -> DataFrame:
    """Add the 0-based position of each row within its key, in ``order``.

    ``bucket`` must be monotone in ``order`` (e.g. the day of a leading time
    column, or the high bits of a leading hash), so that bucket order agrees
    with row order.  Positions are the count of rows in earlier buckets
    (from a small per-bucket count table) plus the row number inside the
    bucket.
    """
    b = df.withColumn(BUCKET, bucket)
    counts = b.groupBy(*keys, BUCKET).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, BUCKET, F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_off"))
    # Numbered before the join, rows are already in its order and need no second sort.
    numbered = b.withColumn("_row", F.row_number().over(Window.partitionBy(*keys, BUCKET).orderBy(*order)))
    j = numbered.join(offsets, keys + [BUCKET], "inner")
    return j.withColumn(name, (F.col("_off") + F.col("_row") - 1).cast("long")).drop("_off", "_row", BUCKET)


def row_lags(
    df: DataFrame,
    keys: list[str],
    pos_col: str,
    value_col: str,
    n: int,
    prefix: str,
    block_rows: int = 1 << 17,
) -> DataFrame:
    """Add ``{prefix}1..{prefix}n``: the value of the 1st..n-th preceding row.

    Rows are grouped in blocks of ``block_rows`` consecutive positions per
    key.  Each of the last ``n`` rows of a block is also emitted once more
    into the next block as context (one ``explode``, so the input is read
    once), every block computes its lags alone, and no task ever holds more
    than ``block_rows + n`` rows of one key.
    """
    blk = F.floor(F.col(pos_col) / F.lit(block_rows)).cast("long")
    is_tail = (F.col(pos_col) % F.lit(block_rows)) >= F.lit(block_rows - n)
    copies = F.when(
        is_tail,
        F.array(F.struct(blk.alias("b"), F.lit(False).alias("c")), F.struct((blk + 1).alias("b"), F.lit(True).alias("c"))),
    ).otherwise(F.array(F.struct(blk.alias("b"), F.lit(False).alias("c"))))
    both = df.select("*", F.explode(copies).alias("_copy")).select(
        "*", F.col("_copy.b").alias("_blk"), F.col("_copy.c").alias("_ctx")
    ).drop("_copy")
    w = Window.partitionBy(*keys, "_blk").orderBy(pos_col)
    lagged = both.select("*", *[F.lag(value_col, i).over(w).alias(f"{prefix}{i}") for i in range(1, n + 1)])
    return lagged.where(~F.col("_ctx")).drop("_blk", "_ctx")


def key_counts(df: DataFrame, keys: list[str], name: str = "_m") -> DataFrame:
    """Rows per key, as a small table to join back, marked for broadcasting."""
    return F.broadcast(df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name)))

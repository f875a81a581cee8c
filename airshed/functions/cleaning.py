"""Null handling and text coercion.

NaN is treated as missing throughout, as pandas does: Spark orders NaN above
every number, so a stray NaN would win ``greatest`` and read as hazardous air.
Values are therefore normalised to NULL on entry wherever missing-ness matters.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_if_nan(c) -> Column:
    """NULL for NaN, the value otherwise."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def is_missing(c) -> Column:
    """True for NULL or NaN."""
    c = _col(c)
    return c.isNull() | F.isnan(c)


# Accepted text forms of a wall-clock time: date, a space or T, hours and
# minutes, optional seconds and an optional +00:00 suffix.
TIMESTAMP_TEXT = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}(:\d{2})?(\+00:00)?$"

# Accepted text form of a decimal number: sign, digits with an optional
# fraction, optional exponent.  NaN, Infinity and suffixes such as "1.5d" are
# rejected even though Java's parser would take them.
DECIMAL_TEXT = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def parse_wall_clock(c) -> Column:
    """Strictly parse text to TIMESTAMP_NTZ; anything unexpected gives NULL."""
    t = F.trim(_col(c))
    norm = F.regexp_replace(F.regexp_replace(t, r"\+00:00$", ""), "T", " ")
    return F.when(t.rlike(TIMESTAMP_TEXT), norm.try_cast("timestamp_ntz"))


def parse_decimal(c) -> Column:
    """Trimmed decimal text to DOUBLE; empty, NaN, Infinity, numbers too large for a DOUBLE and junk give NULL."""
    t = F.trim(_col(c))
    value = t.try_cast("double")
    return F.when(t.rlike(DECIMAL_TEXT) & (F.abs(value) < float("inf")), value)


def fill_from_left(cols: list[str], default: float = 0.0) -> list[Column]:
    """Fill each missing value from the nearest present column to its left.

    Column i becomes ``coalesce(c_i, c_{i-1}, ..., c_1, default)`` with NaN
    counted as missing, which is a row-wise forward fill across columns.
    """
    clean = [null_if_nan(c) for c in cols]
    out = []
    for i, name in enumerate(cols):
        out.append(F.coalesce(*reversed(clean[: i + 1]), F.lit(float(default))).alias(name))
    return out

"""Wall-clock time helpers for TIMESTAMP_NTZ columns.

``date_trunc`` turns TIMESTAMP_NTZ into a session-zone TIMESTAMP, which shifts
wall-clock hours around daylight-saving changes.  These helpers stay in
TIMESTAMP_NTZ by counting units from a fixed epoch, so results never depend on
the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch() -> Column:
    return F.expr(_EPOCH)


def epoch_micros(c) -> Column:
    """Microseconds between the epoch and a wall-clock time."""
    return F.timestamp_diff("MICROSECOND", epoch(), _col(c))


def hour_index(c) -> Column:
    """Whole hours since the epoch, floored (the clock hour a time falls in)."""
    return F.floor(epoch_micros(c) / F.lit(3_600_000_000)).cast("long")


def hour_from_index(idx) -> Column:
    """The TIMESTAMP_NTZ start of the clock hour with the given index."""
    return F.timestamp_add("HOUR", _col(idx), epoch())


def hour_start(c) -> Column:
    """The wall-clock time truncated to its clock hour, as TIMESTAMP_NTZ."""
    return hour_from_index(hour_index(c))


def add_hours(c, n) -> Column:
    n = F.lit(n) if isinstance(n, int) else _col(n)
    return F.timestamp_add("HOUR", n, _col(c))


def month_start(c) -> Column:
    """First day of the month of a wall-clock time, as DATE."""
    return F.trunc(F.to_date(_col(c)), "month")

"""Display strings for reports and exports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from airshed.functions.aqi import round_half_even_1


def one_decimal_text(x, missing: str = "N/A") -> Column:
    """Value rounded as Python rounds, written with exactly one decimal.

    ``format_string`` writes a NULL argument as text, so missing values are
    tested first.
    """
    c = F.col(x) if isinstance(x, str) else x
    return F.when(c.isNull() | F.isnan(c), F.lit(missing)).otherwise(F.format_string("%.1f", round_half_even_1(c)))


def minute_stamp(x) -> Column:
    """Wall-clock time as ``YYYY-MM-DD HH:MM``."""
    c = F.col(x) if isinstance(x, str) else x
    return F.date_format(c, "yyyy-MM-dd HH:mm")

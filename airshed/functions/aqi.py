"""US EPA air-quality index as native column expressions.

Every function returns a Column, so scoring a table is one projection inside
whole-stage code generation: no Python runs per row.

The index is computed on raw hourly values (no 8- or 24-hour averaging) and a
concentration that falls between two bands or off the scale matches no band
and is ignored, so this is an indicative index, not a regulatory one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from airshed.functions.cleaning import null_if_nan

# Divisors converting µg/m³ to the units of the index tables:
# carbon monoxide to ppm, nitrogen dioxide, sulphur dioxide and ozone to ppb.
CO_PER_PPM = 1145.0
NO2_PER_PPB = 1.88
SO2_PER_PPB = 2.62
O3_PER_PPB = 2.0

# Breakpoint tables: (concentration low, concentration high, index low, index
# high), both ends inclusive.  PM in µg/m³, O3/NO2/SO2 in ppb, CO in ppm.
BREAKPOINTS = {
    "pm25": [
        (0.0, 12.0, 0, 50),
        (12.1, 35.4, 51, 100),
        (35.5, 55.4, 101, 150),
        (55.5, 150.4, 151, 200),
        (150.5, 250.4, 201, 300),
        (250.5, 350.4, 301, 400),
        (350.5, 500.4, 401, 500),
    ],
    "pm10": [
        (0, 54, 0, 50),
        (55, 154, 51, 100),
        (155, 254, 101, 150),
        (255, 354, 151, 200),
        (355, 424, 201, 300),
        (425, 504, 301, 400),
        (505, 604, 401, 500),
    ],
    "o3": [
        (0, 54, 0, 50),
        (55, 70, 51, 100),
        (71, 85, 101, 150),
        (86, 105, 151, 200),
        (106, 200, 201, 300),
    ],
    "no2": [
        (0, 53, 0, 50),
        (54, 100, 51, 100),
        (101, 360, 101, 150),
        (361, 649, 151, 200),
        (650, 1249, 201, 300),
    ],
    "so2": [
        (0, 35, 0, 50),
        (36, 75, 51, 100),
        (76, 185, 101, 150),
        (186, 304, 151, 200),
        (305, 604, 201, 300),
    ],
    "co": [
        (0.0, 4.4, 0, 50),
        (4.5, 9.4, 51, 100),
        (9.5, 12.4, 101, 150),
        (12.5, 15.4, 151, 200),
        (15.5, 30.4, 201, 300),
    ],
}

# Pollutant order for ties and the display label of each sub-index.
POLLUTANT_LABELS = [
    ("pm25", "PM2.5"),
    ("pm10", "PM10"),
    ("o3", "O3"),
    ("no2", "NO2"),
    ("so2", "SO2"),
    ("co", "CO"),
]
SUBINDEX_COLUMNS = [f"sub_{p}" for p, _ in POLLUTANT_LABELS]

# Health categories: upper bound of each band, label and display colour.
CATEGORY_BANDS = [
    (50.0, "Good", "#2ECC71"),
    (100.0, "Moderate", "#F1C40F"),
    (150.0, "Unhealthy for Sensitive Groups", "#E67E22"),
    (200.0, "Unhealthy", "#E74C3C"),
    (300.0, "Very Unhealthy", "#8E44AD"),
]
HAZARDOUS = ("Hazardous", "#7E0023")
NO_DATA = ("No data", "#95A5A6")
DEFAULT_COLOUR = "#34495E"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def converted(readings_cols: dict | None = None) -> dict[str, Column]:
    """Concentrations in index units, keyed by pollutant code; NaN becomes NULL."""
    src = readings_cols or {}
    pm25 = null_if_nan(src.get("pm2_5", F.col("pm2_5")))
    pm10 = null_if_nan(src.get("pm10", F.col("pm10")))
    co = null_if_nan(src.get("carbon_monoxide", F.col("carbon_monoxide")))
    no2 = null_if_nan(src.get("nitrogen_dioxide", F.col("nitrogen_dioxide")))
    so2 = null_if_nan(src.get("sulphur_dioxide", F.col("sulphur_dioxide")))
    o3 = null_if_nan(src.get("ozone", F.col("ozone")))
    return {
        "pm25": pm25,
        "pm10": pm10,
        "o3": o3 / F.lit(O3_PER_PPB),
        "no2": no2 / F.lit(NO2_PER_PPB),
        "so2": so2 / F.lit(SO2_PER_PPB),
        "co": co / F.lit(CO_PER_PPM),
    }


def subindex(conc, pollutant: str) -> Column:
    """Piecewise-linear sub-index; NULL when the value matches no band."""
    c = _col(conc)
    expr = None
    for clow, chigh, ilow, ihigh in BREAKPOINTS[pollutant]:
        clow, chigh, ilow, ihigh = float(clow), float(chigh), float(ilow), float(ihigh)
        slope = (ihigh - ilow) / (chigh - clow)
        value = F.lit(slope) * (c - F.lit(clow)) + F.lit(ilow)
        cond = (c >= F.lit(clow)) & (c <= F.lit(chigh))
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr


def subindex_columns() -> list[Column]:
    """The six sub-indices as ``sub_pm25`` ... ``sub_co`` from raw readings."""
    conc = converted()
    return [subindex(conc[p], p).alias(f"sub_{p}") for p, _ in POLLUTANT_LABELS]


def round_half_even_1(x) -> Column:
    """Round to one decimal exactly as Python's ``round(x, 1)`` does.

    Python rounds the exact binary value half-to-even.  ``x * 10`` may itself
    round onto a .5 tie; ``err`` recovers the sign of that rounding error
    (``x * 2`` and ``x * 8`` are exact), which decides the direction.  Real
    ties (``err == 0``) go to the even neighbour through ``rint``.
    """
    x = _col(x)
    s = x * F.lit(10.0)
    err = x * F.lit(2.0) - (s - x * F.lit(8.0))
    fl = F.floor(s).cast("double")
    tie = (s - fl) == F.lit(0.5)
    r = F.when(tie & (err > 0), fl + F.lit(1.0)).when(tie & (err < 0), fl).otherwise(F.rint(s))
    return r / F.lit(10.0)


def overall(sub_cols: list[str] | None = None) -> Column:
    """Largest sub-index, unrounded; NULL when there is none."""
    return F.greatest(*[F.col(c) for c in (sub_cols or SUBINDEX_COLUMNS)])


def dominant(top, sub_cols: list[str] | None = None) -> Column:
    """Label of the sub-index equal to ``top``, ties to the first pollutant; else N/A.

    ``top`` should be a column already holding the largest sub-index, so the
    comparison chain refers to it by name instead of recomputing it.
    """
    cols = sub_cols or SUBINDEX_COLUMNS
    t = _col(top)
    expr = None
    for c, (_, label) in zip(cols, POLLUTANT_LABELS):
        cond = F.col(c) == t
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return F.coalesce(expr, F.lit("N/A"))


def category(aqi) -> Column:
    """Health category of an AQI value; NULL or NaN is "No data"."""
    a = _col(aqi)
    expr = F.when(a.isNull() | F.isnan(a), NO_DATA[0])
    for upper, label, _ in CATEGORY_BANDS:
        expr = expr.when(a <= F.lit(upper), label)
    return expr.otherwise(HAZARDOUS[0])


def colour(cat) -> Column:
    """Display colour of a category label, with a neutral default."""
    pairs = []
    for _, label, hexcode in CATEGORY_BANDS:
        pairs += [F.lit(label), F.lit(hexcode)]
    pairs += [F.lit(HAZARDOUS[0]), F.lit(HAZARDOUS[1]), F.lit(NO_DATA[0]), F.lit(NO_DATA[1])]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), _col(cat)), F.lit(DEFAULT_COLOUR))


def pollutant_rank(label) -> Column:
    """Position of a dominant-pollutant label in tie order (0 = PM2.5)."""
    pairs = []
    for i, (_, lab) in enumerate(POLLUTANT_LABELS):
        pairs += [F.lit(lab), F.lit(i)]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), _col(label)), F.lit(len(POLLUTANT_LABELS)))

"""Column names and declared schemas of the observation tables.

Types are declared, never inferred: every reader in the package passes one of
these schemas, so a malformed file fails (or is coerced) the same way on every
run.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

KEY = "station_id"
TIME = "datetime"
KEYS = [KEY, TIME]

# The 11 weather measures of the weather feed, in stored order.
WEATHER = [
    "temperature_2m",
    "relative_humidity_2m",
    "dew_point_2m",
    "apparent_temperature",
    "precipitation",
    "rain",
    "snowfall",
    "surface_pressure",
    "cloud_cover",
    "windspeed_10m",
    "winddirection_10m",
]

# The 9 air-quality measures of the air feed, in stored order.
AIR = [
    "pm10",
    "pm2_5",
    "carbon_monoxide",
    "nitrogen_dioxide",
    "sulphur_dioxide",
    "ozone",
    "aerosol_optical_depth",
    "dust",
    "uv_index",
]

MEASURES = WEATHER + AIR
OBSERVATION_COLUMNS = KEYS + MEASURES

# Pollutants of the comparison table used by the PM2.5 models.
POLLUTANTS = ["pm10", "pm2_5", "carbon_monoxide", "nitrogen_dioxide", "sulphur_dioxide", "ozone"]

# Features of the AQI estimator, in model order: the measures without the two
# PM columns, the calendar fields, then 24 AQI lags.
LAGS = 24
AQI_MODEL_MEASURES = [m for m in MEASURES if m not in ("pm10", "pm2_5")]
AQI_LAG_COLUMNS = [f"aqi_lag_{i}" for i in range(1, LAGS + 1)]
AQI_FEATURES = AQI_MODEL_MEASURES + ["hour", "day", "month"] + AQI_LAG_COLUMNS


def observation_schema() -> StructType:
    """station_id, datetime and the 20 measures as doubles."""
    return StructType(
        [StructField(KEY, StringType()), StructField(TIME, TimestampNTZType())]
        + [StructField(m, DoubleType()) for m in MEASURES]
    )


def text_observation_schema() -> StructType:
    """The same columns with every field held as text (the raw CSV history)."""
    return StructType([StructField(c, StringType()) for c in OBSERVATION_COLUMNS])


def payload_schema(measures: list[str]) -> StructType:
    """Schema of one feed response: parallel hourly arrays plus the UTC offset.

    ``_corrupt_record`` receives the raw text when the JSON does not parse, so
    unparsable payloads can be told apart from payloads that lack a field.
    """
    hourly = StructType(
        [StructField("time", ArrayType(StringType()))]
        + [StructField(m, ArrayType(DoubleType())) for m in measures]
    )
    return StructType(
        [
            StructField("utc_offset_seconds", IntegerType()),
            StructField("hourly", hourly),
            StructField("_corrupt_record", StringType()),
        ]
    )

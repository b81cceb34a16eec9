"""Declared schemas and fixed vocabulary of the readings data model."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Measure columns of the wide readings table, in display order.
POLLUTANTS: tuple[str, ...] = ("pm25", "pm10", "no2")

# Status given to values that fall in no band, and its colour.
UNKNOWN_STATUS = "Unknown"
UNKNOWN_COLOR = "#757575"

# Unit appended to displayed concentrations (micro sign U+00B5, superscript three U+00B3).
UNIT = "µg/m³"

READINGS_SCHEMA = StructType(
    [
        StructField("datetime", TimestampNTZType()),
        StructField("site", StringType()),
        StructField("pm25", DoubleType()),
        StructField("pm10", DoubleType()),
        StructField("no2", DoubleType()),
    ]
)

# Raw CSV rows as a reader gets them: every field is text.
RAW_SCHEMA = StructType(
    [
        StructField("source_file", StringType()),
        StructField("line_no", IntegerType()),
        StructField("date_raw", StringType()),
        StructField("site_raw", StringType()),
        StructField("pm25_raw", StringType()),
        StructField("pm10_raw", StringType()),
        StructField("no2_raw", StringType()),
    ]
)

# Header names of the raw CSV exports mapped to the raw column names.
RAW_CSV_HEADERS = {
    "Date": "date_raw",
    "Site": "site_raw",
    "PM2.5": "pm25_raw",
    "PM10": "pm10_raw",
    "NO2": "no2_raw",
}

FEED_SCHEMA = StructType(
    [
        StructField("message_id", LongType()),
        StructField("received_at", TimestampNTZType()),
        StructField("datetime", TimestampNTZType()),
        StructField("site", StringType()),
        StructField("pm25", DoubleType()),
        StructField("pm10", DoubleType()),
        StructField("no2", DoubleType()),
    ]
)

GUIDELINES_SCHEMA = StructType(
    [StructField("pollutant", StringType()), StructField("guideline", DoubleType())]
)

STATUS_BANDS_SCHEMA = StructType(
    [
        StructField("pollutant", StringType()),
        StructField("low", DoubleType()),
        StructField("high", DoubleType()),
        StructField("status", StringType()),
        StructField("color", StringType()),
    ]
)

POLLUTANT_NOTES_SCHEMA = StructType(
    [
        StructField("pollutant", StringType()),
        StructField("kind", StringType()),
        StructField("position", IntegerType()),
        StructField("title", StringType()),
        StructField("detail", StringType()),
    ]
)

DAILY_ROLLUP_SCHEMA = StructType(
    [
        StructField("site", StringType()),
        StructField("pollutant", StringType()),
        StructField("day", DateType()),
        StructField("total_value", DoubleType()),
        StructField("n_readings", LongType()),
        StructField("min_value", DoubleType()),
        StructField("max_value", DoubleType()),
    ]
)

# The stored daily rollup: partitioned by month, ``YYYY-MM`` of ``day``.
MONTHLY_ROLLUP_SCHEMA = StructType([*DAILY_ROLLUP_SCHEMA.fields, StructField("month", StringType())])

READING_COLUMNS = tuple(f.name for f in READINGS_SCHEMA.fields)
FEED_COLUMNS = tuple(f.name for f in FEED_SCHEMA.fields)


def check_pollutants(
    pollutants: str | Iterable[str], df: DataFrame | None = None
) -> tuple[str, ...]:
    """Return the pollutant names as a tuple, rejecting any that is not a measure column.

    Names are interpolated into column references, so they are validated against
    the numeric columns of ``df`` or, without one, the usual measures.
    """
    names = (pollutants,) if isinstance(pollutants, str) else tuple(pollutants)
    if not names:
        raise ValueError("at least one pollutant is required")
    if df is None:
        available = set(POLLUTANTS)
    else:
        available = {f.name for f in df.schema.fields if isinstance(f.dataType, DoubleType)}
    bad = [p for p in names if p not in available]
    if bad:
        raise ValueError(f"not a measure column: {', '.join(map(repr, bad))}")
    if len(set(names)) != len(names):
        raise ValueError("pollutants must not repeat")
    return names

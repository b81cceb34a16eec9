"""Small hand-made inputs with known answers, including the awkward rows."""

from __future__ import annotations

import datetime as dt

from aeroframe.schema import RAW_SCHEMA, READINGS_SCHEMA

NAN = float("nan")


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


# Made-up readings with a midnight, a Sunday-to-Monday edge, a gap week, NaN,
# a negative, missing values and a week spanning two years.
EDGE_READINGS = [
    (ts("2023-12-31 23:00:00"), "Alder", 99.0, 99.0, 99.0),
    (ts("2024-01-01 00:00:00"), "Alder", 10.0, 45.0, None),
    (ts("2024-01-03 12:00:00"), "Alder", 10.0, None, None),
    (ts("2024-01-07 23:59:59"), "Birmingham", 25.0, 45.0, None),
    (ts("2024-01-08 00:00:00"), "Alder", 40.0, 80.0, None),
    (ts("2024-01-09 08:00:00"), "Birmingham", None, 20.0, None),
    (ts("2024-01-10 08:00:00"), "Cedar", 2.0, 10.0, 30.0),
    (ts("2024-01-22 06:00:00"), "Alder", -1.0, 1000.0, None),
    (ts("2024-01-23 00:00:00"), "Birmingham", 36.0, 50.0, None),
    (ts("2024-01-23 09:00:00"), "Alder", NAN, 30.0, None),
    (ts("2024-12-31 10:00:00"), "Cedar", 150.0, 350.0, 200.0),
    (ts("2025-01-01 10:00:00"), "Cedar", 50.0, 150.0, 10.0),
]

# Raw CSV rows as read, made up for the test and deliberately broken: a padded
# site, 'No data', an empty field, a junk time and a missing site.
RAW_ROWS = [
    ("a.csv", 2, "2024-01-01 01:00:00", " Alder ", "12.5", "20", "8"),
    ("a.csv", 3, "2024-01-02", "Alder", "No data", "21", None),
    ("a.csv", 4, "not a date", "Alder", "1", "2", "3"),
    ("a.csv", 5, "2024-01-03 01:00:00", "", "1", "2", "3"),
]

# The same rows as the text of a made-up raw export file.
RAW_CSV_TEXT = (
    "Date,Site,PM2.5,PM10,NO2\n"
    "2024-01-01 01:00:00, Alder ,12.5,20,8\n"
    "2024-01-02,Alder,No data,21,\n"
    "not a date,Alder,1,2,3\n"
    "2024-01-03 01:00:00,,1,2,3\n"
)


def readings_df(spark, rows=EDGE_READINGS):
    return spark.createDataFrame(rows, READINGS_SCHEMA)


def raw_df(spark, rows=RAW_ROWS):
    return spark.createDataFrame(rows, RAW_SCHEMA)


def guidelines_df(spark):
    return spark.createDataFrame(
        [("pm25", 15.0), ("pm10", 45.0), ("no2", 10.0)], "pollutant string, guideline double"
    )


# The status bands of the three pollutants: low, high, status, colour.
BANDS = [
    ("pm25", 0.0, 15.0, "Good", "#43a047"),
    ("pm25", 15.0, 35.0, "Moderate", "#fbc02d"),
    ("pm25", 35.0, 55.0, "Poor", "#e64a19"),
    ("pm25", 55.0, 150.0, "Unhealthy", "#d32f2f"),
    ("pm25", 150.0, 1000.0, "Hazardous", "#6d4c41"),
    ("pm10", 0.0, 45.0, "Good", "#43a047"),
    ("pm10", 45.0, 75.0, "Moderate", "#fbc02d"),
    ("pm10", 75.0, 150.0, "Poor", "#e64a19"),
    ("pm10", 150.0, 350.0, "Unhealthy", "#d32f2f"),
    ("pm10", 350.0, 1000.0, "Hazardous", "#6d4c41"),
    ("no2", 0.0, 10.0, "Good", "#43a047"),
    ("no2", 10.0, 25.0, "Moderate", "#fbc02d"),
    ("no2", 25.0, 50.0, "Poor", "#e64a19"),
    ("no2", 50.0, 200.0, "Unhealthy", "#d32f2f"),
    ("no2", 200.0, 1000.0, "Hazardous", "#6d4c41"),
]


def bands_df(spark, rows=BANDS):
    return spark.createDataFrame(
        rows, "pollutant string, low double, high double, status string, color string"
    )

"""Status band edges, label formatting and the raw cleaning rules."""

import datetime as dt
import math
import os
import sqlite3

import pytest

from aeroframe.functions.labels import concentration_text
from aeroframe.operators import cleaning, thresholds
from aeroframe.functions import columns
from aeroframe.sources.csv_files import read_raw_csv
from aeroframe.sources.sqlite import read_sqlite_readings
from tests.fixtures import BANDS, EDGE_READINGS, RAW_CSV_TEXT, bands_df, raw_df

EDGES = {
    "pm25": {"Good": [0, 14.99], "Moderate": [15, 34.99], "Poor": [35, 54.99], "Unhealthy": [55, 149.99], "Hazardous": [150, 999.99]},
    "pm10": {"Good": [0, 44.99], "Moderate": [45, 74.99], "Poor": [75, 149.99], "Unhealthy": [150, 349.99], "Hazardous": [350, 999.99]},
    "no2": {"Good": [0, 9.99], "Moderate": [10, 24.99], "Poor": [25, 49.99], "Unhealthy": [50, 199.99], "Hazardous": [200, 999.99]},
}


def test_band_edges(spark):
    rows = [(p, float(v), s) for p, bands in EDGES.items() for s, vs in bands.items() for v in vs]
    rows += [(p, v, "Unknown") for p in EDGES for v in (-0.01, 1000.0, float("nan"), None)]
    df = spark.createDataFrame(rows, "pollutant string, value double, want string")
    got = thresholds.classify(df, "value", bands_df(spark)).collect()
    assert len(got) == len(rows)
    for r in got:
        assert r.status == r.want, (r.pollutant, r.value)
        if r.status == "Unknown":
            assert r.color == "#757575"


def test_overlapping_bands_are_rejected(spark):
    bad = BANDS + [("pm25", 10.0, 20.0, "Odd", "#000000")]
    df = spark.createDataFrame([("pm25", 12.0)], "pollutant string, value double")
    with pytest.raises(ValueError):
        thresholds.classify(df, "value", bands_df(spark, bad))


def test_repeated_band_rows_do_not_duplicate(spark):
    df = spark.createDataFrame([("pm25", 12.0)], "pollutant string, value double")
    out = thresholds.classify(df, "value", bands_df(spark, BANDS + BANDS[:1])).collect()
    assert [(r.status, r.color) for r in out] == [("Good", "#43a047")]


def test_one_decimal_labels(spark):
    vals = [0.25, 0.35, -0.04, 9999.0, 15.4024, 0.05]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    got = [r[0] for r in df.select(concentration_text("x")).collect()]
    assert got == ["0.2 µg/m³", "0.3 µg/m³", "-0.0 µg/m³", "9999.0 µg/m³", "15.4 µg/m³", "0.1 µg/m³"]


def test_clean_rules(spark):
    raw = raw_df(spark)
    kept = cleaning.clean_raw(raw).collect()
    assert len(kept) == 2
    assert [r.site for r in kept] == ["Alder", "Alder"]
    second = kept[1]
    assert second.datetime == dt.datetime(2024, 1, 2)
    assert second.pm25 is None and second.no2 is None and second.pm10 == 21.0
    rejects = sorted((r.line_no, r.reason) for r in cleaning.rejected_rows(raw).collect())
    assert rejects == [(4, "bad_date"), (5, "missing_site")]


@pytest.mark.parametrize(
    "text, want",
    [
        ("2024-03-05 14:00:00", dt.datetime(2024, 3, 5, 14)),
        ("2024-03-05T14:00:00", dt.datetime(2024, 3, 5, 14)),
        ("2024-03-05 14:00", dt.datetime(2024, 3, 5, 14)),
        ("2024-03-05", dt.datetime(2024, 3, 5)),
        (" 2024-03-05 14:00\r", dt.datetime(2024, 3, 5, 14)),
        ("05/03/2024 14:00", None),
        ("2024-03-04 24:00:00", None),
        ("2024-02-30", None),
        ("2024-03-05 14:60", None),
        ("Date", None),
        ("n/a", None),
        ("", None),
        (None, None),
    ],
)
def test_time_parsing(spark, text, want):
    from aeroframe.functions.columns import parse_reading_time

    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(parse_reading_time("t")).collect()[0][0] == want


@pytest.mark.parametrize(
    "text, want",
    [
        ("12.5", 12.5), (" 24.736 ", 24.736), ("-0.800", -0.8), ("9999", 9999.0), ("1e3", 1000.0),
        ("+2.0", 2.0), ("13.4\r", 13.4), ("NaN", "nan"), ("nan", "nan"), ("No data", None),
        ("\r", None), ("", None), (None, None), ("1,5", None), ("abc", None),
    ],
)
def test_measure_parsing(spark, text, want):
    from aeroframe.functions.columns import parse_measure

    got = spark.createDataFrame([(text,)], "t string").select(parse_measure("t")).collect()[0][0]
    if want == "nan":
        assert math.isnan(got)
    else:
        assert got == want


def test_csv_file_round_trip(spark, scratch):
    folder = os.path.join(scratch, "exports")
    os.makedirs(folder)
    with open(os.path.join(folder, "alder_2024.csv"), "w", encoding="utf-8") as f:
        f.write(RAW_CSV_TEXT)
    raw = read_raw_csv(spark, folder)
    kept = cleaning.clean_raw(raw).orderBy("datetime").collect()
    assert [(r.datetime, r.site, r.pm25, r.pm10, r.no2) for r in kept] == [
        (dt.datetime(2024, 1, 1, 1), "Alder", 12.5, 20.0, 8.0),
        (dt.datetime(2024, 1, 2), "Alder", None, 21.0, None),
    ]
    assert {r.source_file for r in raw.collect()} == {"alder_2024.csv"}


def test_sqlite_files_round_trip(spark, scratch):
    halves = [EDGE_READINGS[:6], EDGE_READINGS[6:]]
    for i, rows in enumerate(halves):
        con = sqlite3.connect(os.path.join(scratch, f"store_{i}.sqlite"))
        con.execute("CREATE TABLE air_quality(datetime TEXT, site TEXT, pm25 REAL, pm10 REAL, no2 REAL)")
        con.executemany(
            "INSERT INTO air_quality VALUES (?, ?, ?, ?, ?)",
            [(r[0].strftime("%Y-%m-%d %H:%M:%S"), *r[1:]) for r in rows],
        )
        con.commit()
        con.close()
    df = read_sqlite_readings(spark, scratch, rows_per_partition=4)
    assert df.rdd.getNumPartitions() >= 3
    got = sorted(((r.datetime, r.site, r.pm25) for r in df.collect()), key=str)

    def nan_to_null(v):
        return None if isinstance(v, float) and math.isnan(v) else v

    want = sorted(((r[0], r[1], nan_to_null(r[2])) for r in EDGE_READINGS), key=str)
    assert got == want


def test_only_blanks_are_ignored_around_times_and_measures(spark):
    texts = spark.createDataFrame([("\r\n2024-01-05 10:20:30 \t", " -1.5\n"), ("2024-01-05 10:20:30\x85", "1.5\x85")], "time string, value string")
    parsed = texts.select(columns.parse_reading_time("time"), columns.parse_measure("value")).collect()
    assert [tuple(r) for r in parsed] == [(dt.datetime(2024, 1, 5, 10, 20, 30), -1.5), (None, None)]

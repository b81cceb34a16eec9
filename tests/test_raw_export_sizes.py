"""Raw CSV exports stay small enough for one task to read."""

import glob

from aeroframe.schema import READINGS_SCHEMA
from aeroframe.sources.csv_files import read_raw_csv, write_raw_csv


def test_long_raw_exports_are_split(spark, scratch):
    rows = spark.range(25).selectExpr("timestamp_ntz'2024-01-01 00:00:00' datetime", "'a' site", "id + 0.5D pm25", "1D pm10", "2D no2")
    write_raw_csv(spark.createDataFrame(rows.coalesce(1).collect(), READINGS_SCHEMA).coalesce(1), f"{scratch}/raw", file_rows=10)
    assert len(glob.glob(f"{scratch}/raw/*.csv")) == 3
    assert read_raw_csv(spark, f"{scratch}/raw").count() == 25

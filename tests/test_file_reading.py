"""Files that are old, in parts, quoted or missing."""

import os
import sqlite3

import pytest

from aeroframe.plans import ingest
from aeroframe.sources.csv_files import export_csv, read_export_csv, read_raw_csv
from aeroframe.sources.mixed import load_mixed_folder
from aeroframe.sources.sqlite import read_sqlite_readings
from aeroframe.sources.tables import table_path


def test_doubled_quotes_stay_in_their_field(spark, scratch):
    with open(f"{scratch}/a.csv", "w") as file:
        file.write('Date,Site,PM2.5,PM10,NO2\n2024-01-01,"St ""A"", North",1,2,3\n')
    row = read_raw_csv(spark, scratch).first()
    assert (row["site_raw"], row["pm25_raw"], row["no2_raw"]) == ('St "A", North', "1", "3")


def test_missing_sqlite_path_is_an_error(spark, scratch):
    with pytest.raises(Exception, match="no local file or folder"):
        read_sqlite_readings(spark, f"{scratch}/nothing").count()


def test_mixed_folder_on_storage_that_only_spark_can_open(spark, scratch):
    """A mounted view of the scratch folder stands in for remote storage; its paths mean nothing to SQLite."""
    os.makedirs(f"{scratch}/deep")
    with open(f"{scratch}/a.csv", "w") as file:
        file.write("Date,Site,PM2.5\n2024-01-01,A,1\n")
    spark.sql("SELECT timestamp_ntz'2024-01-02' datetime, 'B' site, 2D pm25, 0D pm10, 0D no2").write.parquet(f"{scratch}/b")
    for i, name in enumerate(["deep/c.sqlite", "d.db"]):
        with sqlite3.connect(f"{scratch}/{name}") as con:
            con.execute("CREATE TABLE air_quality(datetime TEXT, site TEXT, pm25 REAL, pm10 REAL, no2 REAL)")
            con.execute(f"INSERT INTO air_quality VALUES ('2024-01-03 05:00:00', 'C{i}', {3 + i}, NULL, 0.5)")
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    conf.set("fs.viewfs.mounttable.remote.link./data", f"file://{scratch}")
    rows = load_mixed_folder(spark, "viewfs://remote/data").collect()
    assert sorted((r.site, r.pm25, r.datetime.day) for r in rows) == [("A", 1, 1), ("B", 2, 2), ("C0", 3, 3), ("C1", 4, 3)]
    one = read_sqlite_readings(spark, "viewfs://remote/data/d.db").collect()
    assert [(r.site, r.no2, r.pm10) for r in one] == [("C1", 0.5, None)]
    os.makedirs(f"{scratch}/deep/empty")
    assert read_sqlite_readings(spark, "viewfs://remote/data/deep/empty").count() == 0


def test_export_keeps_odd_names(spark, scratch):
    names = ["a\nb", "a\r\nb", "", None, " x ", 'q"q', "a,b", "\\", '"', "NULL"]
    rows = spark.createDataFrame(list(enumerate(names)), "n int, site string")
    export_csv(rows, f"{scratch}/export")
    back = read_export_csv(spark, f"{scratch}/export", rows.schema).collect()
    assert sorted((r.n, r.site) for r in back) == list(enumerate(names))


def test_columns_are_found_by_header_in_each_file(spark, scratch):
    files = {
        "a.csv": 'Date,Site,NO2,PM10,PM2.5\n2024-01-01,"two\nlines",1,2,3\n',
        "b.csv": "SO2,PM2.5,Site,Date\n9,4,B,2024-01-02\n8,5,C,2024-01-03\n",
        "empty.csv": "",
    }
    for name, text in files.items():
        with open(f"{scratch}/{name}", "w") as file:
            file.write(text)
    want = [("a.csv", "two\nlines", "3", "2", "1"), ("b.csv", "B", "4", None, None), ("b.csv", "C", "5", None, None)]
    columns = ["source_file", "site_raw", "pm25_raw", "pm10_raw", "no2_raw"]
    assert sorted(tuple(r) for r in read_raw_csv(spark, scratch).select(columns).collect()) == want
    streamed = ingest.stream_clean(spark, scratch, f"{scratch}/job", fmt="csv", max_files_per_trigger=1)
    assert sorted((r.site, r.pm25) for r in streamed.collect()) == [("B", 4.0), ("C", 5.0), ("two\nlines", 3.0)]


def test_columns_far_right_are_read(spark, scratch):
    others = ",".join(f"m{i}" for i in range(60))
    with open(f"{scratch}/a.csv", "w") as file:
        file.write(f"Date,Site,{others},PM2.5\n2024-01-01,A,{',' * 59},7\n")
    assert read_raw_csv(spark, scratch).first()["pm25_raw"] == "7"
    streamed = ingest.stream_clean(spark, scratch, f"{scratch}/job", fmt="csv", max_files_per_trigger=1)
    assert [r.pm25 for r in streamed.collect()] == [7.0]


def test_no_more_columns_are_read_than_files_have(spark, scratch):
    with open(f"{scratch}/a.csv", "w") as file:
        file.write('Date,Site,PM2.5,PM10,NO2,SO2\n2024-01-01,"A, B",1,2,3,4\n')
    raw = read_raw_csv(spark, scratch)
    plan = raw._jdf.queryExecution().optimizedPlan().toString()
    assert "field_6" in plan and "field_7" not in plan
    assert [(r.site_raw, r.no2_raw) for r in raw.collect()] == [("A, B", "3")]


def test_header_with_a_line_break_in_a_name(spark, scratch):
    others = ",".join(f"m{i}" for i in range(9))
    with open(f"{scratch}/a.csv", "w") as file:
        file.write(f'Date,Site,"two\nlines",{others},PM2.5\n2024-01-01,A,,{"," * 9}7\n')
    assert read_raw_csv(spark, scratch).first()["pm25_raw"] == "7"


def test_file_wider_than_a_stream_reads_is_an_error(spark, scratch):
    with open(f"{scratch}/a.csv", "w") as file:
        file.write(f"Date,Site,{','.join(f'm{i}' for i in range(300))},PM2.5\n")
    with pytest.raises(Exception, match="more than the 256 columns"):
        ingest.stream_clean(spark, scratch, f"{scratch}/job", fmt="csv", max_files_per_trigger=1).collect()


def test_file_without_a_site_column_is_an_error(spark, scratch):
    with open(f"{scratch}/a.csv", "w") as file:
        file.write("Date,PM2.5\n2024-01-01,3\n")
    with pytest.raises(Exception, match="has no column Site"):
        read_raw_csv(spark, scratch).collect()

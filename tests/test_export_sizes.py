"""Exported CSV files stay small enough for one task to read."""

import glob

from aeroframe.sources.csv_files import export_csv, read_export_csv


def _lines(folder):
    return sorted(sum(1 for _ in open(f)) for f in glob.glob(f"{folder}/*.csv"))


def test_a_long_export_is_split(spark, scratch):
    rows = spark.range(25).coalesce(1)
    export_csv(rows, f"{scratch}/export", file_rows=10)
    assert _lines(f"{scratch}/export") == [6, 11, 11]
    assert sorted(r["id"] for r in read_export_csv(spark, f"{scratch}/export", rows.schema).collect()) == list(range(25))

"""Large CSV files read in parts give the same rows as files read whole."""

import random

from aeroframe.sources.csv_files import read_raw_csv
from aeroframe.sources.split_csv import ends_inside


def test_open_quotes_are_followed():
    for line, outside, inside in [
        ("a,b", False, True), ('a,"b', True, False), ('"a",b', False, False), ('a"b,c', False, False),
        ('"a""b', True, False), ('x","y', True, True), ('""', False, True), ('"', True, False), ('"a"x,"', True, True),
    ]:
        assert (ends_inside(line, False), ends_inside(line, True)) == (outside, inside), line


def test_split_files_have_the_same_rows(spark, scratch):
    """Made-up exports with line breaks, quotes and commas in names, one longer than several blocks."""
    rng = random.Random(4)
    names = ["A", '"two\nlines"', '"say ""hi"", x"', 'B "old" site', '"\n\n"', '" "', "", '"' + "long, line\n" * 900 + '"']
    for f, (header, end) in enumerate([("Date,Site,PM2.5,PM10,NO2", "\n"), ("NO2,Site,SO2,Date", "\r\n"), ("Site,Date", "\n")]):
        rows = [header]
        for i in range(1500 if f < 2 else 2):
            name = names[7] if i == 700 else rng.choice(names[:7])
            rows.append(",".join(name if c == "Site" else f"2024-01-{i % 28 + 1:02}" if c == "Date" else str(i) for c in header.split(",")))
            if i % 97 == 0:
                rows += ["", header]
        with open(f"{scratch}/file {f}.csv", "w", newline="") as file:
            file.write(end.join(rows) + end * (f != 1))
    whole = sorted(map(str, read_raw_csv(spark, scratch).collect()))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        parts = read_raw_csv(spark, scratch, split_above=1000)
        assert parts.rdd.getNumPartitions() > 20
        assert sorted(map(str, parts.collect())) == whole
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert len(whole) > 3000

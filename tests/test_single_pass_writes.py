"""Cleaning and conversion read their input once."""

import os

from pyspark.sql import functions as F

from aeroframe.plans import common, ingest
from aeroframe.sources.checked_rows import checked_readings, checked_rejects, write_checked
from aeroframe.sources.parquet_files import read_monthly, write_monthly
from tests.support import assert_same_rows, spark_rows


def _reads(spark, rows, write):
    """How often ``write`` evaluates ``rows``, per row."""
    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    n = rows.count()
    write(rows.mapInArrow(count, rows.schema))
    return seen.value / n


def test_raw_rows_are_checked_in_one_pass(spark, sf0001, scratch):
    raw = common.raw_measurements(spark, sf0001)
    assert _reads(spark, raw, lambda rows: write_checked(rows, f"{scratch}/rows")) == 1
    assert_same_rows(*spark_rows(checked_readings(spark, f"{scratch}/rows")), *spark_rows(ingest.cleaning.clean_raw(raw)))
    rejects = checked_rejects(spark, f"{scratch}/rows")
    assert_same_rows(*spark_rows(rejects), *spark_rows(ingest.raw_reject_report(spark, sf0001)))
    write_checked(raw.limit(0), f"{scratch}/none")
    assert checked_readings(spark, f"{scratch}/none").count() == 0


def test_months_are_written_in_one_pass_and_large_ones_are_split(spark, scratch):
    """Nine tenths of these made-up readings fall into one month."""
    month = F.when(F.col("id") % 10 < 9, 0).otherwise(F.col("id") % 7 + 1)
    time = F.expr("timestamp_ntz'2024-01-15 00:00:00'") + F.make_ym_interval(F.lit(0), month.cast("int"))
    values = [F.rand(i).alias(c) for i, c in enumerate(("pm25", "pm10", "no2"))]
    readings = spark.range(0, 400_000, 1, 16).select(time.alias("datetime"), F.concat(F.lit("s"), F.col("id") % 50).alias("site"), *values)
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1m")
    try:
        assert _reads(spark, readings, lambda rows: write_monthly(rows, f"{scratch}/months")) == 1
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    files = {m: len([f for f in os.listdir(f"{scratch}/months/{m}") if f.endswith("parquet")]) for m in os.listdir(f"{scratch}/months") if "=" in m}
    # A small month may share the large one's partition, and is then split with it.
    assert len(files) == 8 and files["month=2024-01"] > 4 and sorted(files.values())[5] == 1
    assert read_monthly(spark, f"{scratch}/months").count() == 400_000

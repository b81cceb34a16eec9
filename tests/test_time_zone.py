"""Readings are wall-clock times without a zone: results must not depend on the session zone."""

import os

from aeroframe.plans import dashboard, feed, reports, rollups
from tests.support import assert_same_rows, spark_rows

JOBS = [
    dashboard.weekly_trend,
    dashboard.date_bounds,
    feed.feed_late_rows,
    feed.feed_backlog_report,
    reports.daily_exceedance_days,
    reports.rolling_24h_mean,
    reports.data_capture,
    rollups.series_downsample,
]


def test_results_do_not_depend_on_session_zone(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for job in JOBS:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
            utc = spark_rows(job(spark, data_dir))
            spark.conf.set("spark.sql.session.timeZone", "America/New_York")
            local = spark_rows(job(spark, data_dir))
            assert_same_rows(*utc, *local)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_wall_clock_differences_ignore_daylight_saving(spark):
    from pyspark.sql import functions as F

    from aeroframe.functions.columns import hours_since_epoch, micros_between

    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        df = spark.createDataFrame(
            [("2024-03-10 01:30:00", "2024-03-10 03:30:00.25"), ("2024-11-03 00:30:00", "2024-11-03 02:30:00")],
            "a string, b string",
        ).select(F.col("a").cast("timestamp_ntz").alias("a"), F.col("b").cast("timestamp_ntz").alias("b"))
        got = df.select(micros_between("a", "b"), hours_since_epoch("b") - hours_since_epoch("a")).collect()
        assert [tuple(r) for r in got] == [(7_200_250_000, 2), (7_200_000_000, 2)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)

"""Jobs over the stored daily rollup, plus sampled and downsampled chart data."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeroframe.operators import downsample, percentiles, rollup, sampling, selection, thresholds
from aeroframe.plans import common
from aeroframe.sources.storage import job_dir, read_table
from aeroframe.schema import MONTHLY_ROLLUP_SCHEMA, POLLUTANTS, check_pollutants


def build_daily_rollup(
    spark: SparkSession, data_dir: str, path: str, pollutants: Iterable[str] = POLLUTANTS
) -> DataFrame:
    """Write the daily rollup of the readings to ``path`` and read it back.

    The table is partitioned by ``month`` (``YYYY-MM`` of ``day``) and sorted
    by site and day inside each month, so day-range and site filters prune
    partitions and row groups.  Range partitioning on the same keys gives every
    task an equal, contiguous share, so a month is written by one or a few
    tasks whatever the skew between sites.
    """
    readings = common.readings(spark, data_dir, pollutants)
    daily = rollup.daily_rollup(selection.to_long(readings, check_pollutants(pollutants, readings)))
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (
        daily.withColumn("month", F.date_format("day", "yyyy-MM"))
        .repartitionByRange(n, "month", "site", "day")
        .sortWithinPartitions("month", "site", "day")
        .write.mode("errorifexists")
        .partitionBy("month")
        .parquet(path)
    )
    return read_daily_rollup(spark, path)


def read_daily_rollup(spark: SparkSession, path: str) -> DataFrame:
    """A stored daily rollup, with its ``month`` partition column."""
    return read_table(spark, path, MONTHLY_ROLLUP_SCHEMA)


def daily_rollup(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The stored daily rollup per site, pollutant and day."""
    path = f"{job_dir(spark, 'daily_rollup', out_dir)}/rollup"
    return build_daily_rollup(spark, data_dir, path).select(*rollup.ROLLUP_COLUMNS)


def _stored_or_built(
    spark: SparkSession, data_dir: str, job: str, rollup_path: str | None, pollutants: Iterable[str]
) -> DataFrame:
    if rollup_path:
        return read_daily_rollup(spark, rollup_path)
    return build_daily_rollup(spark, data_dir, f"{job_dir(spark, job)}/rollup", pollutants)


def pollutant_dashboard(
    spark: SparkSession,
    data_dir: str,
    pollutants: Iterable[str] = POLLUTANTS,
    sites: Iterable[str] = (),
    start: str | None = None,
    end: str | None = None,
    rollup_path: str | None = None,
) -> DataFrame:
    """Weekly figures with status bands beside each pollutant's overall figures, from the stored rollup.

    A further pollutant needs only its column in newly stored readings, its guideline and its bands.
    """
    daily = _stored_or_built(spark, data_dir, "pollutant_dashboard", rollup_path, pollutants)
    days, limits = rollup.select_days(daily, pollutants, sites, start, end), common.guidelines(spark, data_dir)
    weeks = rollup.weekly_trend_from_daily(days, limits)
    overall = rollup.kpis_from_daily(days, limits).select("pollutant", F.col("mean_value").alias("overall_mean"), "exceedance_weeks")
    rated = thresholds.classify(weeks, "mean_value", common.status_bands(spark, data_dir))
    return rated.join(overall, "pollutant").select(*weeks.columns, "status", "color", "overall_mean", "exceedance_weeks")


def build_daily_distributions(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    """Write the distribution of each site's daily values to ``path``, by month, and read it back."""
    daily = percentiles.daily_distributions(selection.to_long(common.readings(spark, data_dir)))
    daily = daily.withColumn("month", F.date_format("day", "yyyy-MM"))
    daily.hint("rebalance", "month").write.mode("errorifexists").partitionBy("month").parquet(path)
    return read_table(spark, path, daily.schema)


def period_percentiles(
    spark: SparkSession,
    data_dir: str,
    pollutants: Iterable[str] = POLLUTANTS,
    sites: Iterable[str] = (),
    start: str | None = None,
    end: str | None = None,
    summary_path: str | None = None,
) -> DataFrame:
    """Median, 90th and 98th percentile per pollutant and week, month and year, from a stored daily summary.

    Builds the summary first unless ``summary_path`` names a stored one.  All sites are pooled
    unless some are chosen.
    """
    if summary_path:
        schema = percentiles.daily_distributions(selection.to_long(common.readings(spark, data_dir))).schema
        daily = read_table(spark, summary_path, schema.add("month", "string"))
    else:
        daily = build_daily_distributions(spark, data_dir, f"{job_dir(spark, 'period_percentiles')}/summary")
    return percentiles.period_percentiles(rollup.select_days(daily, pollutants, sites, start, end))


def weekly_from_rollup(
    spark: SparkSession,
    data_dir: str,
    pollutants: Iterable[str] = POLLUTANTS,
    sites: Iterable[str] = common.SELECTED_SITES,
    start: str = common.YEAR_START,
    end: str = common.YEAR_END,
    rollup_path: str | None = None,
) -> DataFrame:
    """The weekly trend answered from the stored daily rollup instead of the readings.

    Builds the rollup first unless ``rollup_path`` names a stored one.
    """
    daily = _stored_or_built(spark, data_dir, "weekly_from_rollup", rollup_path, pollutants)
    days = rollup.select_days(daily, pollutants, sites, start, end)
    return rollup.weekly_trend_from_daily(days, common.guidelines(spark, data_dir)).orderBy(
        "pollutant", "week"
    )


def kpi_from_rollup(
    spark: SparkSession,
    data_dir: str,
    pollutants: Iterable[str] = POLLUTANTS,
    sites: Iterable[str] = common.SELECTED_SITES,
    start: str = common.YEAR_START,
    end: str = common.YEAR_END,
    rollup_path: str | None = None,
) -> DataFrame:
    """The KPI summary answered from the stored daily rollup instead of the readings."""
    daily = _stored_or_built(spark, data_dir, "kpi_from_rollup", rollup_path, pollutants)
    days = rollup.select_days(daily, pollutants, sites, start, end)
    k = rollup.kpis_from_daily(days, common.guidelines(spark, data_dir))
    return k.select("pollutant", "mean_value", "min_value", "max_value", "guideline", "exceedance_weeks")


def sampled_weekly_trend(
    spark: SparkSession,
    data_dir: str,
    fraction: float = 0.1,
    seed: int | None = 17,
    start: str = common.SPAN_START,
    end: str = common.SPAN_END,
) -> DataFrame:
    """Weekly pooled means estimated from a random sample of the readings, all sites."""
    long = selection.select_readings(common.readings(spark, data_dir), POLLUTANTS, (), start, end)
    return sampling.sampled_weekly_means(long, fraction, seed)


def series_downsample(spark: SparkSession, data_dir: str, bucket: str = "1 day") -> DataFrame:
    """Per-site reading series reduced to first, last, min and max points per bucket.

    Finding the points sorts the readings within each task, so pollutants are taken one by one: a task
    then holds one value per reading at a time instead of all of them.
    """
    readings = common.readings(spark, data_dir)
    series = (downsample.downsample_series(selection.to_long(readings, [p]), bucket) for p in POLLUTANTS)
    return reduce(DataFrame.unionByName, series)

"""Further reports over the readings: trends, typical weeks, status, capture and exceedance days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aeroframe.functions.columns import hours_since_epoch
from aeroframe.operators import forecast, rolling, selection, thresholds, weekly
from aeroframe.plans import common
from aeroframe.sources.storage import job_dir, read_table, write_table


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly pooled statistics per pollutant over the whole table, with exceedance flags.

    ``month`` is the first day of the calendar month.  For charts over long
    ranges, where weekly points are too dense.
    """
    long = selection.to_long(common.readings(spark, data_dir))
    parts = weekly.partial_stats(long, ["pollutant", F.trunc("datetime", "month").alias("month")])
    flagged = thresholds.flag_exceedances(weekly.with_mean(parts), common.guidelines(spark, data_dir))
    return flagged.select(
        "pollutant", "month", "mean_value", "min_value", "max_value", "n_readings",
        "guideline", "exceeds",
    ).orderBy("pollutant", "month")


def site_latest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest usable stored reading per site and pollutant, with its status band.

    Latest is the greatest reading time; among rows of that same time (repeats
    or corrections) the largest value is shown.  The maximum of a struct is an
    ordinary aggregate with a map-side partial step.
    """
    long = selection.to_long(common.readings(spark, data_dir))
    latest = long.groupBy("site", "pollutant").agg(F.max(F.struct("datetime", "value")).alias("_l"))
    out = latest.select("site", "pollutant", "_l.datetime", "_l.value")
    c = thresholds.classify(out, "value", common.status_bands(spark, data_dir))
    return c.select("site", "pollutant", "datetime", "value", "status", "color")


def data_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of the hours of each month with at least one usable reading, per site and pollutant.

    Counting distinct hours is a two-level aggregate (hour, then month), both
    with map-side partial steps; a site reporting many times an hour counts
    each hour once.  Months without any usable reading of a site are absent.
    """
    long = selection.to_long(common.readings(spark, data_dir))
    hours = long.select(
        "site", "pollutant",
        F.trunc("datetime", "month").alias("month"),
        F.to_date("datetime").alias("_day"),
        F.hour("datetime").alias("_hour"),
    ).distinct()
    per_month = hours.groupBy("site", "pollutant", "month").agg(F.count(F.lit(1)).alias("n_hours"))
    in_month = F.dayofmonth(F.last_day("month")) * 24
    return per_month.select(
        "site", "pollutant", "month", "n_hours",
        in_month.cast("long").alias("hours_in_month"),
        (F.col("n_hours") / in_month).alias("capture_rate"),
    )


def daily_exceedance_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site and pollutant: days with readings, and days whose mean exceeded the guideline.

    Health guidelines are commonly set on 24-hour means, so this counts days
    rather than weeks.  Daily means come from the same partial state as the
    daily rollup (total over count).
    """
    long = selection.to_long(common.readings(spark, data_dir))
    days = weekly.with_mean(
        weekly.partial_stats(long, ["site", "pollutant", F.to_date("datetime").alias("day")])
    )
    flagged = thresholds.flag_exceedances(days, common.guidelines(spark, data_dir))
    return flagged.groupBy("site", "pollutant").agg(
        F.count(F.lit(1)).alias("days_with_data"),
        F.count_if(F.col("exceeds")).alias("exceedance_days"),
        F.max("guideline").alias("guideline"),
    )


def rolling_24h_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site, pollutant and hour with readings: the mean over the 24 hours up to it.

    The window covers the hour itself and the 23 before it.  Readings are first
    reduced to hourly sums and counts (a map-side partial aggregate, so a busy
    site's readings never meet one by one).  A series of hours fits in a task,
    because its length is bounded by the time span, not by how busy the site is.
    """
    long = selection.to_long(common.readings(spark, data_dir))
    hour = F.window("datetime", "1 hour").start
    hourly = weekly.partial_stats(long, ["site", "pollutant", hour.alias("hour")])
    means = rolling.rolling_means(hourly, hours_since_epoch("hour"), 24)
    return means.withColumnsRenamed({"n_readings_window": "n_readings_24h", "mean_window": "mean_24h"})


def typical_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean per site, pollutant, weekday (1 for Monday) and hour, to show rush hours."""
    long = selection.to_long(common.readings(spark, data_dir))
    return long.groupBy(
        "site", "pollutant",
        (F.weekday("datetime") + 1).alias("weekday"), F.hour("datetime").alias("hour"),
    ).agg(F.avg("value").alias("mean_value"), F.count("value").alias("n_readings"))


def site_yearly_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change per year at each site: the median over equal calendar months of different years.

    Months are joined to later years' months of the same site, so a site adds
    a few pairs per year of its record, however many readings it has.
    """
    long = selection.to_long(common.readings(spark, data_dir))
    keys = ["site", "pollutant", F.month("datetime").alias("month"), F.year("datetime").alias("year")]
    months = weekly.with_mean(weekly.partial_stats(long, keys)).groupBy("site", "pollutant", "month").agg(
        F.collect_list(F.struct("year", "mean_value")).alias("years")
    )
    pairs = months.select("site", "pollutant", "years", F.explode("years").alias("a")).select(
        "site", "pollutant", "a", F.explode("years").alias("b")
    ).where("a.year < b.year")
    change = (F.col("b.mean_value") - F.col("a.mean_value")) / (F.col("b.year") - F.col("a.year"))
    return pairs.groupBy("site", "pollutant").agg(
        F.count("*").alias("n_pairs"), F.median(change).alias("change_per_year")
    )


def site_status_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of consecutive days in one status band, per site and pollutant.

    Within one status, a run's days minus their positions are the same date.
    The window runs over daily means, whose number is bounded by the time span.
    """
    long = selection.to_long(common.readings(spark, data_dir))
    days = weekly.with_mean(
        weekly.partial_stats(long, ["site", "pollutant", F.to_date("datetime").alias("day")])
    )
    banded = thresholds.classify(days, "mean_value", common.status_bands(spark, data_dir))
    keys = ["site", "pollutant", "status", "color"]
    position = F.row_number().over(Window.partitionBy(*keys).orderBy("day"))
    runs = banded.select(*keys, "day", F.date_sub("day", position).alias("run")).groupBy(*keys, "run").agg(
        F.min("day").alias("start_day"), F.max("day").alias("end_day"), F.count("*").alias("n_days")
    )
    return runs.select("site", "pollutant", "start_day", "end_day", "n_days", "status", "color")


def next_day_forecast(
    spark: SparkSession,
    data_dir: str,
    first_day: str = "2025-01-01",
    model: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Each site's daily means forecast from the days before, from ``first_day`` on.

    Values outside all status bands (below 0, 1000 and more) are left out.  The model learns from
    the days before ``first_day`` and is stored as ``model`` in the job folder; later
    forecasts can name that table as ``model`` instead of learning again.
    """
    long = selection.to_long(common.readings(spark, data_dir)).where("value >= 0 and value < 1000 and datetime is not null")
    means = weekly.with_mean(weekly.partial_stats(long, ["site", "pollutant", F.to_date("datetime").alias("day")]))
    folder, days = job_dir(spark, "next_day_forecast", out_dir), forecast.days_ahead(means)
    write_table(days, f"{folder}/days")
    days = read_table(spark, f"{folder}/days", days.schema)
    if model is None:
        model = f"{folder}/model"
        write_table(forecast.train_forecast(days.where(F.col("day") < F.lit(first_day).cast("date"))), model)
    return forecast.forecast(days, spark.read.parquet(model), first_day)

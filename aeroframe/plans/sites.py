"""Per-site jobs: comparisons, rankings, coverage and data quality of the readings table."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeroframe.operators import catalog, kpis, quality, ranking, selection, thresholds, weekly
from aeroframe.plans import common
from aeroframe.schema import POLLUTANTS
from aeroframe.sources.storage import stored_table


def _site_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    long = selection.to_long(common.readings(spark, data_dir))
    return weekly.with_mean(weekly.weekly_partials(long, by=["site"]))


def site_comparison(
    spark: SparkSession,
    data_dir: str,
    sites: Iterable[str] = (),
    start: str | dt.date | None = None,
    end: str | dt.date | None = None,
) -> DataFrame:
    """Weekly statistics per site and pollutant, with exceedance flags; by default of all readings."""
    long = selection.select_readings(common.readings(spark, data_dir), POLLUTANTS, sites, start, end)
    weeks = weekly.with_mean(weekly.weekly_partials(long, by=["site"]))
    w = thresholds.flag_exceedances(weeks, common.guidelines(spark, data_dir))
    return w.select("site", *weekly.WEEKLY_COLUMNS, "guideline", "exceeds")


def site_weekly_exceedances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weeks in which a single site's mean was strictly above the guideline."""
    w = thresholds.flag_exceedances(_site_weeks(spark, data_dir), common.guidelines(spark, data_dir))
    return w.where("exceeds").select(
        "site", "pollutant", "week", "mean_value", "n_readings", "guideline"
    )


def site_kpi_comparison(
    spark: SparkSession,
    data_dir: str,
    sites: Iterable[str] = (),
    start: str | dt.date | None = None,
    end: str | dt.date | None = None,
) -> DataFrame:
    """Overall figures per site and pollutant, with the site's exceedance weeks; by default of all readings."""
    long = selection.select_readings(common.readings(spark, data_dir), POLLUTANTS, sites, start, end)
    k = kpis.kpi_summary(long, common.guidelines(spark, data_dir), by=["site"])
    return k.select(
        "site", "pollutant", "mean_value", "min_value", "max_value", "n_readings",
        "guideline", "exceedance_weeks",
    )


def site_exceedance_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sites ranked per pollutant by weeks whose site mean exceeded the guideline.

    Rank 1 has the most exceedance weeks; ties go to the smaller site in binary
    order, NULL first.  Ranking runs over one row per site and pollutant, after
    all readings have been reduced, and is spread over tasks by range
    partitioning rather than sorting a pollutant's sites in one task.
    """
    w = thresholds.flag_exceedances(_site_weeks(spark, data_dir), common.guidelines(spark, data_dir))
    per_site = w.groupBy("pollutant", "site").agg(
        F.count(F.lit(1)).alias("weeks_with_data"),
        F.count_if(F.col("exceeds")).alias("exceedance_weeks"),
    )
    ranked = ranking.rank_rows(
        per_site, "pollutant", [F.desc("exceedance_weeks"), F.asc_nulls_first("site")]
    )
    return ranked.select("pollutant", "site", "weeks_with_data", "exceedance_weeks", "rank")


def site_date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coverage per site: first and last reading time and number of rows."""
    return catalog.site_date_bounds(common.readings(spark, data_dir))


def reading_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site and pollutant: missing, NaN, negative, out-of-range and usable values."""
    return quality.quality_profile(common.readings(spark, data_dir))


def duplicate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Site and time pairs occurring in more than one row, and whether values conflict."""
    return quality.duplicate_report(common.readings(spark, data_dir))


def dedupe_readings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The readings with exact repeats reduced to one copy, written as a table and read back."""
    deduped = quality.dedupe_exact(common.readings(spark, data_dir))
    return stored_table(spark, deduped, "dedupe_readings", out_dir)

"""The dashboard's own jobs: selection, weekly trend, KPIs, statuses and context.

The dashboard answers one question -- for a pollutant, some monitoring sites
and a date range, what were the weekly and overall concentrations, and how many
weeks averaged above the guideline? -- and these jobs answer it as tables, for
any number of pollutants at once.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeroframe.operators import catalog, kpis, report, selection, thresholds, weekly
from aeroframe.plans import common
from aeroframe.schema import POLLUTANTS

DateLike = str | dt.date


def _weekly_flagged(
    spark: SparkSession,
    data_dir: str,
    pollutants: Iterable[str],
    sites: Iterable[str],
    start: DateLike | None,
    end: DateLike | None,
    include_end_day: bool = True,
) -> DataFrame:
    long = selection.select_readings(
        common.readings(spark, data_dir, pollutants), pollutants, sites, start, end, include_end_day
    )
    flagged = thresholds.flag_exceedances(weekly.weekly_stats(long), common.guidelines(spark, data_dir))
    return flagged.select(*weekly.WEEKLY_COLUMNS, "guideline", "exceeds")


def weekly_trend(
    spark: SparkSession,
    data_dir: str,
    pollutant: str = "pm25",
    sites: Iterable[str] = common.SELECTED_SITES,
    start: DateLike = common.YEAR_START,
    end: DateLike = common.YEAR_END,
) -> DataFrame:
    """Weekly mean, min, max and count of one pollutant, pooled over the chosen sites.

    With the pollutant's guideline and an ``exceeds`` flag (mean strictly above
    the guideline), ordered by week.
    """
    return _weekly_flagged(spark, data_dir, [pollutant], sites, start, end).orderBy("week")


def weekly_end_day_excluded(
    spark: SparkSession,
    data_dir: str,
    pollutant: str = "pm25",
    sites: Iterable[str] = common.SELECTED_SITES,
    start: DateLike = common.YEAR_START,
    end: DateLike = common.YEAR_END,
) -> DataFrame:
    """Weekly statistics with the end day left out, midnight of the end day included.

    This is the other reading of a bare end date: rows before ``end`` 00:00.
    """
    long = selection.select_readings(
        common.readings(spark, data_dir, [pollutant]), [pollutant], sites, start, end, include_end_day=False
    )
    return weekly.weekly_stats(long).orderBy("week")


def weekly_all_pollutants(
    spark: SparkSession,
    data_dir: str,
    pollutants: Iterable[str] = POLLUTANTS,
    sites: Iterable[str] = (),
    start: DateLike = common.SPAN_START,
    end: DateLike = common.SPAN_END,
) -> DataFrame:
    """Weekly statistics of every pollutant in one scan; by default over all sites."""
    return _weekly_flagged(spark, data_dir, pollutants, sites, start, end).orderBy(
        "pollutant", "week"
    )


def exceedance_weeks(
    spark: SparkSession,
    data_dir: str,
    pollutants: Iterable[str] = POLLUTANTS,
    sites: Iterable[str] = (),
    start: DateLike = common.SPAN_START,
    end: DateLike = common.SPAN_END,
) -> DataFrame:
    """Weeks whose pooled mean is strictly above the pollutant's guideline."""
    flagged = _weekly_flagged(spark, data_dir, pollutants, sites, start, end)
    return flagged.where("exceeds").select("pollutant", "week", "mean_value").orderBy(
        "pollutant", "week"
    )


def _kpis(
    spark: SparkSession,
    data_dir: str,
    pollutants: Iterable[str],
    sites: Iterable[str],
    start: DateLike | None,
    end: DateLike | None,
) -> DataFrame:
    long = selection.select_readings(common.readings(spark, data_dir, pollutants), pollutants, sites, start, end)
    return kpis.kpi_summary(long, common.guidelines(spark, data_dir))


def kpi_summary(
    spark: SparkSession,
    data_dir: str,
    pollutants: Iterable[str] = POLLUTANTS,
    sites: Iterable[str] = common.SELECTED_SITES,
    start: DateLike = common.YEAR_START,
    end: DateLike = common.YEAR_END,
) -> DataFrame:
    """Overall mean, min and max per pollutant, with guideline and exceedance weeks."""
    return _kpis(spark, data_dir, pollutants, sites, start, end).select(*kpis.KPI_COLUMNS)


def kpi_labels(
    spark: SparkSession,
    data_dir: str,
    pollutants: Iterable[str] = POLLUTANTS,
    sites: Iterable[str] = common.SELECTED_SITES,
    start: DateLike = common.YEAR_START,
    end: DateLike = common.YEAR_END,
) -> DataFrame:
    """The KPI figures as display text with units."""
    return report.kpi_labels(_kpis(spark, data_dir, pollutants, sites, start, end))


def kpi_status(
    spark: SparkSession,
    data_dir: str,
    pollutants: Iterable[str] = POLLUTANTS,
    sites: Iterable[str] = common.SELECTED_SITES,
    start: DateLike = common.YEAR_START,
    end: DateLike = common.YEAR_END,
) -> DataFrame:
    """Status band of each pollutant's overall mean, with the band's edges."""
    k = _kpis(spark, data_dir, pollutants, sites, start, end)
    c = thresholds.classify(k, "mean_value", common.status_bands(spark, data_dir), keep_edges=True)
    return c.select("pollutant", "mean_value", "status", "color", "low", "high")


def pollutant_context(
    spark: SparkSession,
    data_dir: str,
    pollutants: Iterable[str] = POLLUTANTS,
    sites: Iterable[str] = common.SELECTED_SITES,
    start: DateLike = common.YEAR_START,
    end: DateLike = common.YEAR_END,
) -> DataFrame:
    """KPI rows joined with each pollutant's explanation, sources and impacts."""
    k = _kpis(spark, data_dir, pollutants, sites, start, end).select(*kpis.KPI_COLUMNS)
    return report.with_context(k, common.pollutant_notes(spark, data_dir))


def site_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct monitoring sites, sorted in binary order with NULL first."""
    return catalog.site_list(common.readings(spark, data_dir))


def default_site(
    spark: SparkSession, data_dir: str, preferred: str = common.PREFERRED_SITE
) -> DataFrame:
    """The site preselected on opening: the preferred one if present, else the first."""
    return catalog.default_site(common.readings(spark, data_dir), preferred)


def date_bounds(
    spark: SparkSession, data_dir: str, floor: DateLike | None = catalog.DEFAULT_FLOOR
) -> DataFrame:
    """Earliest and latest dates offered for selection, the earliest floored."""
    return catalog.date_bounds(common.readings(spark, data_dir), floor)


def select_readings(
    spark: SparkSession,
    data_dir: str,
    pollutants: Iterable[str] = POLLUTANTS,
    sites: Iterable[str] = common.SELECTED_SITES,
    start: DateLike = common.YEAR_START,
    end: DateLike = common.YEAR_END,
    include_end_day: bool = True,
) -> DataFrame:
    """Readings of the chosen pollutants, sites and dates in long form."""
    return selection.select_readings(
        common.readings(spark, data_dir, pollutants), pollutants, sites, start, end, include_end_day
    )


def dashboard_first_view(
    spark: SparkSession,
    data_dir: str,
    preferred: str = "Varrowind Central Supersite",
    floor: DateLike | None = catalog.DEFAULT_FLOOR,
    pollutants: Iterable[str] = POLLUTANTS,
) -> DataFrame:
    """What the dashboard shows on opening, for every pollutant.

    The default site and the offered range are found first, in one aggregate
    scan whose single row comes back to the driver; they then become literal
    filters of the weekly query, so the site and time predicates reach the scan.
    """
    readings = common.readings(spark, data_dir)
    opening = catalog.opening_view(readings, preferred, floor).collect()
    schema = (
        "site string, pollutant string, week date, mean_value double, min_value double, "
        "max_value double, n_readings bigint, guideline double, exceeds boolean"
    )
    if not opening or opening[0]["site"] is None or opening[0]["min_date"] is None:
        # No rows, or the default site is NULL, which no site filter can match.
        return spark.createDataFrame([], schema)
    site, first, last = opening[0]["site"], opening[0]["min_date"], opening[0]["max_date"]
    flagged = _weekly_flagged(spark, data_dir, pollutants, [site], first, last)
    return flagged.select(F.lit(site).alias("site"), *flagged.columns).orderBy("pollutant", "week")


def trend_series(
    spark: SparkSession,
    data_dir: str,
    pollutants: Iterable[str] = POLLUTANTS,
    sites: Iterable[str] = (),
    start: DateLike = common.SPAN_START,
    end: DateLike = common.SPAN_END,
) -> DataFrame:
    """Chart series of the weekly trend: mean, max, min, guideline and exceedance points."""
    return report.trend_series(_weekly_flagged(spark, data_dir, pollutants, sites, start, end))


def weekly_status(
    spark: SparkSession,
    data_dir: str,
    pollutants: Iterable[str] = POLLUTANTS,
    sites: Iterable[str] = (),
    start: DateLike = common.SPAN_START,
    end: DateLike = common.SPAN_END,
) -> DataFrame:
    """Status band of each pooled weekly mean, for colouring trend points."""
    long = selection.select_readings(common.readings(spark, data_dir, pollutants), pollutants, sites, start, end)
    w = weekly.weekly_stats(long)
    c = thresholds.classify(w, "mean_value", common.status_bands(spark, data_dir))
    return c.select("pollutant", "week", "mean_value", "status", "color")


def reading_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading of every pollutant with its status band and colour.

    Three rows per input row; NULL and NaN values are kept and are ``Unknown``.
    """
    r = common.readings(spark, data_dir)
    long = r.unpivot(["datetime", "site"], list(POLLUTANTS), "pollutant", "value")
    c = thresholds.classify(long, "value", common.status_bands(spark, data_dir))
    return c.select("datetime", "site", "pollutant", "value", "status", "color")


def status_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many usable readings of each pollutant fall in each status band."""
    long = selection.to_long(common.readings(spark, data_dir))
    c = thresholds.classify(long, "value", common.status_bands(spark, data_dir))
    return report.status_distribution(c).orderBy("pollutant", "status")

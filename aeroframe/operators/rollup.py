"""The stored daily rollup and the weekly and overall figures answered from it.

A daily rollup holds sum, count, min and max per site, pollutant and day.
Dashboard filters are whole days and sites, so any selection of days and sites
can be answered exactly from it: totals and counts add, extremes combine.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeroframe.functions.columns import to_date_value
from aeroframe.operators.kpis import kpis_from_weekly
from aeroframe.operators.thresholds import flag_exceedances
from aeroframe.operators.weekly import merge_partials, partial_stats, with_mean

ROLLUP_COLUMNS = ("site", "pollutant", "day", "total_value", "n_readings", "min_value", "max_value")


def daily_rollup(long: DataFrame) -> DataFrame:
    """Sum, count, min and max of usable long-form readings per site, pollutant and day."""
    parts = partial_stats(long, ["site", "pollutant", F.to_date("datetime").alias("day")])
    return parts.select(*ROLLUP_COLUMNS)


def merge_rollups(*rollups: DataFrame) -> DataFrame:
    """Combine rollups of disjoint reading sets into one, per site, pollutant and day."""
    union = rollups[0]
    for r in rollups[1:]:
        union = union.unionByName(r)
    return merge_partials(union, ["site", "pollutant", "day"]).select(*ROLLUP_COLUMNS)


def select_days(
    rollup: DataFrame,
    pollutants: Iterable[str] | None = None,
    sites: Iterable[str] = (),
    start: str | dt.date | None = None,
    end: str | dt.date | None = None,
    include_end_day: bool = True,
) -> DataFrame:
    """Rollup rows of the chosen pollutants, sites and whole days.

    When the rollup carries its ``month`` partition column, the day bounds are
    also stated on it, so whole months outside the range are never read.
    """
    df = rollup
    has_month = "month" in rollup.columns
    if pollutants is not None:
        df = df.where(F.col("pollutant").isin(list(pollutants)))
    site_list = list(sites or ())
    if site_list:
        df = df.where(F.col("site").isin(site_list))
    if start is not None:
        first = to_date_value(start)
        df = df.where(F.col("day") >= F.lit(first))
        if has_month:
            df = df.where(F.col("month") >= F.lit(first.strftime("%Y-%m")))
    if end is not None:
        last = to_date_value(end)
        df = df.where(F.col("day") <= F.lit(last) if include_end_day else F.col("day") < F.lit(last))
        if has_month:
            df = df.where(F.col("month") <= F.lit(last.strftime("%Y-%m")))
    return df


def weekly_from_daily(rollup: DataFrame, by: Iterable[str] = ()) -> DataFrame:
    """Weekly partial states (total, count, min, max) from daily rows."""
    return merge_partials(rollup, [*by, "pollutant", F.trunc("day", "week").alias("week")])


def weekly_trend_from_daily(rollup: DataFrame, guidelines: DataFrame) -> DataFrame:
    """Pooled weekly statistics with guideline and exceedance flag, from a daily rollup."""
    w = with_mean(weekly_from_daily(rollup))
    return flag_exceedances(w, guidelines).select(
        "pollutant", "week", "mean_value", "min_value", "max_value", "n_readings",
        "guideline", "exceeds",
    )


def kpis_from_daily(rollup: DataFrame, guidelines: DataFrame, by: Iterable[str] = ()) -> DataFrame:
    """Overall figures per pollutant (and ``by`` keys) from a daily rollup."""
    by = list(by)
    return kpis_from_weekly(weekly_from_daily(rollup, by), guidelines, by)

"""Selecting readings by pollutant, site and date, in long form."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeroframe.functions.columns import day_start, to_date_value, usable
from aeroframe.schema import POLLUTANTS, check_pollutants

LONG_COLUMNS = ("datetime", "site", "pollutant", "value")


def time_range(
    start: str | dt.date | None = None,
    end: str | dt.date | None = None,
    include_end_day: bool = True,
    column: str = "datetime",
) -> Column | None:
    """Condition for whole-day bounds on ``column``.

    The lower bound is ``start`` at midnight.  The upper bound is exclusive:
    the day after ``end`` when the end day is included, else ``end`` at
    midnight, so readings on the end day -- midnight included -- are dropped.
    """
    cond = None
    if start is not None:
        cond = F.col(column) >= day_start(start)
    if end is not None:
        last = to_date_value(end)
        upper = last + dt.timedelta(days=1) if include_end_day else last
        c = F.col(column) < day_start(upper)
        cond = c if cond is None else cond & c
    return cond


def filter_readings(
    readings: DataFrame,
    sites: Iterable[str] = (),
    start: str | dt.date | None = None,
    end: str | dt.date | None = None,
    include_end_day: bool = True,
) -> DataFrame:
    """Rows of the wide table inside the date range and at the listed sites.

    Sites match exactly (case, blanks and accents count) and a NULL site never
    matches.  An empty site list means every row, so the site predicate is left
    out rather than written as an always-false ``IN ()``.
    """
    df = readings
    cond = time_range(start, end, include_end_day)
    if cond is not None:
        df = df.where(cond)
    site_list = list(sites or ())
    if site_list:
        df = df.where(F.col("site").isin(site_list))
    return df


def to_long(readings: DataFrame, pollutants: Iterable[str] = POLLUTANTS) -> DataFrame:
    """Wide readings to ``datetime, site, pollutant, value`` with unusable values dropped.

    Only the requested measure columns are unpivoted, so the scan reads only
    those columns.  NULL and NaN values are dropped here, before any aggregate:
    NaN would otherwise spoil averages and maxima.
    """
    names = check_pollutants(pollutants, readings)
    long = readings.unpivot(["datetime", "site"], list(names), "pollutant", "value")
    return long.where(usable("value"))


def select_readings(
    readings: DataFrame,
    pollutants: str | Iterable[str] = POLLUTANTS,
    sites: Iterable[str] = (),
    start: str | dt.date | None = None,
    end: str | dt.date | None = None,
    include_end_day: bool = True,
) -> DataFrame:
    """Readings of the chosen pollutants, sites and dates in long form.

    One row per selected input row and pollutant whose value is neither NULL nor
    NaN; repeated input rows give repeated output rows, and negatives and
    sentinel values are kept.
    """
    names = check_pollutants(pollutants, readings)
    wide = filter_readings(readings, sites, start, end, include_end_day)
    return to_long(wide.select("datetime", "site", *names), names)

"""What the dashboard offers for selection: sites, default site, date range."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeroframe.functions.columns import to_date_value

DEFAULT_FLOOR = dt.date(2024, 1, 1)


def site_list(readings: DataFrame) -> DataFrame:
    """Distinct sites, compared exactly, ascending in binary order with NULL first."""
    return readings.select("site").distinct().orderBy(F.asc_nulls_first("site"))


def site_summary(readings: DataFrame, preferred: str | None) -> DataFrame:
    """One aggregate row describing the site column and the time span.

    ``has_preferred``, ``has_null_site``, ``first_site`` (smallest non-NULL
    site), ``n_rows``, ``first_time`` and ``last_time``.  One scan with a global
    partial aggregate: each task ships a single row.
    """
    site = F.col("site")
    return readings.agg(
        F.coalesce(F.max(site == F.lit(preferred)), F.lit(False)).alias("has_preferred"),
        F.coalesce(F.max(site.isNull()), F.lit(False)).alias("has_null_site"),
        F.min(site).alias("first_site"),
        F.count(F.lit(1)).alias("n_rows"),
        F.min("datetime").alias("first_time"),
        F.max("datetime").alias("last_time"),
    )


def _default_site_column(preferred: str | None) -> F.Column:
    return (
        F.when(F.col("has_preferred"), F.lit(preferred))
        .when(F.col("has_null_site"), F.lit(None).cast("string"))
        .otherwise(F.col("first_site"))
    )


def default_site(readings: DataFrame, preferred: str | None = "Birmingham") -> DataFrame:
    """The preferred site if some row has exactly that site, else the first listed site.

    The first listed site follows ``site_list``'s order, so a NULL site wins
    when present.  An empty table gives no row.
    """
    s = site_summary(readings, preferred)
    return s.where(F.col("n_rows") > 0).select(_default_site_column(preferred).alias("site"))


def _bounds_columns(floor: dt.date | None) -> list[F.Column]:
    first = F.to_date("first_time")
    if floor is not None:
        first = F.when(first.isNotNull(), F.greatest(first, F.lit(floor)))
    return [first.alias("min_date"), F.to_date("last_time").alias("max_date")]


def date_bounds(readings: DataFrame, floor: str | dt.date | None = DEFAULT_FLOOR) -> DataFrame:
    """Earliest and latest dates on offer, the earliest raised to ``floor``.

    Exactly one row.  If ``floor`` is after the latest date the pair comes back
    inverted, as it is; with no readings both are NULL (``greatest`` would
    otherwise invent the floor).
    """
    s = readings.agg(F.min("datetime").alias("first_time"), F.max("datetime").alias("last_time"))
    return s.select(*_bounds_columns(to_date_value(floor)))


def opening_view(
    readings: DataFrame, preferred: str | None, floor: str | dt.date | None = DEFAULT_FLOOR
) -> DataFrame:
    """Default site and offered date range in one scan: ``site, min_date, max_date``."""
    s = site_summary(readings, preferred)
    return s.where(F.col("n_rows") > 0).select(
        _default_site_column(preferred).alias("site"), *_bounds_columns(to_date_value(floor))
    )


def site_date_bounds(readings: DataFrame) -> DataFrame:
    """Per site: first and last reading time and number of rows (repeats included)."""
    return readings.groupBy("site").agg(
        F.min("datetime").alias("first_reading"),
        F.max("datetime").alias("last_reading"),
        F.count(F.lit(1)).alias("n_rows"),
    )

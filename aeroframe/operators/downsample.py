"""Downsampling long reading series to a few points per time bucket for charts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def downsample_series(long: DataFrame, bucket: str = "1 day") -> DataFrame:
    """Per site, pollutant and time bucket: the points a line chart needs.

    For each bucket of width ``bucket`` (any interval ``window`` accepts, such
    as ``'6 hours'`` or ``'1 day'``; buckets are aligned to midnight) it keeps
    the first and last readings and the minimum and maximum, which preserve the
    visual shape of the series, each with its time, plus the mean and count.
    Of equal extremes the minimum is the earliest and the maximum the latest; of
    readings at one time the first is the smallest and the last the largest.  All are built-in
    aggregates with a map-side partial step, so a busy site is reduced inside
    each task; at most four points per bucket remain.
    """
    b = F.window("datetime", bucket)
    points = long.groupBy("site", "pollutant", b.start.alias("bucket_start")).agg(
        F.count("value").alias("n_readings"),
        F.avg("value").alias("mean_value"),
        F.min(F.struct("value", "datetime")).alias("min"),
        F.max(F.struct("value", "datetime")).alias("max"),
        F.min(F.struct("datetime", "value")).alias("first"),
        F.max(F.struct("datetime", "value")).alias("last"),
    )
    return points.select(
        "site", "pollutant", "bucket_start", "n_readings", "mean_value",
        *[F.col(f"{p}.{f}").alias(f"{p}_{name}") for p in ("min", "max", "first", "last")
          for f, name in (("datetime", "time"), ("value", "value"))],
    )

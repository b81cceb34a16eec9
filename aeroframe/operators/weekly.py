"""Weekly statistics of long-form readings.

Weeks run Monday to Sunday and are labelled by their Monday.  Every grouping
here is a hash aggregate with a map-side partial step, so a site holding a
large share of the rows is reduced inside each task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeroframe.functions.columns import week_start

WEEKLY_COLUMNS = ("pollutant", "week", "mean_value", "min_value", "max_value", "n_readings")


def partial_stats(long: DataFrame, keys: Sequence[str | F.Column]) -> DataFrame:
    """Sum, count, min and max of ``value`` per group: the mergeable partial state."""
    return long.groupBy(*keys).agg(
        F.sum("value").alias("total_value"),
        F.count("value").alias("n_readings"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )


def weekly_partials(long: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per pollutant, optional extra keys and week: total, count, min and max."""
    return partial_stats(long, [*by, "pollutant", week_start("datetime").alias("week")])


def with_mean(partials: DataFrame) -> DataFrame:
    """Add ``mean_value`` as total over count -- never a mean of means."""
    return partials.withColumn("mean_value", F.col("total_value") / F.col("n_readings"))


def weekly_stats(long: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Weekly mean, min, max and count, pooled across everything not in ``by``."""
    weekly = with_mean(weekly_partials(long, by))
    return weekly.select(*by, *WEEKLY_COLUMNS)


def merge_partials(partials: DataFrame, keys: Sequence[str | F.Column]) -> DataFrame:
    """Combine partial states (for example daily ones) to coarser groups."""
    return partials.groupBy(*keys).agg(
        F.sum("total_value").alias("total_value"),
        F.sum("n_readings").alias("n_readings"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
    )

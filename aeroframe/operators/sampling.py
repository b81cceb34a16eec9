"""Estimates from a random sample of readings, for fast charts over very large tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeroframe.functions.columns import week_start


def sampled_weekly_means(long: DataFrame, fraction: float = 0.1, seed: int | None = 17) -> DataFrame:
    """Weekly pooled mean estimated from a Bernoulli sample of readings.

    Every long-form reading (one pollutant value of one row) enters the sample
    independently with probability ``fraction``; the sample is a per-row filter
    inside the scan's generated code, so only sampled rows reach the shuffle.
    Columns: ``pollutant, week, mean_estimate, n_sampled``.
    """
    if not 0.0 < fraction <= 1.0:
        raise ValueError("fraction must be in (0, 1]")
    sample = long.sample(withReplacement=False, fraction=fraction, seed=seed)
    return sample.groupBy("pollutant", week_start("datetime").alias("week")).agg(
        F.avg("value").alias("mean_estimate"), F.count("value").alias("n_sampled")
    )

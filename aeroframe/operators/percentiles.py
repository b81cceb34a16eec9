"""Percentiles of readings over any sites and period, from a stored daily summary.

The summary holds a quantile sketch (KLL) per site, pollutant and day.  Sketches merge, so weeks,
months and years of any choice of sites are answered from it without the readings.  A merged
sketch of up to about ``ACCURACY`` values is exact; larger ones misplace a percentile by about
0.2% of the values, well below the 1% that reports allow.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ACCURACY = 1600
PERIODS = ("week", "month", "year")
SHARES = {"p50": 0.5, "p90": 0.9, "p98": 0.98}


def daily_distributions(long: DataFrame) -> DataFrame:
    """Per site, pollutant and day: ``n_readings`` and ``sketch`` of the usable long-form readings."""
    values = F.kll_sketch_agg_double("value", F.lit(ACCURACY)).alias("sketch")
    return long.groupBy("site", "pollutant", F.to_date("datetime").alias("day")).agg(F.count("value").alias("n_readings"), values)


def period_percentiles(daily: DataFrame, shares: Mapping[str, float] = SHARES) -> DataFrame:
    """Count and percentiles per pollutant and calendar week, month and year, all sites of ``daily`` pooled."""
    starts = [F.struct(F.lit(p).alias("period"), F.trunc("day", p).alias("start_day")) for p in PERIODS]
    periods = daily.select("pollutant", "n_readings", "sketch", F.inline(F.array(*starts)))
    merged = periods.groupBy("pollutant", "period", "start_day").agg(
        F.sum("n_readings").alias("n_readings"), F.kll_merge_agg_double("sketch", F.lit(ACCURACY)).alias("sketch")
    )
    found = [F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(name) for name, q in shares.items()]
    return merged.select("pollutant", "period", "start_day", "n_readings", *found)

"""Overall figures of a selection: mean, min, max and exceedance weeks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeroframe.operators.thresholds import exceeds, with_guideline
from aeroframe.operators.weekly import weekly_partials

KPI_COLUMNS = (
    "pollutant",
    "mean_value",
    "min_value",
    "max_value",
    "guideline",
    "exceedance_weeks",
)


def kpis_from_weekly(weekly: DataFrame, guidelines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Overall figures from weekly partial states (``total_value``, ``n_readings``, ...).

    The mean is the sum of totals over the sum of counts, so it is the mean of
    the readings, not of the weekly means.  ``exceedance_weeks`` counts weeks
    whose own mean is strictly above the guideline.  Groups come from the
    partial rows, so a pollutant without readings has no row at all.
    """
    w = with_guideline(weekly, guidelines).withColumn(
        "_exceeds", exceeds(F.col("total_value") / F.col("n_readings"))
    )
    out = w.groupBy(*by, "pollutant").agg(
        (F.sum("total_value") / F.sum("n_readings")).alias("mean_value"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
        F.sum("n_readings").alias("n_readings"),
        F.max("guideline").alias("guideline"),
        F.count_if(F.col("_exceeds")).alias("exceedance_weeks"),
    )
    return out


def kpi_summary(long: DataFrame, guidelines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """KPI row per pollutant (and ``by`` keys) of long-form readings.

    One scan: readings are reduced to weekly partials, which are then combined
    per pollutant.  Columns: ``*by, pollutant, mean_value, min_value,
    max_value, n_readings, guideline, exceedance_weeks``.
    """
    return kpis_from_weekly(weekly_partials(long, by), guidelines, by)

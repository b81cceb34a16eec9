"""Report tables built from weekly and overall figures: labels, chart series, context."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeroframe.functions.labels import concentration_text, guideline_text

SERIES_COLUMNS = {
    "mean": "mean_value",
    "max": "max_value",
    "min": "min_value",
    "guideline": "guideline",
    "exceedance": "_exceedance",
}


def kpi_labels(kpis: DataFrame) -> DataFrame:
    """KPI figures as display text.

    ``label`` is the upper-cased key (``pm25`` gives ``PM25``); means and
    extremes carry one decimal and the unit; the guideline is a whole number,
    also written as a threshold ``> 15 µg/m³``.
    """
    return kpis.select(
        "pollutant",
        F.upper("pollutant").alias("label"),
        concentration_text("mean_value").alias("mean_text"),
        concentration_text("min_value").alias("min_text"),
        concentration_text("max_value").alias("max_text"),
        guideline_text("guideline").alias("guideline_text"),
        F.concat(F.lit("> "), guideline_text("guideline")).alias("threshold_text"),
        "exceedance_weeks",
    )


def trend_series(flagged_weekly: DataFrame) -> DataFrame:
    """Chart points per pollutant and week: ``pollutant, week, series, value``.

    Series ``mean``, ``max``, ``min`` and ``guideline`` for every week, and
    ``exceedance`` (the weekly mean) only for weeks flagged as exceeding.
    Points without a value are dropped, so ``value`` is never NULL.
    """
    w = flagged_weekly.withColumn(
        "_exceedance", F.when(F.col("exceeds"), F.col("mean_value"))
    ).select("pollutant", "week", *[F.col(c).alias(s) for s, c in SERIES_COLUMNS.items()])
    long = w.unpivot(["pollutant", "week"], list(SERIES_COLUMNS), "series", "value")
    return long.where(F.col("value").isNotNull())


def with_context(kpis: DataFrame, notes: DataFrame) -> DataFrame:
    """KPI rows repeated once per note of their pollutant.

    A pollutant with figures but no notes keeps one row with NULL note columns;
    notes of pollutants without figures add nothing.  The note table is a
    lookup joined on ``pollutant`` only, so the result is flat scalars.
    """
    n = notes.select("pollutant", "kind", "position", "title", "detail")
    return kpis.join(n, "pollutant", "left")


def status_distribution(classified: DataFrame) -> DataFrame:
    """Readings per pollutant and status, with each status's share of the pollutant."""
    counts = classified.groupBy("pollutant", "status").agg(F.count(F.lit(1)).alias("n_readings"))
    per_pollutant = counts.groupBy("pollutant").agg(F.sum("n_readings").alias("_n_total"))
    return (
        counts.join(per_pollutant, "pollutant")
        .withColumn("share", F.col("n_readings") / F.col("_n_total"))
        .select("pollutant", "status", "n_readings", "share")
    )


def context_lists(notes: DataFrame) -> DataFrame:
    """Per pollutant, its notes as ordered lists: ``explain``, ``sources``, ``impacts``.

    Each list holds ``struct(position, title, detail)`` sorted by position.  The
    note table is a small lookup (a few entries per pollutant), so gathering a
    pollutant's notes into one row is bounded.
    """
    note = F.struct("position", "title", "detail")

    def kind(k: str) -> F.Column:
        return F.sort_array(F.collect_list(F.when(F.col("kind") == k, note)))

    return notes.groupBy("pollutant").agg(
        kind("explain").alias("explain"),
        kind("source").alias("sources"),
        kind("impact").alias("impacts"),
    )


def with_context_lists(kpis: DataFrame, notes: DataFrame) -> DataFrame:
    """KPI rows with their pollutant's notes attached as ordered lists (empty lists if none)."""
    lists = context_lists(notes)
    out = kpis.join(lists, "pollutant", "left")
    empty = F.array().cast("array<struct<position:int,title:string,detail:string>>")
    for c in ("explain", "sources", "impacts"):
        out = out.withColumn(c, F.coalesce(F.col(c), empty))
    return out

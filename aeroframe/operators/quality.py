"""Data-quality reports over the wide readings table: value classes, repeats, copies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeroframe.schema import POLLUTANTS, READING_COLUMNS

# Classes of a stored measure, in the order they are tested.  NaN compares
# above every number in Spark, so it must be classed before the range tests.
VALUE_CLASSES = ("null", "nan", "negative", "high", "valid")
HIGH_FROM = 1000.0


def value_class(value: str = "value", high_from: float = HIGH_FROM) -> F.Column:
    v = F.col(value)
    return (
        F.when(v.isNull(), "null")
        .when(F.isnan(v), "nan")
        .when(v < 0, "negative")
        .when(v >= high_from, "high")
        .otherwise("valid")
    )


def quality_profile(readings: DataFrame, high_from: float = HIGH_FROM) -> DataFrame:
    """Per site and pollutant: rows, and how many values are NULL, NaN, negative, high or valid.

    Each value falls in exactly one class, so the five counts add up to
    ``n_rows``.  One scan; the unpivot and the class expression stay in
    generated code and the grouping has a map-side partial step.
    """
    long = readings.unpivot(["site"], list(POLLUTANTS), "pollutant", "value")
    cls = value_class("value", high_from)
    return long.groupBy("site", "pollutant").agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.count_if(cls == c).alias(f"n_{c}") for c in VALUE_CLASSES],
    )


def duplicate_report(readings: DataFrame) -> DataFrame:
    """Site and time pairs held by more than one row, and whether their values conflict.

    ``n_versions`` counts distinct ``(pm25, pm10, no2)`` triples, NULL equal to
    NULL and NaN equal to NaN (Spark normalises NaN in grouping keys).  The
    first level groups whole rows, so exact copies -- however many -- are
    collapsed by the map-side partial aggregate before anything is shuffled;
    the second level counts versions per site and time.
    """
    versions = readings.groupBy("site", "datetime", "pm25", "pm10", "no2").agg(
        F.count(F.lit(1)).alias("_n")
    )
    pairs = versions.groupBy("site", "datetime").agg(
        F.sum("_n").alias("n_rows"), F.count(F.lit(1)).alias("n_versions")
    )
    return pairs.where(F.col("n_rows") > 1).withColumn("conflicting", F.col("n_versions") > 1)


def dedupe_exact(readings: DataFrame) -> DataFrame:
    """One copy of each set of exactly repeated rows; differing rows are all kept."""
    return readings.select(*READING_COLUMNS).distinct()

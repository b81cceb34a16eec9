"""Guidelines, exceedance flags and status bands.

Lookups are ordinary DataFrames that callers may replace.  They are joined
without a broadcast hint: Spark's planner broadcasts a side only when its size
estimate is below ``spark.sql.autoBroadcastJoinThreshold`` (and AQE re-checks
the measured size at run time), and falls back to a shuffle join beyond it.
The bundled lookups are a few hundred bytes, so in practice they are broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeroframe.schema import UNKNOWN_COLOR, UNKNOWN_STATUS


def with_guideline(df: DataFrame, guidelines: DataFrame) -> DataFrame:
    """Attach each row's pollutant guideline (NULL when the pollutant has none)."""
    return df.join(guidelines.select("pollutant", "guideline"), "pollutant", "left")


def exceeds(mean: str | Column = "mean_value", guideline: str | Column = "guideline") -> Column:
    """True when the unrounded mean is strictly above the guideline."""
    m = F.col(mean) if isinstance(mean, str) else mean
    g = F.col(guideline) if isinstance(guideline, str) else guideline
    return m > g


def flag_exceedances(weekly: DataFrame, guidelines: DataFrame) -> DataFrame:
    """Weekly rows with ``guideline`` and ``exceeds`` added."""
    return with_guideline(weekly, guidelines).withColumn("exceeds", exceeds())


def checked_bands(bands: DataFrame) -> DataFrame:
    """The band table with exact repeats removed, after rejecting overlaps.

    Two bands of one pollutant overlap when each starts before the other ends.
    Overlapping bands would give a value two statuses and duplicate rows in a
    classification, so they raise ``ValueError``.  The check is one small job
    over the lookup; it returns at most one row to the driver.
    """
    b = bands.select("pollutant", "low", "high", "status", "color").distinct()
    a = b.alias("a")
    c = b.alias("c")
    clash = a.join(
        c,
        (F.col("a.pollutant") == F.col("c.pollutant"))
        & (F.col("a.low") < F.col("c.high"))
        & (F.col("c.low") < F.col("a.high"))
        & ~(
            (F.col("a.low") == F.col("c.low"))
            & (F.col("a.high") == F.col("c.high"))
            & (F.col("a.status") == F.col("c.status"))
            & (F.col("a.color") == F.col("c.color"))
        ),
    ).select("a.pollutant", "a.status", "c.status")
    found = clash.limit(1).collect()
    if found:
        p, s1, s2 = found[0]
        raise ValueError(f"status bands of {p!r} overlap: {s1!r} and {s2!r}")
    return b


def classify(
    df: DataFrame,
    value: str,
    bands: DataFrame,
    keep_edges: bool = False,
) -> DataFrame:
    """Add ``status`` and ``color`` of the band with ``low <= value < high``.

    The band is looked up for the row's ``pollutant``.  Values in no band --
    NULL, NaN, negatives, 1000 and more with the bundled bands -- get
    ``Unknown`` and its grey.  The join is a left equi-join on pollutant with the
    range as a join condition, so every input row appears exactly once.
    With ``keep_edges`` the band's ``low`` and ``high`` are kept too (NULL for
    ``Unknown``).
    """
    b = checked_bands(bands).select(
        F.col("pollutant").alias("_band_pollutant"),
        F.col("low").alias("_low"),
        F.col("high").alias("_high"),
        F.col("status").alias("_status"),
        F.col("color").alias("_color"),
    )
    v = F.col(value)
    cond = (
        (F.col("pollutant") == F.col("_band_pollutant"))
        & ~F.isnan(v)
        & (F.col("_low") <= v)
        & (v < F.col("_high"))
    )
    joined = df.join(b, cond, "left")
    out = joined.withColumn("status", F.coalesce(F.col("_status"), F.lit(UNKNOWN_STATUS)))
    out = out.withColumn("color", F.coalesce(F.col("_color"), F.lit(UNKNOWN_COLOR)))
    if keep_edges:
        out = out.withColumn("low", F.col("_low")).withColumn("high", F.col("_high"))
    return out.drop("_band_pollutant", "_low", "_high", "_status", "_color")

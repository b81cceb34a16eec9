"""Versions of readings: what was known about each site and time, and when."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aeroframe.schema import POLLUTANTS, READING_COLUMNS

READING_KEY = ("site", "datetime")


def reading_versions(messages: DataFrame) -> DataFrame:
    """One row per version of each reading, from messages that are there once each.

    The messages of a site and time follow one another by arrival, then by
    ``message_id``.  A message that changes no measure starts no version; NULL
    equals NULL and NaN equals NaN.  ``valid_to`` is NULL for the current version.
    Messages without site or time are left out.
    """
    order = Window.partitionBy(*READING_KEY).orderBy("received_at", "message_id")
    values = F.struct(*POLLUTANTS)
    known = messages.where(F.col("site").isNotNull() & F.col("datetime").isNotNull())
    changes = known.withColumn("_before", F.lag(values).over(order)).where(~values.eqNullSafe(F.col("_before")))
    return changes.select(
        *READING_KEY,
        F.row_number().over(order).cast("long").alias("version"),
        *POLLUTANTS,
        "message_id",
        F.col("received_at").alias("valid_from"),
        F.lead("received_at").over(order).alias("valid_to"),
    )


def known_at(versions: DataFrame, when: str | dt.datetime | Column) -> DataFrame:
    """The readings as they were known at ``when``: at most one row per site and time."""
    moment = when if isinstance(when, Column) else F.lit(str(when)).cast("timestamp_ntz")
    current = F.col("valid_to").isNull() | (F.col("valid_to") > moment)
    return versions.where((F.col("valid_from") <= moment) & current).select(*READING_COLUMNS)

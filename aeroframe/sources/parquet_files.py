"""Readings stored as Parquet partitioned by month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from aeroframe.schema import READINGS_SCHEMA

MONTHLY_SCHEMA = StructType([*READINGS_SCHEMA.fields, StructField("month", StringType())])


def write_monthly(readings: DataFrame, path: str) -> None:
    """Write readings as Parquet partitioned by ``month`` (``YYYY-MM`` of ``datetime``).

    The input is read once.  Rows are dealt out by month, and adaptive execution then splits months that
    are too large for a task and joins small ones.  Files are sorted by site and time for tight
    row-group statistics.
    """
    (
        readings.withColumn("month", F.date_format("datetime", "yyyy-MM"))
        .hint("rebalance", "month")
        .sortWithinPartitions("month", "site", "datetime")
        .write.mode("errorifexists")
        .partitionBy("month")
        .parquet(path)
    )


def read_monthly(spark: SparkSession, path: str, months: list[str] | None = None) -> DataFrame:
    """Read monthly Parquet back; ``months`` prunes to those partitions."""
    df = spark.read.schema(MONTHLY_SCHEMA).parquet(path)
    if months:
        df = df.where(F.col("month").isin(months))
    return df

"""Parquet tables of a dataset folder, read with declared schemas.

A dataset folder holds one ``<name>.parquet`` per table.  Reading with the
declared schema skips inference, fixes the types (``datetime`` is always
``timestamp_ntz``) and lets Spark prune columns and push filters into the scan.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, StructField, StructType

from aeroframe.operators.cleaning import clean_raw
from aeroframe.schema import (
    FEED_SCHEMA,
    GUIDELINES_SCHEMA,
    POLLUTANT_NOTES_SCHEMA,
    POLLUTANTS,
    RAW_SCHEMA,
    READINGS_SCHEMA,
    STATUS_BANDS_SCHEMA,
)
from aeroframe.sources.csv_files import read_raw_csv
from aeroframe.sources.sqlite import read_sqlite_readings


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` inside the dataset folder ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _read(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def _further_measures(spark: SparkSession, path: str, pollutants: str | Iterable[str]) -> list[StructField]:
    """Columns of ``pollutants`` beyond the usual ones that any of the files at ``path`` has."""
    names = {pollutants} if isinstance(pollutants, str) else set(pollutants)
    if names <= set(POLLUTANTS):
        return []
    # Only then are the schemas of all files looked at.
    found = spark.read.option("mergeSchema", True).parquet(path).schema
    return [f for f in found if f.name in names - set(POLLUTANTS) and isinstance(f.dataType, DoubleType)]


def load_readings(
    spark: SparkSession, path: str, format: str | None = None, pollutants: str | Iterable[str] = POLLUTANTS
) -> DataFrame:
    """Readings ``datetime, site, pm25, pm10, no2`` from Parquet, raw CSV or SQLite.

    ``format`` defaults to Parquet.  CSV exports are cleaned by the raw-CSV
    rules; SQLite files are read in parallel by the SQLite data source.  Parquet
    tables may hold further ``pollutants``, NULL in files written before these had a column.
    """
    fmt = (format or "parquet").lower()
    if fmt == "parquet":
        return _read(spark, path, StructType([*READINGS_SCHEMA.fields, *_further_measures(spark, path, pollutants)]))
    if fmt == "csv":
        return clean_raw(read_raw_csv(spark, path))
    if fmt == "sqlite":
        return read_sqlite_readings(spark, path)
    raise ValueError(f"unsupported readings format: {format!r}")


def load_raw_measurements(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, RAW_SCHEMA)


def load_feed(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, FEED_SCHEMA)


def load_guidelines(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, GUIDELINES_SCHEMA)


def load_status_bands(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, STATUS_BANDS_SCHEMA)


def load_pollutant_notes(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, POLLUTANT_NOTES_SCHEMA)

"""Shared parameters and table access of the named jobs."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from aeroframe.schema import POLLUTANTS
from aeroframe.sources import tables

# The standard dashboard selection: the busiest monitoring site next to the
# site the dashboard prefers, over calendar year 2024.
SELECTED_SITES: tuple[str, ...] = ("Varrowind Central Supersite", "Birmingham")
YEAR_START = "2024-01-01"
YEAR_END = "2024-12-31"
# Whole span of the comparison tables, used for all-site trends.
SPAN_START = "2024-01-01"
SPAN_END = "2025-06-30"
# The site the dashboard preselects when it is present.
PREFERRED_SITE = "Birmingham"
# Delay after the reading time beyond which a feed message counts as late.
LATE_AFTER_HOURS = 48
# Time without any message from a site after which an alarm is raised.
SILENT_AFTER_HOURS = 72


def readings(spark: SparkSession, data_dir: str, pollutants: str | Iterable[str] = POLLUTANTS) -> DataFrame:
    """The stored readings, with the columns of further ``pollutants`` that its files hold."""
    return tables.load_readings(spark, tables.table_path(data_dir, "air_quality"), pollutants=pollutants)


def guidelines(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.load_guidelines(spark, tables.table_path(data_dir, "guidelines"))


def status_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.load_status_bands(spark, tables.table_path(data_dir, "status_bands"))


def pollutant_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.load_pollutant_notes(spark, tables.table_path(data_dir, "pollutant_notes"))


def period_guidelines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Limits per pollutant: ``pollutant, guideline_24h, guideline_annual``."""
    return spark.read.parquet(tables.table_path(data_dir, "period_guidelines"))


def sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed sites: ``site_id, display_name, site_type, latitude, longitude``."""
    return spark.read.parquet(tables.table_path(data_dir, "sites"))


def site_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """The names, as readings give them, of each listed site: ``name, site_id``."""
    return spark.read.parquet(tables.table_path(data_dir, "site_names"))


def raw_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.load_raw_measurements(spark, tables.table_path(data_dir, "raw_measurements"))


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.load_feed(spark, tables.table_path(data_dir, "reading_feed"))

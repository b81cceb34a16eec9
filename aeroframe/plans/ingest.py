"""Jobs over raw CSV exports: cleaning, reject reports, audits, copies and conversions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DoubleType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from aeroframe.operators import cleaning, selection, thresholds, weekly
from aeroframe.plans import common
from aeroframe.sources.storage import job_dir, read_table, write_table
from aeroframe.schema import POLLUTANTS, RAW_CSV_HEADERS, READINGS_SCHEMA
from aeroframe.sources import checked_rows, csv_files, incremental, parquet_files
from aeroframe.sources.mixed import load_mixed_folder
from aeroframe.sources.sqlite import read_sqlite_readings
from aeroframe.streaming import raw_files


def read_rejected(spark: SparkSession, folder: str) -> DataFrame:
    """The quarantine of a cleaning job's ``folder``: ``source_file, line_no, reason``."""
    return checked_rows.checked_rejects(spark, f"{folder}/rows")


def clean_raw_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean the raw exports into the stored readings table, quarantining dropped rows."""
    folder = job_dir(spark, "clean_raw_csv", out_dir)
    checked_rows.write_checked(common.raw_measurements(spark, data_dir), f"{folder}/rows")
    return checked_rows.checked_readings(spark, f"{folder}/rows")


def raw_reject_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that cleaning drops, with file, line and reason."""
    return cleaning.rejected_rows(common.raw_measurements(spark, data_dir))


def ingest_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source file: lines read, kept and dropped, and the time span kept."""
    return cleaning.file_audit(common.raw_measurements(spark, data_dir))


def repeated_source_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw files whose lines exactly repeat another file's, with the file they copy."""
    return cleaning.repeated_files(common.raw_measurements(spark, data_dir))


def site_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw site names differing only by blanks, case or Unicode form."""
    return cleaning.site_variants(common.raw_measurements(spark, data_dir))


def raw_weekly_trend(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """From raw exports to pooled weekly statistics with exceedance flags, end to end.

    Cleaned readings and the quarantine are written first; the weekly table is
    computed from the stored readings and written too.
    """
    folder = job_dir(spark, "raw_weekly_trend", out_dir)
    checked_rows.write_checked(common.raw_measurements(spark, data_dir), f"{folder}/rows")
    stored = checked_rows.checked_readings(spark, f"{folder}/rows")
    w = thresholds.flag_exceedances(
        weekly.weekly_stats(selection.to_long(stored, POLLUTANTS)), common.guidelines(spark, data_dir)
    ).select(*weekly.WEEKLY_COLUMNS, "guideline", "exceeds")
    weekly_path = f"{folder}/weekly"
    write_table(w, weekly_path)
    return read_table(spark, weekly_path, w.schema)


def csv_to_parquet(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Cleaned raw readings written as Parquet partitioned by month, read back."""
    folder = job_dir(spark, "csv_to_parquet", out_dir)
    path = f"{folder}/readings_by_month"
    parquet_files.write_monthly(cleaning.clean_raw(common.raw_measurements(spark, data_dir)), path)
    return parquet_files.read_monthly(spark, path)


EXPORT_SCHEMA = StructType(
    [
        StructField("datetime", TimestampNTZType()),
        StructField("site", StringType()),
        StructField("pollutant", StringType()),
        StructField("value", DoubleType()),
    ]
)


def export_selection(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pollutants: Iterable[str] = POLLUTANTS,
    sites: Iterable[str] = common.SELECTED_SITES,
    start: str | None = common.YEAR_START,
    end: str | None = common.YEAR_END,
) -> DataFrame:
    """A selection exported as CSV with a header, then read back with its types."""
    sel = selection.select_readings(common.readings(spark, data_dir, pollutants), pollutants, sites, start, end)
    path = f"{job_dir(spark, 'export_selection', out_dir)}/export"
    csv_files.export_csv(sel, path)
    return csv_files.read_export_csv(spark, path, EXPORT_SCHEMA)


def pollutant_trend_from_csv(
    spark: SparkSession, folder: str, guidelines: DataFrame, extra: dict[str, str]
) -> DataFrame:
    """Weekly statistics per site from CSV exports that hold further pollutants.

    ``extra`` maps each new pollutant's header to its name, such as
    ``{"SO2": "so2"}``; ``guidelines`` may have a limit for it.
    """
    headers = {**RAW_CSV_HEADERS, **{header: f"{name}_raw" for header, name in extra.items()}}
    readings = cleaning.clean_raw(csv_files.read_raw_csv(spark, folder, headers=headers))
    long = selection.to_long(readings, [*POLLUTANTS, *extra.values()])
    w = thresholds.flag_exceedances(weekly.weekly_stats(long, ["site"]), guidelines)
    return w.select("site", *weekly.WEEKLY_COLUMNS, "guideline", "exceeds")


def import_sqlite(spark: SparkSession, sqlite_path: str, out_dir: str | None = None) -> DataFrame:
    """Import readings from the SQLite files at ``sqlite_path`` into a stored Parquet table."""
    path = f"{job_dir(spark, 'sqlite_import', out_dir)}/readings"
    write_table(read_sqlite_readings(spark, sqlite_path), path)
    return read_table(spark, path, READINGS_SCHEMA)


def load_mixed(spark: SparkSession, folder: str) -> DataFrame:
    """Readings from a folder holding any mix of CSV, Parquet and SQLite files."""
    return load_mixed_folder(spark, folder)


def ingest_in_batches(spark: SparkSession, batches, out_dir: str | None = None) -> DataFrame:
    """Ingest raw rows arriving as a sequence of whole-file batches; return the readings table.

    Each batch adds only files whose names are not yet in the ledger, so
    offering a batch again adds nothing.  The batches are taken in order, as
    they arrive.
    """
    folder = job_dir(spark, "incremental_csv_ingest", out_dir)
    for batch in batches:
        incremental.ingest_batch(spark, batch, folder)
    return incremental.ingested_readings(spark, folder)


def stream_clean(
    spark: SparkSession,
    landing: str,
    out_dir: str | None = None,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Clean raw files as a stream as they land in ``landing``; return the readings table."""
    folder = job_dir(spark, "stream_clean_raw", out_dir)
    stream = raw_files.raw_file_stream(spark, landing, fmt, max_files_per_trigger)
    return raw_files.clean_stream(spark, stream, folder)

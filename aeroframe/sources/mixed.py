"""Loading a folder that holds readings in any mix of CSV, Parquet and SQLite files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aeroframe.operators.cleaning import clean_raw
from aeroframe.schema import READING_COLUMNS, READINGS_SCHEMA
from aeroframe.sources.csv_files import read_raw_csv
from aeroframe.sources.sqlite import read_sqlite_readings


def load_mixed_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Every supported file below ``folder``, each read by its format, as one readings table.

    ``*.parquet`` files are read with the readings schema, ``*.csv`` files as
    raw exports cleaned by the raw-CSV rules, and SQLite files (``*.sqlite``,
    ``*.sqlite3``, ``*.db``) by the SQLite source.  The three parts are
    unioned by column name; a format with no files contributes no rows.  The
    folder may be on any storage that Spark can open.
    """
    parquet = (
        spark.read.schema(READINGS_SCHEMA)
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", "*.parquet")
        .parquet(folder)
    )
    csv = clean_raw(read_raw_csv(spark, folder, glob="*.csv"))
    sqlite = read_sqlite_readings(spark, folder)
    return (
        parquet.select(*READING_COLUMNS)
        .unionByName(csv.select(*READING_COLUMNS))
        .unionByName(sqlite.select(*READING_COLUMNS))
    )

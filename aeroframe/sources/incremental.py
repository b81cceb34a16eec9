"""Ingesting raw files in arrival batches, each file name once.

A ledger table records which file names were ingested, and by which load.  Each
batch ingests only files missing from the ledger: their rows are cleaned into
the readings table, dropped rows go to the quarantine, and the file names are
added to the ledger last.  Only loads in the ledger are read, so what a stopped
load left behind never counts, whichever files are offered next.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from aeroframe.sources.checked_rows import checked_readings, checked_rejects, write_checked
from aeroframe.sources.storage import path_exists, read_table, write_table

LOAD_ID = StructField("load_id", StringType())
LEDGER_SCHEMA = StructType([StructField("source_file", StringType()), LOAD_ID])

def ingested_files(spark: SparkSession, folder: str) -> DataFrame:
    path = f"{folder}/ledger"
    if not path_exists(spark, path):
        return spark.createDataFrame([], LEDGER_SCHEMA)
    return read_table(spark, path, LEDGER_SCHEMA)


def ingest_batch(spark: SparkSession, raw_rows: DataFrame, folder: str) -> int:
    """Ingest the files of ``raw_rows`` not yet in the ledger; return how many were new."""
    files = raw_rows.select("source_file").distinct()
    new = files.join(ingested_files(spark, folder), "source_file", "left_anti")
    n_new = new.count()
    if n_new == 0:
        return 0
    load_id = f"load-{uuid.uuid4().hex}"
    rows = raw_rows.join(new, "source_file", "left_semi")
    write_checked(rows, f"{folder}/rows/load_id={load_id}")
    # One file appears whole or not at all, and so does the load.
    write_table(new.select("source_file").coalesce(1), f"{folder}/ledger/load_id={load_id}")
    return n_new


def _recorded(spark: SparkSession, folder: str, rows: DataFrame) -> DataFrame:
    """Those of ``rows`` that come from loads in the ledger."""
    loads = ingested_files(spark, folder).select("load_id").distinct()
    return rows.join(loads, "load_id", "left_semi").drop("load_id")


def ingested_readings(spark: SparkSession, folder: str) -> DataFrame:
    """The readings table built by the batches so far."""
    return _recorded(spark, folder, checked_readings(spark, f"{folder}/rows", [LOAD_ID]))


def ingest_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """The quarantine of the batches so far: ``source_file, line_no, reason``."""
    return _recorded(spark, folder, checked_rejects(spark, f"{folder}/rows", [LOAD_ID]))

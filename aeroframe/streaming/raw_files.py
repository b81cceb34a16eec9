"""Cleaning raw files as a stream as they land in a folder.

Each landing file is one raw export, read whole by the micro-batch that picks
it up.  Every micro-batch writes its cleaned readings and its quarantined rows
in one pass into a partition named by the batch id, so a batch run again after a failure
replaces its own output; the file source's checkpoint records which files are
done, so a restart neither loses nor repeats a file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField

from aeroframe.schema import RAW_SCHEMA
from aeroframe.sources.checked_rows import checked_readings, write_checked
from aeroframe.sources.csv_files import RAW_CSV_OPTIONS, STREAM_POSITIONS, name_fields
from aeroframe.streaming.runner import file_stream, run_batches

BATCH_ID = StructField("batch_id", LongType())


def raw_file_stream(
    spark: SparkSession, landing: str, fmt: str = "parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Raw rows of the files landing in ``landing``.

    ``parquet`` landing files carry raw rows with ``source_file`` and
    ``line_no``; ``csv`` files are raw exports, their columns found by
    header name, named by their file and without line numbers.
    """
    opts = {"recursiveFileLookup": "true"}
    if fmt == "parquet":
        return file_stream(spark, landing, RAW_SCHEMA, "parquet", max_files_per_trigger, opts)
    if fmt == "csv":
        opts = {**RAW_CSV_OPTIONS, "pathGlobFilter": "*.csv"}
        return name_fields(file_stream(spark, landing, STREAM_POSITIONS, "csv", max_files_per_trigger, opts))
    raise ValueError(f"unsupported landing format: {fmt!r}")


def clean_stream(spark: SparkSession, stream: DataFrame, folder: str) -> DataFrame:
    """Check each micro-batch into ``folder/rows``, readings and dropped rows apart."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        # A batch run again after a failure replaces its own partial output.
        write_checked(batch, f"{folder}/rows/batch_id={batch_id}", mode="overwrite")

    run_batches(stream, handle, f"{folder}/checkpoint")
    return cleaned_readings(spark, folder)


def cleaned_readings(spark: SparkSession, folder: str) -> DataFrame:
    return checked_readings(spark, f"{folder}/rows", [BATCH_ID]).drop("batch_id")

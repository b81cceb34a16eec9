"""SQLite database files as a distributed source of readings.

The dashboard keeps its readings in SQLite files with a table
``air_quality(datetime TEXT, site TEXT, pm25 REAL, pm10 REAL, no2 REAL)``.
SQLite itself stores NaN as NULL, and it opens only local files:

* files on a path that every executor can open (a mounted file system) are split
  into ``rowid`` ranges by a Python data source, each read in its own task;
* files on any other storage that Spark can open (HDFS, an object store) are listed
  and fetched by Spark, and each is read by one task from a copy on that task's disk.
"""

from __future__ import annotations

import glob
import os
import re
import sqlite3
import sys
import tempfile
from collections.abc import Iterable, Iterator
from contextlib import closing

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from aeroframe.functions.shipping import ship_by_value
from aeroframe.schema import READING_COLUMNS
from aeroframe.sources.storage import is_folder, is_local

ship_by_value(sys.modules[__name__])

SQLITE_SUFFIXES = (".sqlite", ".sqlite3", ".db")
DEFAULT_TABLE = "air_quality"
DEFAULT_ROWS_PER_PARTITION = 1_000_000
READINGS_TEXT = "datetime string, site string, pm25 double, pm10 double, no2 double"
_IDENTIFIER = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")
_ARROW_SCHEMA = pa.schema(
    [
        ("datetime", pa.string()),
        ("site", pa.string()),
        ("pm25", pa.float64()),
        ("pm10", pa.float64()),
        ("no2", pa.float64()),
    ]
)


def check_table_name(table: str) -> None:
    """Table names become part of a statement, so only plain ones are accepted."""
    if not _IDENTIFIER.match(table):
        raise ValueError(f"not a table name: {table!r}")


def sqlite_files(path: str) -> list[str]:
    """The SQLite files at ``path``: the file itself, or those below a folder.

    SQLite opens files by local path, so a path that is not there is an error.
    """
    local = path.removeprefix("file:")
    if not os.path.exists(local):
        raise FileNotFoundError(f"no local file or folder for SQLite to read: {path}")
    if os.path.isfile(local):
        return [local]
    found = []
    for suffix in SQLITE_SUFFIXES:
        found += glob.glob(os.path.join(local, "**", f"*{suffix}"), recursive=True)
    return sorted(f for f in found if not os.path.basename(f).startswith((".", "_")))


def _readings(file: str, table: str, condition: str, values: tuple, batch_rows: int) -> Iterator[pa.RecordBatch]:
    """Rows of ``table`` in a local SQLite file, in batches."""
    with closing(sqlite3.connect(file)) as con:
        cur = con.execute(
            "SELECT CAST(datetime AS TEXT), CAST(site AS TEXT), CAST(pm25 AS REAL), "
            f'CAST(pm10 AS REAL), CAST(no2 AS REAL) FROM "{table}" WHERE {condition}',
            values,
        )
        while rows := cur.fetchmany(batch_rows):
            cols = [pa.array(c, type=t.type) for c, t in zip(zip(*rows), _ARROW_SCHEMA)]
            yield pa.RecordBatch.from_arrays(cols, schema=_ARROW_SCHEMA)


class RowidRange(InputPartition):
    """One task's share of a file: rows with ``lo <= rowid <= hi``."""

    def __init__(self, path: str, lo: int, hi: int):
        super().__init__((path, lo, hi))
        self.path, self.lo, self.hi = path, lo, hi


class SQLiteReadingsReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.path = options.get("path", "")
        self.table = options.get("table", DEFAULT_TABLE)
        check_table_name(self.table)
        self.rows_per_partition = int(options.get("rowsPerPartition", DEFAULT_ROWS_PER_PARTITION))
        self.batch_rows = int(options.get("batchRows", 50_000))

    def partitions(self) -> list[InputPartition]:
        parts: list[InputPartition] = []
        for f in sqlite_files(self.path):
            with sqlite3.connect(f) as con:
                lo, hi = con.execute(f'SELECT min(rowid), max(rowid) FROM "{self.table}"').fetchone()
            if lo is None:
                continue
            for start in range(lo, hi + 1, self.rows_per_partition):
                parts.append(RowidRange(f, start, min(start + self.rows_per_partition - 1, hi)))
        return parts or [RowidRange("", 0, -1)]

    def read(self, partition: RowidRange) -> Iterator[pa.RecordBatch]:
        if not partition.path:
            return
        span = (partition.lo, partition.hi)
        yield from _readings(partition.path, self.table, "rowid BETWEEN ? AND ?", span, self.batch_rows)


class SQLiteReadingsSource(DataSource):
    """``spark.read.format("aeroframe_sqlite").load(path)``: readings from SQLite files."""

    @classmethod
    def name(cls) -> str:
        return "aeroframe_sqlite"

    def schema(self) -> str:
        return READINGS_TEXT

    def reader(self, schema) -> DataSourceReader:
        return SQLiteReadingsReader(self.options)


def _fetched_files(spark: SparkSession, path: str, table: str, batch_rows: int = 50_000) -> DataFrame:
    """Rows of SQLite files on storage that only Spark can open.  Spark fetches files of up to 2 GB."""
    check_table_name(table)

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                with tempfile.NamedTemporaryFile(suffix=SQLITE_SUFFIXES[0]) as copy:
                    copy.write(content.as_buffer())
                    copy.flush()
                    yield from _readings(copy.name, table, "true", (), batch_rows)

    files = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    if is_folder(spark, path):
        files = files.option("pathGlobFilter", f"*{{{','.join(SQLITE_SUFFIXES)}}}")
    return files.load(path).select("content").mapInArrow(read, READINGS_TEXT)


def read_sqlite_readings(
    spark: SparkSession,
    path: str,
    table: str = DEFAULT_TABLE,
    rows_per_partition: int = DEFAULT_ROWS_PER_PARTITION,
) -> DataFrame:
    """Readings from every SQLite file at ``path``, with ``datetime`` parsed to ``timestamp_ntz``."""
    if is_local(spark, path):
        spark.dataSource.register(SQLiteReadingsSource)
        source = spark.read.format(SQLiteReadingsSource.name()).option("table", table)
        raw = source.option("rowsPerPartition", str(rows_per_partition)).load(path)
    else:
        raw = _fetched_files(spark, path, table)
    return raw.withColumn("datetime", F.col("datetime").try_cast("timestamp_ntz")).select(
        *READING_COLUMNS
    )

"""Raw CSV exports and CSV exports of selections.

Raw exports have a header such as ``Date,Site,PM2.5,PM10,NO2``.  Columns are
found by their names, in each file for itself, so files may order them
differently or lack a measure.  Every field is read as text (``date_raw,
site_raw, pm25_raw, pm10_raw, no2_raw``) and parsed later by the cleaning rules.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator, Mapping

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from aeroframe.functions.shipping import ship_by_value
from aeroframe.schema import RAW_CSV_HEADERS
from aeroframe.sources.split_csv import read_split_csv

ship_by_value(sys.modules[__name__])

REQUIRED_HEADERS = ("Date", "Site")


def positions(columns: int) -> StructType:
    """Fields by position, before their file's header names them, and one more that shows wider files."""
    return StructType([StructField(f"field_{i}", StringType()) for i in range(columns + 1)])


# Streams have to fix the number of columns before the files arrive.
STREAM_POSITIONS = positions(256)
# Room for columns where names in headers are quoted.
QUOTED_COLUMNS = 32
# Quoted fields may span lines, so a file is read by one task, unless it is larger than this.
SPLIT_BYTES = 256 << 20
RAW_CSV_OPTIONS = {
    "header": "false", "escape": '"', "multiLine": "true", "recursiveFileLookup": "true",
}
# Exports are read back whole file by whole file too, so none gets more rows than this.
EXPORT_FILE_ROWS = 1_000_000
CSV_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
# What the reader puts in place of fields with nothing in them, before turning it into NULL.
MISSING_FIELD = "\0"


def _places(headers: Mapping[str, str]) -> Callable[[str, list[str | None]], list[int | None]]:
    """A function that finds the wanted ``headers`` in the header row of a file."""

    def places(path: str, header: list[str | None]) -> list[int | None]:
        found = {(name or "").strip("\ufeff \t"): i for i, name in reversed(list(enumerate(header)))}
        missing = [name for name in REQUIRED_HEADERS if name not in found]
        if missing:
            read = "" if header[-1] is None else f" among the first {len(header)}"
            raise ValueError(f"{path} has no column {' or '.join(missing)}{read}")
        if header[-1] is not None:
            raise ValueError(f"{path} has more than the {len(header) - 1} columns that are read")
        return [found.get(name) for name in headers]

    return places


def _named_fields(headers: Mapping[str, str]) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function over batches of ``path, file name, fields...`` that arranges fields by header."""
    places = _places(headers)

    def arrange(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, order = None, []
        for batch in batches:
            if not batch.num_rows:
                continue
            runs = pc.run_end_encode(batch.column(0))
            start = 0
            for path, end in zip(runs.values.to_pylist(), runs.run_ends.to_pylist()):
                rows = batch.slice(start, end - start)
                start = end
                if path != current:
                    current, order = path, places(path, [c[0].as_py() for c in rows.columns[2:]])
                    rows = rows.slice(1)
                fields = [pa.nulls(rows.num_rows, pa.string()) if i is None else rows.column(i + 2) for i in order]
                yield pa.RecordBatch.from_arrays([rows.column(1), *fields], ["source_file", *headers.values()])

    return arrange


def name_fields(rows: DataFrame, headers: Mapping[str, str] = RAW_CSV_HEADERS) -> DataFrame:
    """Rows read by position, header rows included, as raw rows with named columns.

    ``headers`` maps header names to column names.  A file without ``Date`` or
    ``Site``, or with more columns than ``rows`` has room for, is an error; other
    missing columns are NULL.  Spark's reader does not report line numbers, so
    ``line_no`` is NULL.
    """
    placed = rows.select("_metadata.file_path", "_metadata.file_name", *rows.columns)
    schema = ", ".join(f"`{c}` string" for c in ("source_file", *headers.values()))
    named = placed.mapInArrow(_named_fields(headers), schema)
    return named.select("source_file", F.lit(None).cast("int").alias("line_no"), *headers.values())


def _widest_header(spark: SparkSession, path: str, options: Mapping[str, str]) -> int:
    """At least the number of columns of the widest file, from the commas in lines that can be headers.

    Quoted names may hold line breaks.  Only part of the header is then in the line that names the date,
    which has a quote, so there is room for some more columns.
    """
    lines = spark.read.options(**options).text(path)
    headers = lines.where(" or ".join(f"contains(value, '{name}')" for name in REQUIRED_HEADERS))
    broken = F.contains("value", F.lit(REQUIRED_HEADERS[0])) & F.contains("value", F.lit('"'))
    columns = F.greatest(F.size(F.split("value", ",")), F.when(broken, QUOTED_COLUMNS))
    return headers.agg(F.max(columns)).first()[0] or 0


def _largest_file(spark: SparkSession, path: str, options: Mapping[str, str]) -> int:
    """Size in bytes, from the file listing alone."""
    files = spark.read.format("binaryFile").options(**options).load(path)
    return files.agg(F.max("length")).first()[0] or 0


def read_raw_csv(
    spark: SparkSession,
    path: str,
    glob: str | None = None,
    headers: Mapping[str, str] = RAW_CSV_HEADERS,
    split_above: int = SPLIT_BYTES,
) -> DataFrame:
    """Raw CSV rows as text with ``source_file`` (the file name) and ``line_no`` (NULL).

    ``headers`` names further pollutants' columns, such as ``{"SO2": "so2_raw"}``
    besides the usual ones; see ``name_fields``.  Files may have any number of columns.
    Files of more than ``split_above`` bytes are read by many tasks.
    """
    files = {"recursiveFileLookup": "true"} | ({"pathGlobFilter": glob} if glob else {})
    schema, options = positions(max(_widest_header(spark, path, files), len(headers))), RAW_CSV_OPTIONS | files
    whole = spark.read.schema(schema).options(**options).csv(path)
    if _largest_file(spark, path, files) <= split_above:
        return name_fields(whole, headers)
    parts = read_split_csv(spark, path, split_above, schema, _places(headers), options)
    fields = [F.get("fields", F.lit(i)).alias(c) for i, c in enumerate(headers.values())]
    parts = parts.select("source_file", F.lit(None).cast("int").alias("line_no"), *fields)
    return name_fields(whole.where(F.col("_metadata.file_size") <= split_above), headers).unionByName(parts)


def write_raw_csv(readings: DataFrame, path: str, file_rows: int = EXPORT_FILE_ROWS) -> None:
    """Write readings as raw exports of up to ``file_rows`` rows: header ``Date,Site,PM2.5,PM10,NO2``.

    Times are written as ``YYYY-MM-DD HH:MM:SS``, NULL as an empty field and
    NaN as ``NaN``; doubles are written in a form that reads back exactly.
    """
    renamed = readings.select(
        F.col("datetime").alias("Date"),
        F.col("site").alias("Site"),
        F.col("pm25").alias("PM2.5"),
        F.col("pm10").alias("PM10"),
        F.col("no2").alias("NO2"),
    )
    (
        renamed.write.mode("errorifexists")
        .option("header", True)
        .option("maxRecordsPerFile", file_rows)
        .option("escape", '"')
        .option("timestampNTZFormat", CSV_TIME_FORMAT)
        .csv(path)
    )


def export_csv(df: DataFrame, path: str, file_rows: int = EXPORT_FILE_ROWS) -> None:
    """Write a selection as CSV with a header row into the folder ``path``.

    Blanks at the ends of text are kept and times are written to the second,
    so the export reads back without loss.  Each task writes its own part files, of
    up to ``file_rows`` rows.
    """
    (
        df.write.mode("errorifexists")
        .option("header", True)
        .option("maxRecordsPerFile", file_rows)
        .option("escape", '"')
        .option("timestampNTZFormat", CSV_TIME_FORMAT)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_export_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a folder written by ``export_csv`` back with the given types.

    Names with line breaks, quotes, commas or outer blanks come back unchanged,
    and an empty name (written as ``""``) stays apart from NULL (nothing).
    """
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("escape", '"')
        .option("multiLine", True)
        .option("nullValue", MISSING_FIELD)
        .option("timestampNTZFormat", CSV_TIME_FORMAT)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )

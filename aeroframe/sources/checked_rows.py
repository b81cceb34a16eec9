"""Raw rows checked once: readings and the quarantine of dropped rows, stored in one write.

The table is partitioned by ``dropped``, so either part is read without the other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, StringType, StructField, StructType

from aeroframe.operators.cleaning import parse_raw
from aeroframe.schema import READINGS_SCHEMA
from aeroframe.sources.storage import path_exists, read_table, write_table

REJECT_SCHEMA = StructType(
    [
        StructField("source_file", StringType()),
        StructField("line_no", IntegerType()),
        StructField("reason", StringType()),
    ]
)
_DROPPED = StructField("dropped", BooleanType())


def write_checked(raw: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Parse raw rows and write them to ``path``, kept and dropped ones apart, in one pass."""
    rows = parse_raw(raw)
    dropped = F.col("reason").isNotNull()
    places = REJECT_SCHEMA.fieldNames()
    # Each part stores only its own columns; the others are NULL and take no room.
    parts = [F.when(dropped if c in places else ~dropped, F.col(c)).alias(c) for c in rows.columns]
    write_table(rows.select(*parts, dropped.alias("dropped")), path, ["dropped"], mode)


def _part(spark: SparkSession, path: str, schema: StructType, dropped: bool, keys: Sequence[StructField]) -> DataFrame:
    if not path_exists(spark, path):
        return spark.createDataFrame([], StructType([*schema.fields, *keys]))
    rows = read_table(spark, path, StructType([*schema.fields, *keys, _DROPPED]))
    return rows.where(F.col("dropped") == dropped).drop("dropped")


def checked_readings(spark: SparkSession, path: str, keys: Sequence[StructField] = ()) -> DataFrame:
    """The readings stored below ``path``; ``keys`` are partition columns of folders in between."""
    return _part(spark, path, READINGS_SCHEMA, False, keys)


def checked_rejects(spark: SparkSession, path: str, keys: Sequence[StructField] = ()) -> DataFrame:
    """The dropped rows stored below ``path``: ``source_file, line_no, reason``."""
    return _part(spark, path, REJECT_SCHEMA, True, keys)

"""The stored readings table, partitioned by reading day, and feed upserts into it.

Partitioning by day keeps an upsert local: a feed batch rewrites only the days
it reports, whatever the size of the table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from aeroframe.operators import feed as feed_ops
from aeroframe.schema import READING_COLUMNS, READINGS_SCHEMA
from aeroframe.sources.storage import (
    complete_tables,
    path_exists,
    read_partitions,
    read_table,
    remove_own,
    stored_partitions,
    write_partitions,
)

STORE_SCHEMA = StructType([*READINGS_SCHEMA.fields, StructField("day", DateType())])


def _with_day(df: DataFrame) -> DataFrame:
    return df.select(*READING_COLUMNS).withColumn("day", F.to_date("datetime"))


def create_store(readings: DataFrame, store: str) -> None:
    """Write readings as a new day-partitioned store (an error if ``store`` exists)."""
    if path_exists(readings.sparkSession, store):
        raise FileExistsError(store)
    write_partitions(_with_day(readings), store, "day", dynamic=False, spread=["site", "datetime"])


def read_store(spark: SparkSession, store: str) -> DataFrame:
    return read_table(spark, store, STORE_SCHEMA).select(*READING_COLUMNS)


def upsert_feed(spark: SparkSession, store: str, feed: DataFrame, staging: str) -> list:
    """Merge the feed's latest values into the store, rewriting only the days it reports.

    For each reported day, the stored rows of that day lose every ``(site,
    datetime)`` pair the feed reports and gain one row per pair with the feed's
    latest values (latest ``received_at``, then larger ``message_id``).  Rows
    of other days are neither read nor written.  The merged days are written to
    a new table below ``staging`` first, so the store is never read while it is
    rewritten, and that table is removed once it is in the store.  One that a
    stopped merge left complete is copied again before anything else, and then
    marked as done.  Applying the same feed again gives the same table.
    Returns the days written.
    """
    merges = [t for t in complete_tables(spark, staging) if "/merge-" in t]
    for left in merges:
        done = f"{staging}/done-{left.rsplit('/', 1)[-1]}"
        if not path_exists(spark, done):
            _copy_days(spark, left, store)
            spark.range(1).write.parquet(done)
    latest = feed_ops.latest_values(feed).withColumn("day", F.to_date("datetime"))
    days = [r[0] for r in latest.select("day").distinct().collect()]
    if not days:
        return []
    present = stored_partitions(spark, store, "day") & {str(d) for d in days}
    stored = read_partitions(spark, store, STORE_SCHEMA, "day", present)
    merged = _with_day(feed_ops.replace_reported_pairs(stored, latest))
    staged = f"{staging}/merge-{uuid.uuid4().hex}"
    write_partitions(merged, staged, "day", dynamic=False, spread=["site", "datetime"])
    _copy_days(spark, staged, store)
    remove_own(spark, staged)
    return days


def _copy_days(spark: SparkSession, staged: str, store: str) -> None:
    rows = read_table(spark, staged, STORE_SCHEMA)
    write_partitions(rows, store, "day", spread=["site", "datetime"])

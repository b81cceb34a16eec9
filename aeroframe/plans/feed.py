"""Batch jobs over the live reading feed."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from aeroframe.operators import feed as feed_ops
from aeroframe.operators import history, selection, thresholds, weekly
from aeroframe.plans import common
from aeroframe.schema import FEED_COLUMNS, FEED_SCHEMA
from aeroframe.sources import readings_store
from aeroframe.sources.storage import job_dir, read_table, write_table


def feed_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per feed message: its first delivery."""
    return feed_ops.first_deliveries(common.feed(spark, data_dir))


def feed_late_rows(
    spark: SparkSession, data_dir: str, hours: int = common.LATE_AFTER_HOURS
) -> DataFrame:
    """Messages whose first delivery came more than ``hours`` after the reading time."""
    return feed_ops.late_messages(common.feed(spark, data_dir), hours)


def feed_delivery_report(
    spark: SparkSession, data_dir: str, hours: int = common.LATE_AFTER_HOURS
) -> DataFrame:
    """Per site: deliveries, messages, redeliveries, corrections, late and timeless messages."""
    return feed_ops.delivery_report(common.feed(spark, data_dir), hours)


def readings_upsert_from_feed(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, store: str | None = None
) -> DataFrame:
    """Merge the feed into the stored readings: its latest values replace reported site-time pairs.

    ``store`` names an existing day-partitioned readings store to merge into;
    the merge then rewrites only the days the feed reports, and after a stop it
    can be run again with the same ``out_dir``.  Without one, the
    dataset's readings merged with the feed are written, in one pass, as a new
    store in the job folder, ready for later merges.  Messages without site or
    time are set aside in a quarantine table.  Returns the merged store.
    """
    folder = job_dir(spark, "readings_upsert_from_feed", out_dir)
    f = common.feed(spark, data_dir)
    write_table(feed_ops.without_site_or_time(f), f"{folder}/quarantine/run={uuid.uuid4().hex}")
    if store is None:
        store = f"{folder}/readings"
        merged = feed_ops.upsert_readings(common.readings(spark, data_dir), f)
        readings_store.create_store(merged, store)
    else:
        readings_store.upsert_feed(spark, store, f, f"{folder}/staging")
    return readings_store.read_store(spark, store)


def feed_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Messages without site or time that the merges in ``folder`` set aside, each delivery once."""
    return read_table(spark, f"{folder}/quarantine", FEED_SCHEMA).select(*FEED_COLUMNS).distinct()


def live_weekly_trend(
    spark: SparkSession, data_dir: str, hours: int = common.LATE_AFTER_HOURS
) -> DataFrame:
    """Pooled weekly statistics over the stored readings plus the feed's counted messages."""
    stored = common.readings(spark, data_dir)
    live = feed_ops.as_readings(feed_ops.counted_messages(common.feed(spark, data_dir), hours))
    long = selection.to_long(stored.unionByName(live))
    w = thresholds.flag_exceedances(weekly.weekly_stats(long), common.guidelines(spark, data_dir))
    return w.select(*weekly.WEEKLY_COLUMNS, "guideline", "exceeds")


def feed_backlog_report(
    spark: SparkSession, data_dir: str, hours: int = common.LATE_AFTER_HOURS
) -> DataFrame:
    """Per arrival hour: how much the feed delivered and how late it was."""
    return feed_ops.backlog_by_hour(common.feed(spark, data_dir), hours).orderBy("arrival_hour")


def reading_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every version of each reading that the feed reported, with the time it was current, as a stored table."""
    versions = history.reading_versions(feed_ops.first_deliveries(common.feed(spark, data_dir)))
    path = f"{job_dir(spark, 'reading_history', out_dir)}/versions"
    write_table(versions, path)
    return read_table(spark, path, versions.schema)


def readings_known_at(spark: SparkSession, folder: str, when: str | dt.datetime) -> DataFrame:
    """The readings as known at ``when``, from the history that ``reading_history`` stored in ``folder``."""
    return history.known_at(spark.read.parquet(f"{folder}/versions"), when)

"""Finding sites that the live feed has not heard from for some time.

The state is a small table of spans per site: the first and last arrival of messages that follow
one another without a longer pause.  Joining spans gives the same result in any order, so it does
not matter how the feed is cut into batches, nor whether a batch is run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aeroframe.functions.columns import micros_between
from aeroframe.sources.storage import committed, write_table
from aeroframe.streaming.runner import run_batches

SPANS_SCHEMA = "site string, first timestamp_ntz, last timestamp_ntz, batch_id bigint"
_MICROS_PER_HOUR = 3_600_000_000


def join_spans(spans: DataFrame, hours: float) -> DataFrame:
    """``site, first, last`` with spans joined that lie at most ``hours`` apart."""
    order = Window.partitionBy("site").orderBy("first", "last")
    before = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    apart = before.isNull() | (micros_between(before, "first") > hours * _MICROS_PER_HOUR)
    numbered = spans.withColumn("_new", apart.cast("int")).withColumn("_span", F.sum("_new").over(order))
    return numbered.groupBy("site", "_span").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("_span")


def silences(spans: DataFrame, hours: int) -> DataFrame:
    """Per pause of more than ``hours``: when the site was last heard, the alarm, and when it is heard again.

    Now is the latest arrival from any site; ``heard_again`` is NULL while a site is silent.
    """
    again = F.lead("first").over(Window.partitionBy("site").orderBy("first"))
    now = spans.agg(F.max("last").alias("_now"))
    ends = spans.where("site is not null").withColumn("heard_again", again).join(now)
    pause = micros_between("last", F.coalesce("heard_again", "_now"))
    alarm = F.col("last") + F.expr(f"interval {int(hours)} hours")
    return ends.where(pause > hours * _MICROS_PER_HOUR).select("site", F.col("last").alias("silent_since"), alarm.alias("alarm_at"), "heard_again")


def _slot(folder: str, batch_id: int) -> str:
    return f"{folder}/heard/{batch_id % 2}"


def _spans_after(spark: SparkSession, folder: str, batch_id: int) -> DataFrame:
    """The state that ``batch_id`` left, or none."""
    if not committed(spark, _slot(folder, batch_id)):
        return spark.createDataFrame([], SPANS_SCHEMA)
    return spark.read.schema(SPANS_SCHEMA).parquet(_slot(folder, batch_id)).where(F.col("batch_id") == batch_id)


def track_silences(spark: SparkSession, stream: DataFrame, folder: str, hours: int) -> DataFrame:
    """Follow the feed and return its ``silences`` so far.

    Each batch writes the joined spans beside those of the batch before, so a batch that is run again
    starts from the same state.  Its alarms are in ``folder/alarms``, replaced by every batch, while
    the sites are still silent.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        # One row per site and hour, so a busy site does not gather in one task.
        hour = F.struct(F.to_date("received_at").alias("day"), F.hour("received_at").alias("hour"))
        heard = batch.groupBy("site", hour.alias("_hour")).agg(F.min("received_at").alias("first"), F.max("received_at").alias("last"))
        known = _spans_after(spark, folder, batch_id - 1).select("site", "first", "last")
        spans = join_spans(known.unionByName(heard.drop("_hour")), hours)
        write_table(spans.withColumn("batch_id", F.lit(batch_id).cast("bigint")), _slot(folder, batch_id), mode="overwrite")
        current = silences(_spans_after(spark, folder, batch_id), hours).where("heard_again is null")
        write_table(current.drop("heard_again"), f"{folder}/alarms", mode="overwrite")

    run_batches(stream, handle, f"{folder}/checkpoint")
    stored = [_slot(folder, i) for i in (0, 1) if committed(spark, _slot(folder, i))]
    spans = spark.read.schema(SPANS_SCHEMA).parquet(*stored) if stored else spark.createDataFrame([], SPANS_SCHEMA)
    latest = spans.agg(F.max("batch_id")).first()[0]
    return silences(spans.where(F.col("batch_id") == latest), hours)

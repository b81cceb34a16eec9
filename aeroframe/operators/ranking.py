"""Ranking rows within groups without gathering a group into one task.

A window ``row_number() OVER (PARTITION BY g ORDER BY ...)`` sorts every row of
a group in one task.  Here the rows are range-partitioned on the full ranking
order instead, so every task sorts an equal share, and each row's position is
assembled from three parts: its index inside its task's sorted partition, the
number of rows in earlier partitions, and the position of its group's first
row.  The two tables of counts are bounded by the number of partitions and of
groups.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aeroframe.session import shared_dir

# monotonically_increasing_id keeps the row's index within its partition in the low 33 bits.
_LOCAL_INDEX_MASK = (1 << 33) - 1


def rank_rows(df: DataFrame, group: str, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Add ``name``: 1, 2, 3, ... within each ``group``, following ``order``.

    ``group`` and ``order`` together must order the rows totally (no ties), so
    the ranks run without gaps or repeats.  The positioned rows are
    checkpointed to the shared folder, so the counts and the rows come from one
    and the same partitioning even if a task is re-run.
    """
    spark = df.sparkSession
    shared_dir(spark)
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(group).asc_nulls_first(), *order]
    positioned = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_local", F.monotonically_increasing_id().bitwiseAND(F.lit(_LOCAL_INDEX_MASK)))
        .checkpoint(eager=True)
    )
    per_part = positioned.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = per_part.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select("_part", "_offset")
    placed = positioned.join(offsets, "_part").withColumn("_pos", F.col("_offset") + F.col("_local"))
    starts = placed.groupBy(group).agg(F.min("_pos").alias("_start"))
    ranked = placed.join(starts, placed[group].eqNullSafe(starts[group])).drop(starts[group])
    return ranked.withColumn(name, (F.col("_pos") - F.col("_start") + 1).cast("int")).drop(
        "_part", "_local", "_offset", "_pos", "_start"
    )

"""Stored Parquet tables in the shared folder, and partition-scoped merges into them.

Jobs write their results as path-based Parquet tables: a fresh folder per run
under the session's shared folder unless the caller names one.  Streaming jobs
merge micro-batches into partitioned tables with ``merge_partitions``.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from aeroframe.session import run_dir


def job_dir(spark: SparkSession, job: str, out_dir: str | None = None) -> str:
    """``out_dir`` if given, else a new folder for this run of ``job`` in the shared folder."""
    return out_dir.rstrip("/") if out_dir else run_dir(spark, job)


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "errorifexists"
) -> None:
    """Write ``df`` as Parquet at ``path``.

    By default an existing ``path`` is an error, so a folder named by a caller
    is never replaced.  Jobs pass ``mode="overwrite"`` only for output they own
    and rewrite on purpose: a micro-batch or load run again after a failure,
    and staging copies.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def stored_table(
    spark: SparkSession,
    df: DataFrame,
    job: str,
    out_dir: str | None = None,
    name: str = "table",
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Write ``df`` to ``<job folder>/<name>`` and return the stored table, read back."""
    path = f"{job_dir(spark, job, out_dir)}/{name}"
    write_table(df, path, partition_by)
    return read_table(spark, path, df.schema)


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS, object store...)."""
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def is_local(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` lies on the machine's own or mounted file system, where any program can open it."""
    fs, _ = _fs_and_path(spark, path)
    return fs.getUri().getScheme() == "file"


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath)) and fs.getFileStatus(hpath).isDirectory()


def committed(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet write to ``path`` completed (its ``_SUCCESS`` marker exists)."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def complete_tables(spark: SparkSession, folder: str) -> list[str]:
    """Paths of the tables right below ``folder`` whose write completed."""
    if not path_exists(spark, folder):
        return []
    fs, hpath = _fs_and_path(spark, folder)
    tables = sorted(f"{folder}/{st.getPath().getName()}" for st in fs.listStatus(hpath))
    return [table for table in tables if committed(spark, table)]


def build_once(spark: SparkSession, folder: str, build: Callable[[str], object]) -> str:
    """Path below ``folder`` of the table that ``build(path)`` completed, built now if none was.

    Every attempt writes to a new path, so a stopped one is left aside and
    never stands in the way of the next.
    """
    for attempt in complete_tables(spark, folder):
        return attempt
    path = f"{folder}/{uuid.uuid4().hex}"
    build(path)
    return path


def stored_partitions(spark: SparkSession, store: str, column: str) -> set[str]:
    """Values of ``column`` that have a partition folder in ``store`` (one directory listing)."""
    if not path_exists(spark, store):
        return set()
    fs, hpath = _fs_and_path(spark, store)
    prefix = f"{column}="
    return {
        st.getPath().getName()[len(prefix):]
        for st in fs.listStatus(hpath)
        if st.isDirectory() and st.getPath().getName().startswith(prefix)
    }


def write_partitions(
    df: DataFrame,
    path: str,
    column: str,
    dynamic: bool = True,
    spread: Sequence[str] = (),
) -> None:
    """Write ``df`` partitioned by ``column``, replacing only the partitions it holds.

    Rows are range-partitioned on ``column`` and then the ``spread`` columns
    over the session's shuffle parallelism: every task takes an equal share of
    rows covering a contiguous run of partition values, so a partition is
    written by one task (or a few, when it is large) instead of by every task,
    and a hot partition is split on ``spread`` rather than landing in one task.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    writer = df.repartitionByRange(n, column, *spread).write.mode("overwrite")
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(column).parquet(path)


def read_partitions(
    spark: SparkSession, store: str, schema: StructType, column: str, values
) -> DataFrame:
    """Rows of the listed partitions only; other partition folders are not even listed."""
    paths = [f"{store}/{column}={v}" for v in sorted(values)]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", store).parquet(*paths)


def merge_partitions(
    spark: SparkSession,
    store: str,
    schema: StructType,
    updates: DataFrame,
    partition_col: str,
    resolve: Callable[[DataFrame], DataFrame],
    staging: str,
    spread: Sequence[str] = (),
) -> list:
    """Merge ``updates`` into the partitioned table ``store``, rewriting only touched partitions.

    The partition values present in ``updates`` are read (one small distinct
    job; a batch touches a bounded set of days).  If none of them is stored
    yet, the resolved updates are written straight in.  Otherwise the stored
    rows of just those partitions are read -- only their folders are listed --,
    ``resolve`` reduces stored and new rows together (for example, keep the
    earliest delivery per message), and the result is written to ``staging``
    and then copied over the touched partitions with dynamic partition
    overwrite.  Untouched partitions are never read or written.

    ``resolve`` must be idempotent -- resolving rows already resolved changes
    nothing -- so a batch that is run again after a failure gives the same
    table.  If the staging copy of an earlier attempt is complete it is reused,
    which also restores partitions an interrupted overwrite may have left out.
    A staging copy made by this call is removed once it is in the store.
    Only partitions of ``store`` that the job itself maintains are replaced.
    Returns the touched partition values.
    """
    fields = schema.fieldNames()
    made_here = not path_exists(spark, staging)
    if not committed(spark, staging):
        touched = [r[0] for r in updates.select(partition_col).distinct().collect()]
        if not touched:
            return []
        present = stored_partitions(spark, store, partition_col) & {str(v) for v in touched}
        if not present:
            write_partitions(resolve(updates).select(*fields), store, partition_col, spread=spread)
            return touched
        existing = read_partitions(spark, store, schema, partition_col, present)
        resolved = resolve(existing.unionByName(updates.select(*fields))).select(*fields)
        write_partitions(resolved, staging, partition_col, dynamic=False, spread=spread)
    staged = read_table(spark, staging, schema)
    touched = [r[0] for r in staged.select(partition_col).distinct().collect()]
    write_partitions(staged, store, partition_col, spread=spread)
    if made_here:
        remove_own(spark, staging)
    return touched


def remove_own(spark: SparkSession, path: str) -> None:
    """Remove a table that the caller itself wrote in this run."""
    fs, hpath = _fs_and_path(spark, path)
    fs.delete(hpath, True)

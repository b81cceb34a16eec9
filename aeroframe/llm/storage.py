"""Intermediate tables in the folder that driver and executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from aeroframe.sources.storage import stored_table

_RELEASE = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, name: str, release: bool = False) -> DataFrame:
    """``df`` written to a new folder under ``spark.checkpoint.dir`` and read back.

    Later steps then start from files that survive the loss of an executor.  With ``release``,
    Spark deletes the shuffle files of the write as soon as it ends, so ``df`` itself should not be used again.
    """
    conf = df.sparkSession.conf
    before = conf.get(_RELEASE, None)
    if release:
        conf.set(_RELEASE, "true")
    try:
        return stored_table(df.sparkSession, df, name)
    finally:
        if release:
            conf.set(_RELEASE, before) if before is not None else conf.unset(_RELEASE)

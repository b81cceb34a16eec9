"""Cleaning raw CSV rows into readings, and reports on what cleaning drops.

Raw rows carry every field as text (``date_raw``, ``site_raw``, ``pm25_raw``,
``pm10_raw``, ``no2_raw``) plus their ``source_file`` and ``line_no``.  The
rules:

* ``site`` is ``site_raw`` trimmed of spaces, tabs, CR and LF, with case and
  Unicode unchanged; NULL or empty drops the row (``missing_site``);
* ``datetime`` comes from the ISO forms of ``date_raw`` only; anything else
  drops the row (``bad_date``, which wins over ``missing_site``);
* measures are decimal numbers, ``NaN`` in any case, or NULL;
* repeats, negatives and sentinel values are kept.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from aeroframe.functions.shipping import ship_by_value
from aeroframe.functions.columns import parse_measure, parse_reading_time, trim_blanks

ship_by_value(sys.modules[__name__])

BAD_DATE = "bad_date"
MISSING_SITE = "missing_site"
RAW_FIELDS = ("date_raw", "site_raw", "pm25_raw", "pm10_raw", "no2_raw")


def parse_raw(raw: DataFrame) -> DataFrame:
    """Raw rows with parsed ``datetime, site, pm25, pm10, no2`` and a drop ``reason``.

    ``reason`` is NULL for rows that cleaning keeps.  Further ``*_raw`` columns
    are parsed as measures too.
    """
    site = trim_blanks("site_raw")
    texts = [c for c in raw.columns if c.endswith("_raw") and c not in ("date_raw", "site_raw")]
    parsed = raw.select(
        "source_file",
        "line_no",
        parse_reading_time("date_raw").alias("datetime"),
        site.alias("site"),
        *[parse_measure(c).alias(c.removesuffix("_raw")) for c in texts],
    )
    reason = F.when(F.col("datetime").isNull(), F.lit(BAD_DATE)).when(
        F.col("site").isNull() | (F.col("site") == ""), F.lit(MISSING_SITE)
    )
    return parsed.withColumn("reason", reason)


def clean_raw(raw: DataFrame) -> DataFrame:
    """The readings that survive cleaning: ``datetime, site`` and the measures."""
    return parse_raw(raw).where(F.col("reason").isNull()).drop("source_file", "line_no", "reason")


def rejected_rows(raw: DataFrame) -> DataFrame:
    """The rows cleaning drops: ``source_file, line_no, reason``."""
    return (
        parse_raw(raw)
        .where(F.col("reason").isNotNull())
        .select("source_file", "line_no", "reason")
    )


def file_audit(raw: DataFrame) -> DataFrame:
    """Per source file: lines, rows kept and dropped, and the span of kept times."""
    p = parse_raw(raw)
    kept = F.col("reason").isNull()
    return p.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(kept).alias("n_kept"),
        F.count_if(~kept).alias("n_dropped"),
        F.min(F.when(kept, F.col("datetime"))).alias("first_datetime"),
        F.max(F.when(kept, F.col("datetime"))).alias("last_datetime"),
    )


def repeated_files(raw: DataFrame) -> DataFrame:
    """Files whose rows repeat another file's rows exactly: ``source_file, duplicate_of``.

    A file's content is the set of its ``(line_no, date_raw, ..., no2_raw)``
    rows, NULL equal to NULL.  Candidate groups come from an order-free
    fingerprint per file -- the row count and two sums of independent 64- and
    32-bit row hashes, where each field's NULL flag is hashed too -- computed by
    one aggregate.  Every candidate is then confirmed exactly: its rows are
    joined to the rows of the group's first file on line number and null-safe
    equality of every field, and it is kept only when all its rows match.
    """
    fields = ["line_no", *RAW_FIELDS]
    flagged = [c for f in fields for c in (F.col(f).isNull(), F.col(f))]
    h64 = F.xxhash64(*flagged).cast("decimal(38,0)")
    h32 = F.hash(*flagged).cast("decimal(38,0)")
    prints = raw.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum(h64).alias("h64"), F.sum(h32).alias("h32")
    )
    groups = prints.groupBy("n_rows", "h64", "h32").agg(
        F.min("source_file").alias("duplicate_of"), F.count(F.lit(1)).alias("n_files")
    )
    candidates = (
        prints.join(groups.where(F.col("n_files") > 1), ["n_rows", "h64", "h32"])
        .where(F.col("source_file") != F.col("duplicate_of"))
        .select("source_file", "duplicate_of", "n_rows")
    )
    cand_rows = raw.join(candidates, "source_file").select(
        "source_file", "duplicate_of", *[F.col(f).alias(f"c_{f}") for f in fields]
    )
    first_rows = raw.join(
        candidates.select(F.col("duplicate_of").alias("source_file")).distinct(), "source_file"
    ).select(F.col("source_file").alias("duplicate_of"), *[F.col(f).alias(f"f_{f}") for f in fields])
    cond = [cand_rows["duplicate_of"] == first_rows["duplicate_of"]] + [
        F.col(f"c_{f}").eqNullSafe(F.col(f"f_{f}")) for f in fields
    ]
    matched = (
        cand_rows.join(first_rows, cond)
        .groupBy(cand_rows["source_file"])
        .agg(F.count(F.lit(1)).alias("n_matched"))
    )
    return (
        candidates.join(matched, "source_file")
        .where(F.col("n_matched") == F.col("n_rows"))
        .select("source_file", "duplicate_of")
    )


@F.pandas_udf(StringType())
def unicode_fold(names: pd.Series) -> pd.Series:
    """Unicode NFC followed by full lower-casing, on a batch of strings."""
    return names.map(lambda s: None if s is None else unicodedata.normalize("NFC", s).lower())


def site_variants(raw: DataFrame) -> DataFrame:
    """Raw site names that differ only by blanks, case or Unicode form.

    Rows are first counted per distinct ``site_raw`` string, so the Python
    normalisation runs once per distinct name, never per row.  For every
    normal form with two or more distinct strings: ``normal_form, variant,
    n_rows``.
    """
    names = raw.where(F.col("site_raw").isNotNull()).groupBy("site_raw").agg(
        F.count(F.lit(1)).alias("n_rows")
    )
    folded = names.withColumn("normal_form", unicode_fold(trim_blanks("site_raw"))).where(
        F.col("normal_form") != ""
    )
    multi = folded.groupBy("normal_form").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    return folded.join(multi, "normal_form").select(
        "normal_form", F.col("site_raw").alias("variant"), "n_rows"
    )

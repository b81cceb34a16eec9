"""Column helpers shared by the text operations."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The ASCII blanks that separate words: space, tab, line feed, vertical tab, form feed, return.
BLANK = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def word_count(text: Column) -> Column:
    """Number of words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def words(text: Column) -> Column:
    """The words of ``text`` in order; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), f"{BLANK}+"), "")


def running_totals(totals: DataFrame, group: str, key: str, size: str) -> DataFrame:
    """``_before``: the sum of ``size`` over smaller values of ``key`` in the same ``group``."""
    run = Window.partitionBy(group).orderBy(key).rowsBetween(Window.unboundedPreceding, -1)
    return totals.select(group, key, F.coalesce(F.sum(size).over(run), F.lit(0)).alias("_before"))

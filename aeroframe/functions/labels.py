"""Display text for figures shown on the dashboard."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from aeroframe.schema import UNIT


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def one_decimal(value: str | Column) -> Column:
    """The value with exactly one decimal, no grouping, '-' before negatives.

    Spark's ``format_number`` with the pattern ``0.0`` rounds the exact binary
    value half to even, so 0.25 gives ``0.2``, 0.35 gives ``0.3`` and -0.04
    gives ``-0.0``.
    """
    return F.call_function("format_number", _col(value), F.lit("0.0"))


def concentration_text(value: str | Column) -> Column:
    """One-decimal value followed by a space and the unit, e.g. ``15.4 µg/m³``."""
    return F.concat(one_decimal(value), F.lit(" " + UNIT))


def guideline_text(value: str | Column) -> Column:
    """A guideline as a whole number with the unit, e.g. ``15 µg/m³``."""
    return F.concat(_col(value).cast("long").cast("string"), F.lit(" " + UNIT))

"""Column expressions used inside the jobs; all are built-in Spark functions."""

from aeroframe.functions.columns import (
    day_start,
    parse_measure,
    parse_reading_time,
    to_date_value,
    trim_blanks,
    usable,
    week_start,
)
from aeroframe.functions.labels import concentration_text, guideline_text, one_decimal

__all__ = [
    "concentration_text",
    "day_start",
    "guideline_text",
    "one_decimal",
    "parse_measure",
    "parse_reading_time",
    "to_date_value",
    "trim_blanks",
    "usable",
    "week_start",
]

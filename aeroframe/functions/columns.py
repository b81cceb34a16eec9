"""Time, value and text expressions over reading columns.

Everything here returns a ``Column`` made of built-in functions, so it stays
inside whole-stage code generation and can be pushed into scans where Spark
allows it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed from both ends of raw text fields: space, tab, CR, LF.
BLANKS = " \t\r\n"

# Accepted reading-time text: YYYY-MM-DD, optionally followed by one space or
# 'T' and HH:MM or HH:MM:SS, with hour 00-23, minute and second 00-59.
ISO_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}([ T]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d)?)?$"

# Accepted measure text: optional sign, digits, optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?\d+(\.\d+)?([eE][+-]?\d+)?$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_date_value(value: str | dt.date | None) -> dt.date | None:
    """Accept a ``date``, a ``datetime`` or ``'YYYY-MM-DD'`` text and return a ``date``."""
    if value is None or isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.datetime):
        return value.date()
    return dt.date.fromisoformat(str(value))


def day_start(day: str | dt.date) -> Column:
    """Midnight of ``day`` as a ``timestamp_ntz`` literal.

    The literal is a constant cast, folded by the optimizer, so range filters on
    ``datetime`` reach the Parquet scan as pushed filters.
    """
    d = to_date_value(day)
    return F.lit(f"{d.isoformat()} 00:00:00").cast("timestamp_ntz")


def usable(value: str | Column) -> Column:
    """True when a measure is neither NULL nor NaN."""
    v = _col(value)
    return v.isNotNull() & ~F.isnan(v)


def week_start(ts: str | Column) -> Column:
    """Monday (a date) of the Monday-to-Sunday week holding ``ts``."""
    return F.trunc(F.to_date(_col(ts)), "week")


def trim_blanks(text: str | Column) -> Column:
    """Text with leading and trailing spaces, tabs, CR and LF removed."""
    return F.trim(_col(text), F.lit(BLANKS))


def _within_blanks(pattern: str) -> str:
    """``pattern`` for text not yet trimmed; casts ignore outer blanks, so most texts need no trimming."""
    return f"^[{BLANKS}]*{pattern[1:-1]}[{BLANKS}]*$"


def parse_reading_time(text: str | Column) -> Column:
    """Parse raw reading-time text into a ``timestamp_ntz``, or NULL.

    Accepts only the ISO forms of ``ISO_TIME_PATTERN`` after trimming; a bare
    date means midnight.  Day-first dates, ``24:00:00``, header words and other
    junk give NULL, and so do impossible calendar days such as February 30.
    """
    t = _col(text)
    return F.when(t.rlike(_within_blanks(ISO_TIME_PATTERN)), t.try_cast("timestamp_ntz"))


def parse_measure(text: str | Column) -> Column:
    """Parse raw measure text into a double.

    A decimal number gives its value (negatives and sentinels such as 9999
    included), ``NaN`` in any case gives NaN, and anything else -- ``No data``,
    empty text, NULL -- gives NULL.
    """
    t = _col(text)
    return F.when(t.rlike(_within_blanks(DECIMAL_PATTERN)), t.try_cast("double")).when(
        F.lower(trim_blanks(t)) == "nan", F.lit(float("nan"))
    )


EPOCH_DATE = dt.date(1970, 1, 1)
_MICROS_PER_DAY = 86_400_000_000


def wall_clock_micros(ts: str | Column) -> Column:
    """Microseconds from 1970-01-01 00:00 to a wall-clock time, with no time zone involved.

    Built from the date and the clock fields, which Spark reads from a
    ``timestamp_ntz`` as they are; differences of these values are exact
    durations between wall-clock times even where a session zone would skip or
    repeat an hour.
    """
    t = _col(ts)
    days = F.datediff(F.to_date(t), F.lit(EPOCH_DATE)).cast("long")
    clock = (F.hour(t) * 3600 + F.minute(t) * 60).cast("long") * 1_000_000
    seconds = (F.extract(F.lit("SECOND"), t) * 1_000_000).cast("long")
    return days * _MICROS_PER_DAY + clock + seconds


def micros_between(start: str | Column, end: str | Column) -> Column:
    """Microseconds from ``start`` to ``end`` (wall-clock times, negative if ``end`` is earlier)."""
    return wall_clock_micros(end) - wall_clock_micros(start)


def hours_since_epoch(ts: str | Column) -> Column:
    """Whole hours from 1970-01-01 00:00 to the hour holding ``ts``, with no time zone involved."""
    t = _col(ts)
    return F.datediff(F.to_date(t), F.lit(EPOCH_DATE)).cast("long") * 24 + F.hour(t)

"""Text normalisation used across grading tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def norm_key(col: Column) -> Column:
    """Trimmed (spaces) and lower-cased key text, e.g. an item id or a section."""
    return F.lower(F.trim(col))


def parse_decimal(text: Column) -> Column:
    """A plain decimal number written as text (surrounding spaces allowed) as a double;
    anything else ('15 points', 'NaN', '', NULL) gives NULL."""
    t = F.trim(text)
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast("double"))


def ntz_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 of a timestamp without time zone (no zone applied)."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ts)


def normalize_filter(col: Column, value: str, lower: bool = True, trim: bool = False) -> Column:
    """Equality after optional lower-casing and trimming of spaces."""
    c = col
    if trim:
        c = F.trim(c)
    if lower:
        c = F.lower(c)
    return c == F.lit(value.lower() if lower else value)

"""Exact handling of signed 64-bit ids written as text.

Casting such ids through double merges neighbouring 19-digit values, so integer
parsing goes through ``bigint`` and magnitudes through ``decimal(20,0)`` (which also
holds the magnitude of the smallest 64-bit value).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TEXT = r"^-?[0-9]+$"


def exact_integer(text: Column) -> Column:
    """The text as a bigint when it is a plain signed integer in range, else NULL."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("bigint"))


def integer_magnitude(value: Column) -> Column:
    """Absolute value of a bigint without overflow, as ``decimal(20,0)``."""
    return F.abs(value.cast("decimal(20,0)"))

"""Strict string parsing. Invalid values become null instead of raising an error.

Spark's casts are lenient: they trim whitespace, accept ``2024`` as a date, and read ``1d`` or ``NaN`` as numbers.
Each conversion therefore validates the format first and leaves range and calendar checks to the cast.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_PATTERN = r"[+-]?[0-9]+"
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"

# Accepted format for each SQL type. The "double" pattern is permissive, but among the strings it matches,
# the cast accepts exactly the valid decimal numbers.
_PATTERNS_BY_TYPE = {
    "int": _INTEGER_PATTERN,
    "bigint": _INTEGER_PATTERN,
    "double": r"[+-]?+[0-9.]++(?:[eE][+-]?[0-9]+)?",
    "date": _DATE_PATTERN,
    "timestamp_ntz": _DATE_PATTERN + r"T[0-9]{2}:[0-9]{2}:[0-9]{2}",
}


def parse_as(text: Column, sql_type: str) -> Column:
    """Parse ``text`` as ``sql_type``, returning null unless it matches that type's format with no padding.

    Integers must be in range, doubles finite, dates ``yyyy-MM-dd`` and timestamps ``yyyy-MM-ddTHH:mm:ss``.
    """
    parsed = F.when(
        text.rlike(rf"\A{_PATTERNS_BY_TYPE[sql_type]}\z"), text.try_cast(sql_type)
    )
    if sql_type == "double":
        # Unlike a CASE on the parsed value, nullif evaluates the cast only once.
        return F.nullif(F.nullif(parsed, F.lit(math.inf)), F.lit(-math.inf))
    return parsed


def is_finite(number: Column) -> Column:
    """Check that a double is neither infinite nor NaN. Relies on Spark ordering NaN above infinity."""
    return F.abs(number) < math.inf

"""Filter helpers that work around optimizer limitations in predicate pushdown and file skipping."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_KEEP = "_keep"


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter ``df`` without predicate pushdown, for conditions on columns that are expensive to compute.

    Spark pushes a filter below the projections it depends on by inlining their expressions once per
    reference, so a line can end up being parsed dozens of times. Exploding an array that has one
    element only for matching rows gives the same result and is not pushed down.
    """
    return df.withColumn(_KEEP, F.explode(F.when(condition, F.lit([True])))).drop(_KEEP)


def collect_distinct_dates(df: DataFrame, column: str) -> list[date | None]:
    """The different values of the date column ``name``. The calendar bounds their number."""
    return [row[column] for row in df.select(column).distinct().collect()]


def on_dates(column: str, dates: Sequence[date | None]) -> Column:
    """Build a predicate on literal ``dates``, which lets a scan skip files in a date-sorted table."""
    date_literals = ", ".join(
        f"DATE '{day.isoformat()}'" for day in dates if day is not None
    )
    matches = (
        F.expr(f"{column} IN ({date_literals})") if date_literals else F.lit(False)
    )
    return matches | F.col(column).isNull() if None in dates else matches

"""String column helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def empty_to_null(name: str) -> Column:
    """Replace empty strings in column ``name`` with null. Whitespace and case are preserved."""
    return F.nullif(F.col(name), F.lit("")).alias(name)


def order_key(region: Column, order_id: Column) -> Column:
    """Build an order's business key, e.g. ``EU-17``, or just the id when the region is null."""
    return F.concat_ws("-", region, order_id)


def folder_of(path: Column) -> Column:
    """Return the part of ``path`` before the last slash, or an empty string if there is no slash."""
    return F.left(path, F.length(path) - F.length(file_name_of(path)) - 1)


def file_name_of(path: Column) -> Column:
    """Return the part of ``path`` after the last slash."""
    return F.substring_index(path, "/", -1)

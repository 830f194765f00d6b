"""Parse raw CSV lines into orders.

Input is one row per line, as in ``sources.lines``. Line 1 of a file is its header; every subsequent
non-blank line is a data line, with its fields in schema order.
"""

import csv
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.functions.parsing import parse_as
from tillhouse.operators.filters import filter_without_pushdown
from tillhouse.schemas import ORDERS
from tillhouse.sources.lines import BYTE_ORDER_MARK

TOO_FEW_FIELDS = "too_few_fields"
TOO_MANY_FIELDS = "too_many_fields"
UNEXPECTED_HEADER = "unexpected_header"

# Matches a field and its trailing comma. A field that is not properly quoted ends at the next comma.
_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^,]*+),'


class MalformedLineError(ValueError):
    """Raised when a strict load encounters a line that does not match the schema."""


@dataclass(frozen=True)
class DeliveryStats:
    """The most common header, file count and data volume of a set of delivered files."""

    header: str
    files: int
    data_lines: int
    data_bytes: int


def is_data_line() -> Column:
    """Check that a line is neither a header nor blank."""
    return (F.col("line_no") > 1) & (F.trim("line_text") != "")


def compute_delivery_stats(lines: DataFrame) -> DeliveryStats:
    """Compute delivery statistics in one pass. If no file has a header, use the order schema's column names."""
    line_bytes = F.when(is_data_line(), F.octet_length("line_text") + 1)
    is_first_line = F.col("line_no") == 1
    stats_by_header = lines.groupBy(
        F.when(is_first_line & (F.trim("line_text") != ""), F.col("line_text")).alias(
            "header"
        )
    ).agg(
        F.count_if(is_first_line).alias("files"),
        F.count(line_bytes).alias("lines"),
        F.sum(line_bytes).alias("bytes"),
    )
    most_common_header = F.min_by(
        "header", F.struct(F.col("header").isNull(), -F.col("files"), "header")
    )
    header, *totals = stats_by_header.agg(
        most_common_header,
        *[F.zeroifnull(F.sum(name)) for name in ("files", "lines", "bytes")],
    ).first()
    return DeliveryStats(
        header.removeprefix(BYTE_ORDER_MARK) if header else ",".join(ORDERS.names),
        *totals,
    )


def with_fields(lines: DataFrame) -> DataFrame:
    """Add a ``fields`` array containing the unquoted field values of each line.

    ``from_csv`` is avoided because it does not expose the field count and fails the job on very wide lines.
    """
    line = F.col("line_text")
    unquoted_fields = F.transform(
        F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_FIELD_PATTERN)),
        _unquote,
    )
    return lines.withColumn(
        "fields",
        F.when(line.contains('"'), unquoted_fields).otherwise(F.split(line, ",")),
    )


def read_untyped(lines: DataFrame) -> DataFrame:
    """Parse data lines into string columns named after the header. Values are unquoted but not otherwise cleaned.

    If the header is shorter than the order schema, unnamed order fields get positional names such as ``_c12``.
    """
    header = compute_delivery_stats(lines.filter(F.col("line_no") == 1)).header
    column_names = next(csv.reader([header]))
    data_lines = with_fields(lines.filter(is_data_line()))
    if len(column_names) < len(ORDERS):
        max_field_count = data_lines.agg(F.max(F.size("fields"))).first()[0] or 0
        column_names += [
            f"_c{index}"
            for index in range(len(column_names), min(max_field_count, len(ORDERS)))
        ]
    return data_lines.select(
        *[
            _parse_field(index, "string").alias(name)
            for index, name in enumerate(column_names)
        ]
    )


def read_typed(lines: DataFrame, schema: StructType = ORDERS) -> DataFrame:
    """Parse data lines into typed columns. Invalid fields become null; the rest of the row is kept."""
    return with_fields(lines.filter(is_data_line())).select(*_typed_columns(schema))


def check_lines(lines: DataFrame, schema: StructType = ORDERS) -> DataFrame:
    """Add the typed columns and a ``reason`` column explaining why a line is malformed (null if valid).

    A field count mismatch takes precedence; otherwise the reason is the name of the first column that fails to parse.
    """
    parse_errors = [
        F.when(F.col(name).isNull() & (F.get("fields", index) != ""), name)
        for index, name in enumerate(schema.names)
    ]
    field_count = F.size("fields")
    field_count_error = F.when(field_count < len(schema), TOO_FEW_FIELDS).when(
        field_count > len(schema), TOO_MANY_FIELDS
    )
    parsed_lines = with_fields(lines).select("*", *_typed_columns(schema))
    return parsed_lines.withColumn(
        "reason", F.coalesce(field_count_error, *parse_errors)
    ).drop("fields")


def find_malformed_lines(lines: DataFrame, schema: StructType = ORDERS) -> DataFrame:
    """Return every data line that would fail a strict load, with its file name, line number and reason."""
    parsed_lines = check_lines(lines.filter(is_data_line()), schema)
    malformed_lines = filter_without_pushdown(parsed_lines, F.col("reason").isNotNull())
    return malformed_lines.select("file_name", "line_no", "line_text", "reason")


def find_header_mismatches(lines: DataFrame, schema: StructType = ORDERS) -> DataFrame:
    """Return the ``file_name`` of every file whose header does not list the ``schema`` columns in order."""
    header = F.replace(F.lower("line_text"), F.lit(BYTE_ORDER_MARK))
    header_lines = with_fields(
        lines.filter(F.col("line_no") == 1).withColumn("line_text", header)
    )
    return header_lines.filter(F.col("fields") != F.lit(schema.names)).select(
        "file_name"
    )


def validate_lines(lines: DataFrame, schema: StructType = ORDERS) -> None:
    """Raise ``MalformedLineError`` at the first unexpected header or malformed line found."""
    header_mismatch = find_header_mismatches(lines, schema).first()
    if header_mismatch:
        raise MalformedLineError(
            f"{header_mismatch['file_name']}, line 1: {UNEXPECTED_HEADER}"
        )
    malformed_line = find_malformed_lines(lines, schema).first()
    if malformed_line:
        raise MalformedLineError(
            f"{malformed_line['file_name']}, line {malformed_line['line_no']}: {malformed_line['reason']}"
        )


def _unquote(part: Column) -> Column:
    """Strip a quoted field's enclosing quotes and unescape the doubled quotes inside it."""
    unescaped = F.replace(
        F.substring(part, 2, F.length(part) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(part.startswith('"') & part.endswith('"'), unescaped).otherwise(part)


def _typed_columns(schema: StructType) -> Sequence[Column]:
    return [
        _parse_field(index, field.dataType.simpleString()).alias(field.name)
        for index, field in enumerate(schema)
    ]


def _parse_field(index: int, sql_type: str) -> Column:
    """Parse the element of ``fields`` at zero-based ``index``, returning null if it is missing, empty or invalid."""
    text = F.get("fields", index)
    return (
        F.nullif(text, F.lit("")) if sql_type == "string" else parse_as(text, sql_type)
    )

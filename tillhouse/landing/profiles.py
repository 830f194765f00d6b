"""Profile a delivery: file sizes and inferred column types."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.parsing import parse_as
from tillhouse.landing.parse import is_data_line, with_fields
from tillhouse.schemas import ORDERS
from tillhouse.sources.tables import create_dataframe

# Compatible types, ordered from narrowest to widest. Any other mix falls back to string.
_TYPE_FAMILIES = (("int", "bigint", "double"), ("date", "timestamp"))


def profile_files(lines: DataFrame) -> DataFrame:
    """Count the lines, data rows and bytes of each file, assuming one byte per line terminator."""
    line_bytes = F.octet_length("line_text").cast("bigint")
    return lines.groupBy("file_name").agg(
        F.count("*").alias("line_count"),
        F.count_if(is_data_line()).alias("data_rows"),
        F.sum(line_bytes + 1).alias("size_bytes"),
        F.max(line_bytes).alias("longest_line_bytes"),
    )


def infer_column_types(
    lines: DataFrame, column_names: Sequence[str] = tuple(ORDERS.names)
) -> DataFrame:
    """Infer the narrowest type for each column and count the values that can only be read as strings.

    Spark's schema inference returns only the type. The count reveals when just a few invalid values
    prevent a column from being inferred as a number or a date.
    """
    field_values = F.slice("fields", 1, len(column_names))
    type_counts = (
        with_fields(lines.filter(is_data_line()))
        .select(F.posexplode(field_values).alias("position", "text"))
        .filter(F.col("text") != "")
        .withColumn("integer", parse_as(F.col("text"), "bigint"))
        .groupBy(
            "position", _infer_value_type(F.col("text"), F.col("integer")).alias("kind")
        )
        .count()
    )
    columns = create_dataframe(
        lines.sparkSession, enumerate(column_names), "position int, column_name string"
    )
    return (
        columns.join(type_counts, "position", "left")
        .groupBy("column_name")
        .agg(
            _common_type(F.collect_set("kind")).alias("inferred_type"),
            F.zeroifnull(F.sum("count")).alias("filled_values"),
            F.zeroifnull(
                F.sum(F.when(F.col("kind") == "string", F.col("count")))
            ).alias("string_values"),
        )
    )


def _infer_value_type(text: Column, bigint_value: Column) -> Column:
    """Infer the narrowest type of a value from its text and the result of parsing it as a bigint."""
    return (
        F.when(bigint_value.between(-(2**31), 2**31 - 1), "int")
        .when(bigint_value.isNotNull(), "bigint")
        .when(
            text >= "A", "string"
        )  # Letters sort after digits and signs, so skip the remaining parse attempts.
        .when(parse_as(text, "double").isNotNull(), "double")
        .when(parse_as(text, "date").isNotNull(), "date")
        .when(parse_as(text, "timestamp_ntz").isNotNull(), "timestamp")
        .otherwise("string")
    )


def _common_type(value_types: Column) -> Column:
    """Return the narrowest type that all ``value_types`` can be widened to."""
    common_type = F.when(F.size(value_types) == 0, "string")
    for family in _TYPE_FAMILIES:
        for rank, type_name in enumerate(family, start=1):
            common_type = common_type.when(
                F.size(F.array_except(value_types, F.lit(list(family[:rank])))) == 0,
                type_name,
            )
    return common_type.otherwise("string")

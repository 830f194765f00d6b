"""Read CSV folders with an explicit, all-string or inferred schema. Every file must have a header."""

import uuid

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampNTZType, TimestampType

# RFC 4180: quotes inside a quoted value are doubled, and leading and trailing spaces are part of the value.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    # If unset, the reader defaults to the NUL character and drops it from quoted values.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    *,
    strict: bool = True,
    line_breaks: bool = True,
) -> DataFrame:
    """Read CSV files with an explicit schema, which each file's header must match.

    Empty fields are read as null. Timestamps that include a time zone are normalized to UTC.

    With ``strict``, a row with too few or too many fields, or with a value of the wrong type, fails
    the job; otherwise, fields that cannot be parsed become null.

    ``line_breaks`` allows line breaks inside quoted values, but limits parallelism to one task per file.
    Disable it for very large files that are known to have none, so that Spark can split them.
    """
    # Only TimestampType parses timestamps both with and without a time zone.
    ntz_cols = get_timestamp_ntz_columns(schema)
    read_schema = StructType(
        [
            StructField(f.name, TimestampType()) if f.name in ntz_cols else f
            for f in schema
        ]
    )
    reader = (
        _create_csv_reader(spark, line_breaks)
        .schema(read_schema)
        .options(enforceSchema=False, timeZone="UTC")
    )
    df = (
        _force_full_parse(reader.csv(path, mode="FAILFAST"))
        if strict
        else reader.csv(path)
    )
    return df.withColumns({name: _to_utc_timestamp_ntz(df[name]) for name in ntz_cols})


def read_csv_untyped(
    spark: SparkSession, path: str, *, line_breaks: bool = True
) -> DataFrame:
    """Read every column as a string, taking column names from the header."""
    return _create_csv_reader(spark, line_breaks).csv(path)


def read_csv_inferred(
    spark: SparkSession, path: str, *, line_breaks: bool = True
) -> DataFrame:
    """Read CSV files with schema inference. This takes an extra pass over all files, so use it only for exploration."""
    return _create_csv_reader(spark, line_breaks).option("inferSchema", True).csv(path)


def get_timestamp_ntz_columns(schema: StructType) -> list[str]:
    """Return the names of the TIMESTAMP_NTZ columns in ``schema``."""
    return [
        column.name
        for column in schema
        if isinstance(column.dataType, TimestampNTZType)
    ]


def _to_utc_timestamp_ntz(timestamp: Column) -> Column:
    """Convert ``timestamp`` to TIMESTAMP_NTZ in UTC. A cast would use the session time zone."""
    return F.timestamp_add(
        "MICROSECOND",
        F.unix_micros(timestamp),
        F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"),
    )


def _create_csv_reader(spark: SparkSession, line_breaks: bool) -> DataFrameReader:
    return spark.read.options(**CSV_OPTIONS, multiLine=line_breaks)


def _force_full_parse(df: DataFrame) -> DataFrame:
    """Prevent column pruning and predicate pushdown in a CSV scan.

    Spark validates only the columns a query uses, in the rows that pass its filters, so a malformed row could
    go undetected even in FAILFAST mode. Observing a count over all columns forces the scan to parse them all.
    """
    complete_row_count = F.call_function("count", *[df[name] for name in df.columns])
    return df.observe(
        f"strict_csv_{uuid.uuid4().hex}", complete_row_count.alias("complete_rows")
    )

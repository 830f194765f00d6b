"""CSV jobs that run on a data directory, whose ``order_csv_lines`` table is an archived landing folder."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.landing import parse, profiles
from tillhouse.landing.compaction import compact_lines, count_compacted_lines
from tillhouse.landing.export import audit_raw_zone, export_raw_zone
from tillhouse.landing.load import load_orders
from tillhouse.schemas import CUSTOMERS
from tillhouse.sinks.csv import write_csv
from tillhouse.sinks.sizing import DEFAULT_TARGET_FILE_SIZE, FileSize
from tillhouse.sources.csv import read_csv
from tillhouse.sources.tables import read_star, read_table
from tillhouse.workspace import generate_unique_folder_path


def raw_zone_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the star schema tables as CSV folders under ``output`` and return their record and file counts."""
    base_path = output or generate_unique_folder_path(spark, "lake")
    export_raw_zone(read_star(spark, data_dir), base_path)
    return audit_raw_zone(spark, base_path)


def customers_csv_roundtrip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the customers as CSV and read them back, preserving quotes, line breaks and padding."""
    output = output or generate_unique_folder_path(spark, "customers_csv")
    write_csv(read_table(spark, data_dir, "customers_raw"), output)
    return read_csv(spark, output, CUSTOMERS)


def csv_untyped_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed orders as string columns, taking column names from the CSV header."""
    return parse.read_untyped(_read_csv_lines(spark, data_dir))


def csv_typed_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed orders with the declared schema, keeping the parseable fields of malformed lines."""
    return parse.read_typed(_read_csv_lines(spark, data_dir))


def csv_inferred_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each landed column and count the values that parse only as strings."""
    return profiles.infer_column_types(_read_csv_lines(spark, data_dir))


def csv_malformed_rows(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return the lines that violate the order schema, with the reason. If ``strict``, raise on any such line."""
    lines = _read_csv_lines(spark, data_dir)
    if strict:
        parse.validate_lines(lines)
    return parse.find_malformed_lines(lines)


def csv_to_parquet_load(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Load the landed orders into a typed Parquet table and quarantine the malformed lines."""
    output = output or generate_unique_folder_path(spark, "landed_orders")
    return load_orders(_read_csv_lines(spark, data_dir), output, strict=strict).orders()


def landing_file_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line count, row count and size in bytes of each landed file."""
    return profiles.profile_files(_read_csv_lines(spark, data_dir))


def small_file_compaction(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    target_bytes: int = DEFAULT_TARGET_FILE_SIZE.target_bytes,
) -> DataFrame:
    """Compact the landed files to about ``target_bytes`` each and count the occurrences of each output line."""
    output = output or generate_unique_folder_path(spark, "compacted_csv")
    return count_compacted_lines(
        spark,
        compact_lines(_read_csv_lines(spark, data_dir), output, FileSize(target_bytes)),
    )


def _read_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_csv_lines")

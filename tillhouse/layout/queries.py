"""Storage layout jobs that run on a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.layout import listings, rewrites, skipping
from tillhouse.sinks.parquet import write_sized
from tillhouse.sinks.sizing import DEFAULT_TARGET_FILE_SIZE, FileSize, get_folder_stats
from tillhouse.sources.tables import read_orders, read_table
from tillhouse.workspace import generate_unique_folder_path


def file_layout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report file counts, sizes and the fraction of files under 128 MiB for each folder in the lake listing."""
    return listings.audit_folders(read_table(spark, data_dir, "lake_files"))


def compaction_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan which small files to merge in each folder to produce files of 128 to 512 MiB."""
    return listings.plan_compaction(read_table(spark, data_dir, "lake_files"))


def size_targeted_write(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    target_bytes: int = DEFAULT_TARGET_FILE_SIZE.target_bytes,
) -> DataFrame:
    """Write the orders in files of about ``target_bytes`` and return row and file statistics for the output."""
    output = output or generate_unique_folder_path(spark, "orders_sized")
    written_df = write_sized(
        read_orders(spark, data_dir), output, FileSize(target_bytes)
    )
    folder_stats = get_folder_stats(spark, output)
    return written_df.agg(
        F.count("*").alias("row_count"),
        F.count_distinct("order_id").alias("distinct_orders"),
        F.lit(folder_stats.file_count).cast("bigint").alias("file_count"),
        F.lit(folder_stats.total_bytes).cast("bigint").alias("total_bytes"),
        F.lit(folder_stats.largest_bytes).cast("bigint").alias("largest_bytes"),
    )


def orders_by_region_layout(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the orders partitioned by region and return each partition's row count, order count and date range."""
    output = output or generate_unique_folder_path(spark, "orders_by_region")
    written_df = rewrites.write_by_region(read_orders(spark, data_dir), output)
    return written_df.groupBy("region").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("order_id").alias("distinct_orders"),
        F.min("order_date").alias("first_date"),
        F.max("order_date").alias("last_date"),
    )


def sorted_orders_rewrite(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files: int | None = None,
) -> DataFrame:
    """Write the orders sorted by date and return each row's position in the written table."""
    output = output or generate_unique_folder_path(spark, "orders_by_date")
    written_df = rewrites.write_by_date(read_orders(spark, data_dir), output, files)
    return rewrites.with_row_numbers(written_df).select(
        "row_no", "order_id", "order_date"
    )


def zorder_orders_rewrite(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files: int | None = None,
) -> DataFrame:
    """Write the orders z-ordered by customer and date and return each row's z-value."""
    output = output or generate_unique_folder_path(spark, "orders_zordered")
    written_df = rewrites.write_by_customer_and_date(
        read_orders(spark, data_dir), output, files
    )
    return written_df.select("order_id", "customer_id", "order_date", "z_value")


def layout_skipping_comparison(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files: int | None = None,
) -> DataFrame:
    """Compare files read per date or customer point lookup across unsorted, date-sorted and z-ordered layouts."""
    orders = read_orders(spark, data_dir)
    files = files or max(
        skipping.BENCHMARK_FILE_COUNT, rewrites.default_file_count(orders)
    )
    return skipping.compare_layouts(
        orders, output or generate_unique_folder_path(spark, "layout_trials"), files
    )

"""Jobs that write synthetic tables as CSV, sized by default to match the source tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.generator import tables
from tillhouse.generator.raw_zone import build_raw_zone
from tillhouse.quality.profiles import count_star_rows
from tillhouse.sinks.csv import write_csv
from tillhouse.sources.tables import read_star, read_table
from tillhouse.workspace import generate_unique_folder_path


def generate_customers(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    count: int | None = None,
) -> DataFrame:
    """Write ``count`` synthetic customers as CSV. Defaults to one per distinct source customer id."""
    if count is None:
        count = (
            read_table(spark, data_dir, "customers_raw")
            .select("customer_id")
            .distinct()
            .count()
        )
    customers = tables.practice_customers(spark, count)
    write_csv(customers, output or generate_unique_folder_path(spark, "customers_csv"))
    return customers


def generate_products(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    count: int | None = None,
) -> DataFrame:
    """Write ``count`` synthetic products as CSV. Defaults to one per source product row."""
    if count is None:
        count = read_table(spark, data_dir, "products_raw").count()
    products = tables.practice_products(spark, count)
    write_csv(products, output or generate_unique_folder_path(spark, "products_csv"))
    return products


def generate_skewed_orders(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    sizes: tables.Sizes | None = None,
    skew: tables.Skew = tables.DEFAULT_SKEW,
    files: int | None = None,
) -> DataFrame:
    """Write synthetic orders, skewed by customer, product and region, as small CSV files."""
    orders = tables.generate_orders(
        spark, sizes or _infer_sizes(spark, data_dir), skew, files
    )
    write_csv(orders, output or generate_unique_folder_path(spark, "orders_csv"))
    return orders


def build_practice_dataset(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    sizes: tables.Sizes | None = None,
    skew: tables.Skew = tables.DEFAULT_SKEW,
    files: int | None = None,
) -> DataFrame:
    """Build a complete synthetic raw zone under ``output`` and return its expected and measured counts."""
    sizes = sizes or _infer_sizes(spark, data_dir, least_orders=1)
    return build_raw_zone(
        spark,
        output or generate_unique_folder_path(spark, "practice_lake"),
        sizes,
        skew,
        files,
    )


def _infer_sizes(
    spark: SparkSession, data_dir: str, least_orders: int = 0
) -> tables.Sizes:
    id_counts = dict(
        count_star_rows(read_star(spark, data_dir))
        .select("table_name", "distinct_ids")
        .collect()
    )
    return tables.Sizes(
        max(least_orders, id_counts["orders_raw"]),
        max(1, id_counts["customers_raw"]),
        max(1, id_counts["products_raw"]),
    )

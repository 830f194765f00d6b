"""Entry points for running the data quality jobs on a data directory."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tillhouse.quality import amounts, keys, profiles
from tillhouse.quality.subset import write_subset
from tillhouse.quality.validation import validate_orders
from tillhouse.sinks.parquet import write_parquet
from tillhouse.sources.tables import read_orders, read_star, read_table
from tillhouse.workspace import generate_unique_folder_path


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and distinct ids in the orders, customers and products tables."""
    return profiles.count_star_rows(read_star(spark, data_dir))


def order_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filled rows, different values and the commonest value's rows for each order column."""
    return profiles.profile_columns(read_orders(spark, data_dir))


def orders_head_preview(
    spark: SparkSession, data_dir: str, num_rows: int = 20
) -> DataFrame:
    """Return a deterministic preview of the ``num_rows`` rows with the smallest order ids."""
    return read_orders(spark, data_dir).orderBy("order_id").limit(num_rows)


def orders_sanity_sample(
    spark: SparkSession, data_dir: str, num_rows: int = 100
) -> DataFrame:
    """Return ``num_rows`` arbitrary order rows as a cheap sanity check."""
    return read_orders(spark, data_dir).limit(num_rows)


def amount_parse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count parsed, missing and unparseable amount strings per region and status."""
    return amounts.audit_parsing(read_orders(spark, data_dir))


def amount_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose stated amount is inconsistent with their quantity, price and discount."""
    return amounts.find_mismatches(read_orders(spark, data_dir))


def order_validation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write valid and quarantined orders to separate partitions and return the rule violations."""
    output = output or generate_unique_folder_path(spark, "validated_orders")
    return validate_orders(read_orders(spark, data_dir), output).violations()


def orders_deduplicated(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write deduplicated orders with their occurrence counts."""
    output = output or generate_unique_folder_path(spark, "distinct_orders")
    return write_parquet(
        keys.deduplicate_with_counts(read_orders(spark, data_dir)), output
    )


def join_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the completed orders and revenue that the report joins drop or duplicate."""
    return keys.audit_join_loss(read_star(spark, data_dir))


def customer_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate customer ids and the join fan-out they cause."""
    customers = read_table(spark, data_dir, "customers_raw")
    return keys.find_customer_conflicts(customers, read_orders(spark, data_dir))


def smoke_test_subset(
    spark: SparkSession, data_dir: str, output: str | None = None, fraction: float = 0.1
) -> DataFrame:
    """Sample a ``fraction`` of the star schema into a new data directory and count each order's matches in it."""
    subset = write_subset(
        read_star(spark, data_dir),
        output or generate_unique_folder_path(spark, "subset"),
        fraction,
    )
    id_columns = ["order_id", "customer_id", "product_id"]
    match_counts = keys.with_match_counts(
        replace(subset, orders=subset.orders.select(*id_columns).distinct())
    )
    return match_counts.select(*id_columns, "customer_rows", "product_rows")

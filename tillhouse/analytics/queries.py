"""Analytics queries that run against a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.analytics import customers, products, revenue
from tillhouse.analytics.accounts import link_accounts
from tillhouse.sinks.parquet import write_single_file
from tillhouse.sources.tables import read_orders, read_star, read_table
from tillhouse.workspace import generate_unique_folder_path


def single_file_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export monthly order counts and revenue per region as a single sorted Parquet file."""
    report = revenue.aggregate_monthly_by_region(read_orders(spark, data_dir))
    sort_keys = [F.asc_nulls_last("month_start"), F.asc_nulls_last("region")]
    return write_single_file(
        report,
        output or generate_unique_folder_path(spark, "monthly_revenue"),
        sort_keys,
    )


def revenue_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up revenue, orders and customers by region, category and channel, with subtotals and a grand total."""
    return revenue.rollup_revenue(read_star(spark, data_dir))


def segment_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by customer segment and product category."""
    return revenue.aggregate_by_segment_and_category(read_star(spark, data_dir))


def rolling_region_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily revenue and rolling seven-day totals per region."""
    return revenue.compute_rolling_week_by_region(read_orders(spark, data_dir))


def status_rates_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders by status per channel and payment method, including statuses that the reports filter out."""
    return revenue.compute_status_rates(read_orders(spark, data_dir))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of order amounts per region and channel."""
    return revenue.estimate_amount_quantiles(read_orders(spark, data_dir))


def category_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue, cost and margin per product category and brand."""
    return products.compute_margins(
        read_orders(spark, data_dir), read_table(spark, data_dir, "products_raw")
    )


def top_products_per_category(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return the ``count`` most ordered products in each category."""
    product_dim = read_table(spark, data_dir, "products_raw")
    return products.rank_top_products(read_orders(spark, data_dir), product_dim, count)


def customer_revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all paying customers by revenue and compute their cumulative share of the total."""
    return customers.revenue_concentration(read_orders(spark, data_dir))


def signup_cohort_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active customers per monthly cohort for each month before or after sign-up."""
    return customers.cohort_activity(
        read_orders(spark, data_dir), read_table(spark, data_dir, "customers_raw")
    )


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers with completed orders per month and region."""
    return customers.estimate_monthly_buyers(read_orders(spark, data_dir))


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customer accounts that are transitively linked by shared email addresses."""
    return link_accounts(read_table(spark, data_dir, "customers_raw"))

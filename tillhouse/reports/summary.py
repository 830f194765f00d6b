"""Daily summary of revenue, orders and distinct customers by date, region, product category and channel."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.money import sum_as_dollars
from tillhouse.plans.sizes import fits_broadcast
from tillhouse.reports.sales import get_categorized_sales, aggregate_customer_totals
from tillhouse.sinks.parquet import write_finely_partitioned, write_partitioned
from tillhouse.sources.tables import StarSchema

SUMMARY_KEYS = ("order_date", "region", "category", "channel")
SUMMARY_SCHEMA = (
    "order_date date, region string, category string, channel string, "
    "total_revenue double, order_count bigint, distinct_customers bigint"
)


def summarize_star(star: StarSchema) -> DataFrame:
    """Build the daily summary from completed orders that match a customer and a product."""
    return summarize_days(get_categorized_sales(star), star.customers)


def summarize_days(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Summarize ``get_categorized_sales`` output. Orders with unparseable amounts are counted but add no revenue."""
    return (
        aggregate_customer_totals(sales, customers, by=SUMMARY_KEYS)
        .groupBy(*SUMMARY_KEYS)
        .agg(
            sum_as_dollars("cents").alias("total_revenue"),
            F.sum("orders").alias("order_count"),
            F.count("*").alias("distinct_customers"),
        )
    )


def filter_by_segment(star: StarSchema, segment: str) -> StarSchema:
    """Return the star schema with customers filtered to an exact match on ``segment``.

    If the segment is small enough to broadcast, a semi join drops other customers' orders in the scan stage.
    """
    customers = star.customers.filter(F.col("segment") == segment)
    customer_ids = customers.select("customer_id")
    orders = star.orders
    if fits_broadcast(customer_ids):
        orders = orders.join(F.broadcast(customer_ids), "customer_id", "left_semi")
    return StarSchema(orders, customers, star.products)


def write_by_region(summary: DataFrame, path: str) -> DataFrame:
    """Write the summary partitioned by region."""
    return write_partitioned(summary, path, ["region"])


def write_by_region_and_date(summary: DataFrame, path: str) -> DataFrame:
    """Write the summary partitioned by region, then by order date."""
    return write_finely_partitioned(summary, path, ["region", "order_date"])


def read_summary(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored summary, regardless of its partition layout."""
    summary = spark.read.schema(SUMMARY_SCHEMA).parquet(path)
    return summary.select(
        *SUMMARY_KEYS, "total_revenue", "order_count", "distinct_customers"
    )


def read_region(spark: SparkSession, path: str, region: str | None) -> DataFrame:
    """Read one region of a summary partitioned by region. Partition pruning skips the other regions' files."""
    return read_summary(spark, path).filter(F.col("region").eqNullSafe(region))

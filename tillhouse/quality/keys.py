"""Audits of duplicate and missing keys and their effect on joins."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tillhouse.functions.money import sum_as_dollars
from tillhouse.operators.joins import star_join
from tillhouse.reports.sales import get_completed_with_amounts
from tillhouse.sources.tables import StarSchema


def deduplicate_with_counts(orders: DataFrame) -> DataFrame:
    """Deduplicate orders without altering their values, adding the occurrence count as ``copies``."""
    # Exclude double columns from the grouping keys, because grouping normalizes -0.0 to 0.0.
    double_columns = [
        field.name for field in orders.schema if isinstance(field.dataType, DoubleType)
    ]
    deduplicated = orders.groupBy(
        *[name for name in orders.columns if name not in double_columns]
    ).agg(
        F.count("*").alias("copies"),
        *[F.first(name).alias(name) for name in double_columns]
    )
    return deduplicated.select(*orders.columns, "copies")


def with_match_counts(star: StarSchema) -> DataFrame:
    """Add ``customer_rows`` and ``product_rows``, the number of rows each order matches in each dimension."""
    key_counts = {
        "customer_id": star.customers.groupBy("customer_id").agg(
            F.count("*").alias("customer_rows")
        ),
        "product_id": star.products.groupBy("product_id").agg(
            F.count("*").alias("product_rows")
        ),
    }
    joined = star_join(star.orders, key_counts, spread_by="order_id", how="left")
    return joined.fillna(0, ["customer_rows", "product_rows"])


def audit_join_loss(star: StarSchema) -> DataFrame:
    """Aggregate completed order count, joined row count and revenue by dimension match type."""
    orders = get_completed_with_amounts(star.orders).select(
        "order_id", "customer_id", "product_id", "cents"
    )
    return (
        with_match_counts(StarSchema(orders, star.customers, star.products))
        .groupBy(
            _classify_match("customer_id", "customer_rows").alias("customer_match"),
            _classify_match("product_id", "product_rows").alias("product_match"),
        )
        .agg(
            F.count("*").alias("order_rows"),
            F.sum(F.col("customer_rows") * F.col("product_rows")).alias("joined_rows"),
            sum_as_dollars("cents").alias("revenue"),
        )
    )


def find_customer_conflicts(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Return duplicate customer ids with their version and segment counts and the resulting join fan-out."""
    versions = customers.groupBy(*customers.columns).count()
    conflicts = (
        versions.groupBy("customer_id")
        .agg(
            F.sum("count").alias("row_count"),
            F.count("*").alias("version_count"),
            # Wrap in a struct so that a null segment counts as a distinct value.
            F.count_distinct(F.struct("segment")).alias("segment_count"),
        )
        .filter(F.col("row_count") > 1)
    )
    order_counts = orders.groupBy("customer_id").agg(F.count("*").alias("order_rows"))
    return (
        conflicts.join(order_counts, "customer_id", "left")
        .fillna(0, ["order_rows"])
        .withColumn("extra_joined_rows", F.col("order_rows") * (F.col("row_count") - 1))
    )


def _classify_match(join_key: str, match_count_column: str) -> Column:
    return (
        F.when(F.col(join_key).isNull(), "null_key")
        .when(F.col(match_count_column) == 0, "unknown")
        .when(F.col(match_count_column) == 1, "single")
        .otherwise("multiple")
    )

"""Product metrics. Orders are pre-aggregated by product so that a hot key cannot skew the join."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import to_cents, to_dollars, sum_as_dollars, round_cents
from tillhouse.functions.parsing import is_finite
from tillhouse.operators.grouping import top_per_group
from tillhouse.reports.sales import get_completed_with_amounts


def compute_margins(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Compute revenue, cost and margin by category and brand for completed orders with an amount, quantity and cost."""
    product_sales = (
        get_completed_with_amounts(orders.filter(F.col("quantity").isNotNull()))
        .groupBy("product_id")
        .agg(
            F.count("cents").alias("orders"),
            F.sum(F.when(F.col("cents").isNotNull(), F.col("quantity"))).alias("units"),
            F.sum("cents").alias("cents"),
        )
        .filter(F.col("orders") > 0)
    )
    cost_cents = F.col("units") * to_cents(F.col("cost"))
    return (
        product_sales.join(products.filter(is_finite(F.col("cost"))), "product_id")
        .groupBy("category", "brand")
        .agg(
            F.sum("orders").alias("order_count"),
            F.sum("units").alias("units"),
            sum_as_dollars("cents").alias("revenue"),
            sum_as_dollars(cost_cents).alias("total_cost"),
            to_dollars(round_cents(F.sum("cents") - F.sum(cost_cents))).alias("margin"),
        )
    )


def rank_top_products(orders: DataFrame, products: DataFrame, count: int) -> DataFrame:
    """Return the top ``count`` products per category by completed orders, breaking ties by lowest product id."""
    product_sales = (
        get_completed_with_amounts(orders)
        .groupBy("product_id")
        .agg(
            F.count("*").alias("order_count"), sum_as_dollars("cents").alias("revenue")
        )
    )
    sort_keys = [F.desc("order_count"), "product_id"]
    ranked = top_per_group(
        product_sales.join(products, "product_id"),
        ["category"],
        sort_keys,
        count,
        "rank_no",
    )
    return ranked.select(
        "category", "rank_no", "product_id", "product_name", "order_count", "revenue"
    )

"""Revenue aggregations by time, region and customer segment.

Window functions run over rows pre-aggregated by day or category, so window partitions do not
grow with the number of orders.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.domains import STATUSES
from tillhouse.functions.money import to_dollars, sum_as_dollars
from tillhouse.reports.sales import (
    get_categorized_sales,
    get_completed_with_amounts,
    aggregate_customer_totals,
)
from tillhouse.sources.tables import StarSchema

_SUBTOTAL_LEVELS = ("region", "category", "channel")
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def month_start() -> Column:
    """Truncate ``order_date`` to the first day of the month."""
    return F.trunc("order_date", "month").alias("month_start")


def aggregate_monthly_by_region(orders: DataFrame) -> DataFrame:
    """Aggregate completed order counts and revenue by month and region."""
    return (
        get_completed_with_amounts(orders)
        .groupBy(month_start(), "region")
        .agg(
            F.count("*").alias("order_count"),
            sum_as_dollars("cents").alias("total_revenue"),
        )
    )


def rollup_revenue(star: StarSchema) -> DataFrame:
    """Roll up revenue, orders and customers by region, category and channel, with subtotals and a grand total.

    ``depth`` is the number of active grouping columns, which distinguishes subtotal nulls from nulls in the data.
    """
    # The rollup expands each input row into four, so pre-aggregate orders by customer first.
    customer_totals = aggregate_customer_totals(
        get_categorized_sales(star), star.customers, by=_SUBTOTAL_LEVELS
    )
    depth = len(_SUBTOTAL_LEVELS) - F.bit_count(F.grouping_id())
    totals = customer_totals.rollup(*_SUBTOTAL_LEVELS).agg(
        depth.alias("depth"),
        sum_as_dollars("cents").alias("total_revenue"),
        F.sum("orders").alias("order_count"),
        F.count_distinct("customer_id").alias("distinct_customers"),
    )
    return totals.select(
        "depth", *_SUBTOTAL_LEVELS, "total_revenue", "order_count", "distinct_customers"
    )


def aggregate_by_segment_and_category(star: StarSchema) -> DataFrame:
    """Aggregate revenue by customer segment and category, with each category's share of segment revenue."""
    cents = F.col("cents")
    totals = (
        aggregate_customer_totals(
            get_categorized_sales(star),
            star.customers,
            by=["category"],
            attributes=["segment"],
        )
        .groupBy("segment", "category")
        .agg(
            F.sum("orders").alias("order_count"),
            F.count("*").alias("distinct_customers"),
            F.sum("priced_orders").alias("priced_orders"),
            F.sum(cents).alias("cents"),
        )
    )
    segment_cents = F.sum(cents).over(Window.partitionBy("segment"))
    return totals.select(
        "segment",
        "category",
        "order_count",
        "distinct_customers",
        to_dollars(cents).alias("revenue"),
        (to_dollars(cents) / F.col("priced_orders")).alias("avg_order_value"),
        F.when(
            segment_cents > 0.5, to_dollars(cents) / to_dollars(segment_cents)
        ).alias("segment_share"),
    )


def compute_rolling_week_by_region(orders: DataFrame) -> DataFrame:
    """Compute revenue and rolling totals over seven calendar days for each region and day with completed orders."""
    daily_totals = (
        get_completed_with_amounts(orders.filter(F.col("order_date").isNotNull()))
        .groupBy("region", "order_date")
        .agg(F.sum("cents").alias("cents"), F.count("*").alias("orders"))
    )
    window_7d = (
        Window.partitionBy("region")
        .orderBy(F.unix_date("order_date"))
        .rangeBetween(-6, 0)
    )
    return daily_totals.select(
        "region",
        "order_date",
        to_dollars(F.col("cents")).alias("day_revenue"),
        to_dollars(F.sum("cents").over(window_7d)).alias("revenue_7d"),
        F.sum("orders").over(window_7d).alias("orders_7d"),
    )


def compute_status_rates(orders: DataFrame) -> DataFrame:
    """Count orders by status per channel and payment method; null and unknown statuses count as ``other_rows``."""
    status_counts = {
        f"{status.lower()}_rows": F.count_if(F.col("status") == status)
        for status in STATUSES
    }
    return orders.groupBy("channel", "payment_method").agg(
        F.count("*").alias("order_count"),
        *[count.alias(name) for name, count in status_counts.items()],
        (F.count("*") - sum(status_counts.values())).alias("other_rows"),
        (status_counts["completed_rows"] / F.count("*")).alias("completed_share"),
    )


def estimate_amount_quantiles(orders: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of completed order amounts per region and channel.

    Each estimate is an actual amount from its group, with a relative rank error of at most ``1 / accuracy``.
    """
    estimates = F.percentile_approx("order_amount", list(_QUANTILES.values()), accuracy)
    quantiles = (
        get_completed_with_amounts(orders)
        .groupBy("region", "channel")
        .agg(
            F.count("order_amount").alias("amount_count"),
            *[estimates[index].alias(name) for index, name in enumerate(_QUANTILES)],
        )
    )
    return quantiles.filter(F.col("amount_count") > 0)

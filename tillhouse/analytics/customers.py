"""Customer analytics: distinct buyers, revenue concentration and sign-up cohort activity."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.analytics.revenue import month_start
from tillhouse.functions.money import to_dollars, round_cents
from tillhouse.operators.running import with_running_totals
from tillhouse.reports.sales import get_completed_with_amounts, is_completed


def revenue_concentration(orders: DataFrame) -> DataFrame:
    """Rank customers with positive revenue, starting at 1, and compute their cumulative revenue share."""
    customer_revenue = (
        get_completed_with_amounts(orders.filter(F.col("customer_id").isNotNull()))
        .groupBy("customer_id")
        .agg(round_cents(F.sum("cents")).alias("cents"))
        .filter(F.col("cents") > 0)
    )
    measures = {"customers": F.lit(1), "cents": F.col("cents")}
    return with_running_totals(
        customer_revenue, [F.desc("cents"), "customer_id"], measures
    ).select(
        "customer_id",
        to_dollars(F.col("cents")).alias("customer_revenue"),
        F.col("running_customers").alias("rank_no"),
        (F.col("running_cents") / F.col("total_cents")).alias("cumulative_share"),
    )


def cohort_activity(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute completed orders, active customers and active share by cohort month and months since sign-up.

    A customer with multiple rows is assigned to the cohort of their earliest sign-up date.
    """
    customer_cohorts = (
        customers.filter(F.col("signup_date").isNotNull())
        .groupBy("customer_id")
        .agg(F.trunc(F.min("signup_date"), "month").alias("cohort_month"))
    )
    cohort_sizes = customer_cohorts.groupBy("cohort_month").agg(
        F.count("*").alias("cohort_size")
    )
    monthly_activity = (
        orders.filter(is_completed() & F.col("order_date").isNotNull())
        .groupBy("customer_id", month_start())
        .count()
    )
    month_offset = _month_index("month_start") - _month_index("cohort_month")
    return (
        monthly_activity.join(customer_cohorts, "customer_id")
        .groupBy("cohort_month", month_offset.alias("month_offset"))
        .agg(
            F.sum("count").alias("order_count"), F.count("*").alias("active_customers")
        )
        .join(cohort_sizes, "cohort_month")
        .withColumn("active_share", F.col("active_customers") / F.col("cohort_size"))
    )


def estimate_monthly_buyers(
    orders: DataFrame, relative_error: float = 0.02
) -> DataFrame:
    """Count completed orders and estimate distinct customers per month and region.

    Only a HyperLogLog++ sketch per group is shuffled. The estimate depends only on the set of ids,
    not on row order or duplicates; ``relative_error`` bounds its relative standard deviation.
    """
    return (
        orders.filter(is_completed())
        .groupBy(month_start(), "region")
        .agg(
            F.count("*").alias("order_count"),
            F.approx_count_distinct("customer_id", relative_error).alias(
                "approx_customers"
            ),
        )
    )


def _month_index(column_name: str) -> Column:
    return F.year(column_name) * 12 + F.month(column_name)

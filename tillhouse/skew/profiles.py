"""Profile data skew across key values.

The medians here are exact but inexpensive: Spark's ``median`` keeps one counter per distinct value,
and a table with n rows has fewer than sqrt(2n) distinct per-key row counts.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import sum_as_dollars
from tillhouse.operators.grouping import count_values
from tillhouse.reports.sales import get_completed_with_amounts

HOT_KEY_FACTOR = 10


def profile_keys(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's null count, distinct key count and skew (maximum versus median rows per key)."""
    max_rows = F.max("value_rows")
    median_rows = F.median("value_rows")
    return (
        count_values(df, columns)
        .groupBy(F.col("column_name").alias("key_column"))
        .agg(
            F.sum("null_rows").alias("null_rows"),
            F.count("value_rows").alias("key_count"),
            max_rows.alias("max_rows"),
            median_rows.alias("median_rows"),
            (max_rows / median_rows).alias("skew_ratio"),
            (max_rows / F.sum("value_rows")).alias("top_key_share"),
        )
    )


def find_hot_keys(
    df: DataFrame, column: str, factor: float = HOT_KEY_FACTOR
) -> DataFrame:
    """Return the non-null keys with at least ``factor`` times the median row count per key."""
    key_counts = df.groupBy(F.col(column).alias("key_value")).agg(
        F.count("*").alias("row_count")
    )
    has_key = F.col("key_value").isNotNull()
    row_count = F.col("row_count")
    table_stats = key_counts.agg(
        F.struct(
            F.median(F.when(has_key, row_count)).alias("median"),
            F.sum(row_count).alias("rows"),
        )
    )
    key_stats = key_counts.withColumn("table", table_stats.scalar()).select(
        F.lit(column).alias("key_column"),
        "key_value",
        row_count,
        F.when(has_key, row_count / F.col("table.median")).alias("times_median"),
        (row_count / F.col("table.rows")).alias("row_share"),
    )
    return key_stats.filter(F.col("times_median") >= factor)


def estimate_heavy_keys(
    df: DataFrame, columns: Sequence[str], share: float = 0.01
) -> DataFrame:
    """Return heavy hitters with approximate counts: all keys with at least ``share`` of rows, none below half that.

    A single pass builds a frequent-items sketch per column, and only the sketches are shuffled. They are
    sized to keep the count error, as a fraction of all rows, below a tenth of ``share``.
    """
    threshold = 0.75 * share
    top_k = F.lit(math.ceil(2 / share))
    max_items_tracked = F.lit(math.ceil(30 / share))
    sketches = df.agg(
        F.count("*").alias("table_rows"),
        *[
            F.call_function(
                "approx_top_k", F.col(name), top_k, max_items_tracked
            ).alias(name)
            for name in columns
        ],
    )
    return (
        sketches.unpivot("table_rows", list(columns), "key_column", "heaviest")
        .select(
            "table_rows",
            "key_column",
            F.inline("heaviest").alias("key_value", "approx_rows"),
        )
        .filter(
            F.col("key_value").isNotNull()
            & (F.col("approx_rows") >= threshold * F.col("table_rows"))
        )
        .drop("table_rows")
    )


def compute_hot_account_impact(
    orders: DataFrame, factor: float = HOT_KEY_FACTOR
) -> DataFrame:
    """Compute completed order counts and revenue per region, showing the contribution of hot accounts."""
    hot_accounts = find_hot_keys(
        orders.filter(F.col("customer_id").isNotNull()), "customer_id", factor
    ).select(F.col("key_value").alias("customer_id"), F.lit(True).alias("is_hot"))
    # Pre-aggregate so that a hot account contributes a few rows to the join instead of millions.
    account_totals = (
        get_completed_with_amounts(orders)
        .groupBy("customer_id", "region")
        .agg(F.count("*").alias("orders"), F.sum("cents").alias("cents"))
    )
    return (
        account_totals.join(hot_accounts, "customer_id", "left")
        .groupBy("region")
        .agg(
            F.sum("orders").alias("order_count"),
            F.sum(F.when(F.col("is_hot"), F.col("orders")).otherwise(0)).alias(
                "hot_order_count"
            ),
            sum_as_dollars("cents").alias("total_revenue"),
            sum_as_dollars(F.when(F.col("is_hot").isNull(), F.col("cents"))).alias(
                "ordinary_revenue"
            ),
        )
    )

"""Audits of raw amount strings, where an unparseable or incorrect value silently changes revenue."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import parse_amount, sum_as_dollars
from tillhouse.functions.parsing import is_finite
from tillhouse.operators.filters import filter_without_pushdown
from tillhouse.reports.sales import with_amounts

# The smallest difference that is still more than a cent when rounded to six decimals.
_MISMATCH_THRESHOLD = 0.0100005


def audit_parsing(orders: DataFrame) -> DataFrame:
    """Count parsed, missing, unparseable and negative amounts per region and status."""
    is_missing = F.coalesce("order_amount_raw", F.lit("")) == ""
    return (
        with_amounts(orders)
        .groupBy("region", "status")
        .agg(
            F.count("*").alias("row_count"),
            F.count("order_amount").alias("parsed_rows"),
            F.count_if(is_missing).alias("missing_rows"),
            F.count_if(F.col("order_amount").isNull() & ~is_missing).alias(
                "rejected_rows"
            ),
            F.count_if(F.col("order_amount") < 0).alias("negative_rows"),
            sum_as_dollars("cents").alias("parsed_total"),
        )
    )


def find_mismatches(orders: DataFrame) -> DataFrame:
    """Return distinct orders whose stated amount differs from quantity times discounted price by over a cent."""
    stated = F.col("stated_amount")
    expected = F.col("expected_amount")
    amounts = orders.select(
        "order_id",
        parse_amount(F.col("order_amount_raw")).alias("stated_amount"),
        (F.col("quantity") * F.col("unit_price") * (1 - F.col("discount_pct"))).alias(
            "expected_amount"
        ),
    )
    # Deduplicate after filtering so that only the few mismatched rows are shuffled.
    mismatches = filter_without_pushdown(
        amounts, is_finite(expected) & (F.abs(stated - expected) >= _MISMATCH_THRESHOLD)
    )
    return mismatches.dropDuplicates(["order_id"])

"""Customer reports: revenue per customer and segment, optionally with a sample or full list of order ids.

The reports take the output of ``get_categorized_sales``. Orders are pre-aggregated per customer before
joining the customer table, so a hot customer contributes a single row to the join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import to_dollars, round_cents
from tillhouse.functions.text import empty_to_null
from tillhouse.operators.grouping import collect_smallest
from tillhouse.operators.joins import lookup_join, star_join
from tillhouse.operators.running import collect_in_chunks
from tillhouse.reports.sales import aggregate_customer_totals, is_completed
from tillhouse.sources.tables import StarSchema

SAMPLE_ORDERS = 20
REPORT_FILES = 50

_REPORT_COLUMNS = ("customer_id", "segment", "customer_revenue")


def revenue_with_sample(
    sales: DataFrame, customers: DataFrame, sample_size: int = SAMPLE_ORDERS
) -> DataFrame:
    """Return revenue per customer and segment, with the ``sample_size`` smallest order ids."""
    samples = collect_smallest(
        sales, ["customer_id"], "order_id", sample_size, "order_ids"
    )
    order_ids = _repeat_values(
        F.col("order_ids"), F.least("matches", F.lit(sample_size))
    )
    report = _aggregate_revenue(sales, customers).join(samples, "customer_id")
    return report.select(
        *_REPORT_COLUMNS, F.slice(order_ids, 1, sample_size).alias("sample_order_ids")
    )


def revenue_with_all_orders(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Return revenue per customer and segment, with all order ids in one ascending array.

    Spark limits a single array value to 2 GiB, or about 250 million ids. If one customer
    can have that many orders, use ``revenue_with_order_chunks``.
    """
    report = _aggregate_revenue(
        sales, customers, F.collect_list("order_id").alias("order_ids")
    )
    return report.select(
        *_REPORT_COLUMNS,
        _repeat_values(F.col("order_ids"), F.col("matches")).alias("all_order_ids"),
    )


def revenue_with_order_chunks(
    sales: DataFrame, customers: DataFrame, chunk_size: int = SAMPLE_ORDERS
) -> DataFrame:
    """Return ascending order ids per customer and segment, ``chunk_size`` per row, with total revenue on each row."""
    segments = customers.select("customer_id", empty_to_null("segment"))
    joined = lookup_join(sales, segments, "customer_id", spread_by="order_id")
    chunks = collect_in_chunks(
        joined,
        ["customer_id", "segment"],
        "order_id",
        chunk_size,
        "order_ids",
        total="cents",
    )
    revenue = to_dollars(F.col("cents")).alias("customer_revenue")
    return chunks.select("customer_id", "segment", "chunk_no", revenue, "order_ids")


def leaders(sales: DataFrame, customers: DataFrame, count: int) -> DataFrame:
    """Rank the top ``count`` customers from 1 by revenue rounded to the cent, breaking ties by id and segment."""
    with_sort_keys = _aggregate_revenue(sales, customers).select(
        F.col("cents").isNull().alias("without_revenue"),
        (0 - round_cents(F.col("cents"))).alias("behind"),
        "customer_id",
        F.col("segment").isNull().alias("without_segment"),
        "segment",
        "customer_revenue",
    )
    top_n = (
        with_sort_keys.orderBy(*with_sort_keys.columns)
        .limit(count)
        .agg(F.collect_list(F.struct("*")).alias("rows"))
    )
    return top_n.select(
        F.posexplode(F.sort_array("rows")).alias("place", "row")
    ).select(
        (F.col("place") + 1).alias("rank_no"),
        *[f"row.{name}" for name in _REPORT_COLUMNS],
    )


def order_rows(star: StarSchema) -> DataFrame:
    """Return the ``customer_id`` and ``order_id`` of every joined row included in the reports."""
    orders = star.orders.filter(is_completed()).select(
        "order_id", "customer_id", "product_id"
    )
    dimension_keys = {
        "product_id": star.products.select("product_id"),
        "customer_id": star.customers.select("customer_id"),
    }
    return star_join(orders, dimension_keys, spread_by="order_id").select(
        "customer_id", "order_id"
    )


def sort_by_revenue(report: DataFrame) -> DataFrame:
    """Sort a customer report by revenue descending. Apply after reading, as files do not preserve row order."""
    return report.orderBy(F.desc_nulls_last("customer_revenue"), "customer_id")


def _aggregate_revenue(
    sales: DataFrame, customers: DataFrame, *extra_aggs: Column
) -> DataFrame:
    totals = aggregate_customer_totals(
        sales, customers, *extra_aggs, attributes=["segment"]
    )
    return totals.withColumn("customer_revenue", to_dollars(F.col("cents")))


def _repeat_values(values: Column, repeat_count: Column) -> Column:
    """Repeat each element of ``values`` ``repeat_count`` times and sort the result ascending."""
    return F.sort_array(F.flatten(F.array_repeat(values, repeat_count.cast("int"))))

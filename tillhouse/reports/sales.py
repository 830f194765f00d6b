"""Clean and join raw orders into the datasets that all revenue metrics are built on.

Reports use inner joins to customers and products: an order with a null or unmatched join key is
dropped, and an order that matches duplicate customer rows is counted once per match.
"""

from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.domains import COMPLETED
from tillhouse.functions.money import parse_amount, to_cents
from tillhouse.functions.text import empty_to_null, order_key
from tillhouse.operators.joins import broadcast_if_small, lookup_join, star_join
from tillhouse.plans.sizes import fits_broadcast
from tillhouse.sources.tables import StarSchema
from tillhouse.workspace import cached


def is_completed() -> Column:
    """Return a predicate that is true when the status is exactly COMPLETED."""
    return F.col("status") == COMPLETED


def with_amounts(orders: DataFrame) -> DataFrame:
    """Add ``order_amount`` (null if the raw amount cannot be parsed) and the same amount in ``cents``."""
    parsed = orders.withColumn("order_amount", parse_amount(F.col("order_amount_raw")))
    return parsed.withColumn("cents", to_cents(F.col("order_amount")))


def get_completed_with_amounts(orders: DataFrame) -> DataFrame:
    """Return completed orders with their parsed amounts."""
    return with_amounts(orders.filter(is_completed()))


def clean_completed(orders: DataFrame) -> DataFrame:
    """Return completed orders with a numeric amount, a business key, and empty strings converted to null."""
    return get_completed_with_amounts(orders).select(
        "order_id",
        order_key(empty_to_null("region"), F.col("order_id")).alias("order_key"),
        "customer_id",
        "product_id",
        "order_date",
        empty_to_null("region"),
        empty_to_null("channel"),
        "order_amount",
    )


def enrich_orders(star: StarSchema) -> DataFrame:
    """Add segment, country and category to cleaned orders, with one row per combination of matching rows."""
    orders = clean_completed(star.orders)
    customers = star.customers.select(
        "customer_id", empty_to_null("segment"), empty_to_null("country")
    )
    dimensions = {
        "customer_id": customers,
        "product_id": _select_categories(star.products),
    }
    joined = star_join(orders, dimensions, spread_by="order_id")
    return joined.select(*orders.columns, "segment", "country", "category")


def priced_orders(orders: DataFrame) -> DataFrame:
    """Return completed orders with only the columns the reports need, including the amount in ``cents``."""
    return get_completed_with_amounts(orders).select(
        "order_id",
        "customer_id",
        "product_id",
        "order_date",
        empty_to_null("region"),
        empty_to_null("channel"),
        "cents",
    )


def with_categories(
    orders: DataFrame, products: DataFrame, history: DataFrame | None = None
) -> DataFrame:
    """Inner join the output of ``priced_orders`` to products, replacing ``product_id`` with ``category``."""
    joined = lookup_join(
        orders,
        _select_categories(products),
        "product_id",
        spread_by="order_id",
        history=history,
    )
    return joined.drop("product_id")


def get_categorized_sales(
    star: StarSchema, history: DataFrame | None = None
) -> DataFrame:
    """Return completed orders that match a product, with their ``category`` and amount in ``cents``.

    If the orders are expensive to compute, pass a ``history`` table to detect hot keys from instead.
    """
    return with_categories(priced_orders(star.orders), star.products, history)


@contextmanager
def sales_read_once(star: StarSchema) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield categorized sales and customer segments, cached for the ``with`` block after one scan of the orders.

    The products table is also scanned once, and stays cached from its size check until the join. If it is too large
    to broadcast, the join needs hot key detection, so the orders are cached first.
    """
    orders = priced_orders(star.orders)
    segments = star.customers.select("customer_id", "segment")
    with ExitStack() as result_caches, ExitStack() as intermediate_caches:
        [categories] = intermediate_caches.enter_context(
            cached(_select_categories(star.products))
        )
        if fits_broadcast(categories):
            sales = orders.join(F.broadcast(categories), "product_id").drop(
                "product_id"
            )
        else:
            sales = with_categories(
                *intermediate_caches.enter_context(cached(orders)), categories
            )
        cached_dfs = result_caches.enter_context(cached(sales, segments))
        intermediate_caches.close()
        yield cached_dfs


def aggregate_customer_totals(
    sales: DataFrame,
    customers: DataFrame,
    *extra_aggs: Column,
    by: Sequence[str] = (),
    attributes: Sequence[str] = ()
) -> DataFrame:
    """Aggregate categorized sales joined to ``customers`` into ``cents``, ``orders`` and ``priced_orders``.

    The result is grouped by customer, the sales columns in ``by``, and the customer columns in ``attributes``.
    Both sides are pre-aggregated, so a hot customer contributes only a few rows to the join, and duplicate
    customer rows become the multiplier ``matches`` instead of fanning out the orders.
    The three metrics are multiplied by ``matches``; the sales aggregates in ``extra_aggs`` are not.
    """
    metrics = {
        "cents": F.sum("cents"),
        "orders": F.count("*"),
        "priced_orders": F.count("cents"),
    }
    totals = sales.groupBy("customer_id", *by).agg(
        *[expr.alias(name) for name, expr in metrics.items()], *extra_aggs
    )
    ungrouped = customers.select("customer_id", *attributes, F.lit(1).alias("matches"))
    joined = totals.join(
        broadcast_if_small(count_customer_matches(customers, *attributes), ungrouped),
        "customer_id",
    )
    return joined.withColumns(
        {name: F.col(name) * F.col("matches") for name in metrics}
    )


def count_customer_matches(customers: DataFrame, *attributes: str) -> DataFrame:
    """Group customers by id and any ``attributes``, returning each group's row count as ``matches``."""
    return customers.groupBy("customer_id", *map(empty_to_null, attributes)).agg(
        F.count("*").alias("matches")
    )


def _select_categories(products: DataFrame) -> DataFrame:
    return products.select("product_id", empty_to_null("category"))

"""Sample the star schema for smoke tests."""

from pyspark.sql import DataFrame

from tillhouse.functions.draws import RandomColumnGenerator
from tillhouse.operators.joins import lookup_join
from tillhouse.sinks.parquet import write_parquet
from tillhouse.sources.tables import StarSchema, get_table_path


def write_subset(
    star: StarSchema, output_dir: str, fraction: float, seed: int = 0
) -> StarSchema:
    """Write a ``fraction`` of the orders, and only the dimension rows they reference, to a new data directory.

    Orders are sampled by a hash of their id, which preserves key skew, keeps an order's duplicates
    together and makes the sample deterministic.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"fraction must lie between 0 and 1, not {fraction}")
    sampled_orders = star.orders.filter(
        RandomColumnGenerator("order_id", seed).chance("subset", fraction)
    )
    orders = write_parquet(sampled_orders, get_table_path(output_dir, "orders_raw"))

    def write_dimension_subset(
        dimension: DataFrame, join_key: str, table_name: str
    ) -> DataFrame:
        referenced = lookup_join(
            dimension, orders.select(join_key).distinct(), join_key, spread_by=join_key
        )
        return write_parquet(
            referenced.select(*dimension.columns),
            get_table_path(output_dir, table_name),
        )

    return StarSchema(
        orders=orders,
        customers=write_dimension_subset(
            star.customers, "customer_id", "customers_raw"
        ),
        products=write_dimension_subset(star.products, "product_id", "products_raw"),
    )

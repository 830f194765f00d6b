"""Build a complete synthetic raw zone and compare the output with the generator settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import domains
from tillhouse.generator.tables import (
    DEFAULT_SKEW,
    Sizes,
    Skew,
    order_file_count,
    generate_star,
)
from tillhouse.landing.export import export_raw_zone
from tillhouse.operators.joins import star_join
from tillhouse.sinks.sizing import get_folder_stats
from tillhouse.sources.raw_zone import ORDERS_FOLDER, get_raw_folder_path, read_raw_zone
from tillhouse.sources.tables import create_dataframe
from tillhouse.workspace import cached

_METRICS_SCHEMA = "measure_name string, expected_count double, measured_count bigint"


def build_raw_zone(
    spark: SparkSession,
    base_path: str,
    sizes: Sizes,
    skew: Skew = DEFAULT_SKEW,
    num_files: int | None = None,
    seed: int = 0,
) -> DataFrame:
    """Overwrite the CSV folders in ``<base_path>/raw`` and return their expected and measured counts."""
    export_raw_zone(
        generate_star(spark, sizes, skew, num_files, seed),
        base_path,
        file_per_partition=True,
    )
    measured = measure_raw_zone(spark, base_path, skew)
    expected = expected_counts(sizes, skew, order_file_count(sizes.orders, num_files))
    return create_dataframe(
        spark,
        [(name, float(count), measured[name]) for name, count in expected.items()],
        _METRICS_SCHEMA,
    )


def expected_counts(sizes: Sizes, skew: Skew, num_files: int) -> dict[str, float]:
    """Return the expected value of each metric. Hot keys also get their uniform share of the unreserved orders."""

    def estimate_hot_orders(
        num_hot_keys: int, num_keys: int, hot_share: float
    ) -> float:
        return sizes.orders * (
            hot_share + (1 - hot_share) * min(num_hot_keys, num_keys) / num_keys
        )

    is_known_region = skew.dominant_region in domains.REGIONS
    return {
        "order_rows": sizes.orders,
        "customer_rows": sizes.customers,
        "product_rows": sizes.products,
        "order_files": num_files,
        "unmatched_orders": 0,
        "hot_customer_orders": estimate_hot_orders(
            skew.hot_customers, sizes.customers, skew.hot_customer_share
        ),
        "hot_product_orders": estimate_hot_orders(
            skew.hot_products, sizes.products, skew.hot_product_share
        ),
        _region_metric_name(skew): estimate_hot_orders(
            is_known_region, len(domains.REGIONS), skew.dominant_region_share
        ),
    }


def measure_raw_zone(spark: SparkSession, base_path: str, skew: Skew) -> dict[str, int]:
    """Measure the ``expected_counts`` metrics on the written data, parsing each folder only once."""
    star = read_raw_zone(spark, base_path)
    with cached(
        star.orders.select("order_id", "customer_id", "product_id", "region"),
        star.customers.select("customer_id", F.lit(True).alias("has_customer")),
        star.products.select("product_id", F.lit(True).alias("has_product")),
    ) as (orders, customers, products):
        dimensions = {
            "customer_id": customers.distinct(),
            "product_id": products.distinct(),
        }
        counts = star_join(orders, dimensions, spread_by="order_id", how="left").agg(
            F.count("*").alias("order_rows"),
            F.count_if(
                F.col("has_customer").isNull() | F.col("has_product").isNull()
            ).alias("unmatched_orders"),
            F.count_if(F.col("customer_id") <= skew.hot_customers).alias(
                "hot_customer_orders"
            ),
            F.count_if(F.col("product_id") <= skew.hot_products).alias(
                "hot_product_orders"
            ),
            F.count_if(F.col("region") == skew.dominant_region).alias(
                _region_metric_name(skew)
            ),
        )
        return counts.first().asDict() | {
            "customer_rows": customers.count(),
            "product_rows": products.count(),
            "order_files": get_folder_stats(
                spark, get_raw_folder_path(base_path, ORDERS_FOLDER)
            ).file_count,
        }


def _region_metric_name(skew: Skew) -> str:
    return f"{skew.dominant_region.lower()}_orders"

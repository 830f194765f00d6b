"""Entry points that run the skew jobs against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.grouping import union_all
from tillhouse.operators.joins import DEFAULT_SALTS
from tillhouse.skew import profiles, salting
from tillhouse.skew.strategies import compare_join_strategies
from tillhouse.sources.tables import read_orders, read_table

_JOIN_KEYS = ("customer_id", "product_id")


def key_skew_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the skew of orders by customer, product and region."""
    return profiles.profile_keys(read_orders(spark, data_dir), [*_JOIN_KEYS, "region"])


def hot_keys(
    spark: SparkSession, data_dir: str, factor: float = profiles.HOT_KEY_FACTOR
) -> DataFrame:
    """Find customers and products with at least ``factor`` times the median number of orders."""
    orders = read_orders(spark, data_dir)
    return union_all(
        profiles.find_hot_keys(orders, column, factor) for column in _JOIN_KEYS
    )


def approx_hot_keys(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Find customers and products with at least ``share`` of the orders, using a single-pass sketch."""
    return profiles.estimate_heavy_keys(read_orders(spark, data_dir), _JOIN_KEYS, share)


def hot_account_impact(
    spark: SparkSession, data_dir: str, factor: float = profiles.HOT_KEY_FACTOR
) -> DataFrame:
    """Compute revenue per region with and without hot accounts, such as bot, bulk and test accounts."""
    return profiles.compute_hot_account_impact(read_orders(spark, data_dir), factor)


def hot_key_salting(
    spark: SparkSession, data_dir: str, salts: int = DEFAULT_SALTS
) -> DataFrame:
    """Measure how evenly each customer's orders are distributed across ``salts`` salt buckets."""
    return salting.measure_salt_balance(
        read_orders(spark, data_dir), "customer_id", salts
    )


def skewed_customer_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add customer name, country and segment to orders, using a skew-aware join to avoid straggler tasks."""
    customers = read_table(spark, data_dir, "customers_raw")
    return salting.with_customer_details(read_orders(spark, data_dir), customers)


def join_partition_balance(
    spark: SparkSession,
    data_dir: str,
    partitions: int | None = None,
    salts: int = DEFAULT_SALTS,
) -> DataFrame:
    """Measure shuffle partition skew for each join key, with and without salting."""
    orders = read_orders(spark, data_dir)
    return union_all(
        salting.measure_partition_balance(orders, key, partitions, salts)
        for key in _JOIN_KEYS
    )


def join_strategy_comparison(
    spark: SparkSession, data_dir: str, repeats: int = 3
) -> DataFrame:
    """Benchmark each strategy for joining orders to customers, and show that all return the same rows."""
    orders = read_orders(spark, data_dir).select(
        "order_id", "customer_id", "order_date"
    )
    customers = read_table(spark, data_dir, "customers_raw").select(
        "customer_id", "country", "segment"
    )
    return compare_join_strategies(
        orders, customers, "customer_id", spread_by="order_id", repeats=repeats
    )

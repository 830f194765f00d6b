"""Measure the effect of salting on skewed keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.grouping import union_all
from tillhouse.operators.hot_keys import SALT_COUNT, HotKeys, join_salt, hash_salt
from tillhouse.operators.joins import DEFAULT_SALTS, lookup_join
from tillhouse.session import shuffle_partitions


def measure_salt_balance(
    orders: DataFrame, key: str, salts: int = DEFAULT_SALTS
) -> DataFrame:
    """Return the distinct order count, number of salt buckets used and largest bucket size per ``key`` value."""
    bucket_counts = (
        orders.select(key, "order_id")
        .distinct()
        .groupBy(key, hash_salt("order_id", salts))
        .count()
    )
    return bucket_counts.groupBy(key).agg(
        F.sum("count").alias("order_count"),
        F.count("*").cast("int").alias("salts_used"),
        F.max("count").alias("largest_slice"),
    )


def measure_partition_balance(
    orders: DataFrame,
    key: str,
    partitions: int | None = None,
    salts: int = DEFAULT_SALTS,
) -> DataFrame:
    """Compare rows per shuffle partition with no salting, all keys salted, and only hot keys salted.

    ``partitions`` defaults to the session's shuffle partition count. ``slowdown`` is the largest partition's
    row count divided by the mean over all partitions. Null keys never match in a join and are excluded.
    """
    partitions = partitions or shuffle_partitions(orders.sparkSession)
    keys_df = orders.filter(F.col(key).isNotNull()).select(key, "order_id")
    salt_counts_df = HotKeys.sample(keys_df, key, partitions).with_slices(keys_df)
    keys_by_strategy = {
        "plain": keys_df.select(key),
        "salted": keys_df.select(key, join_salt("order_id", salts).alias("salt")),
        "hot_keys_salted": salt_counts_df.select(
            key, join_salt("order_id", F.col(SALT_COUNT)).alias("salt")
        ),
    }
    partition_sizes = union_all(
        df.repartition(partitions, *df.columns)
        .groupBy(
            F.lit(strategy).alias("strategy"), F.spark_partition_id().alias("task")
        )
        .count()
        for strategy, df in keys_by_strategy.items()
    )
    return partition_sizes.groupBy(F.lit(key).alias("key_column"), "strategy").agg(
        F.count("*").alias("busy_partitions"),
        F.max("count").alias("max_rows"),
        F.median("count").alias("median_rows"),
        (F.max("count") * partitions / F.sum("count")).alias("slowdown"),
    )


def with_customer_details(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Inner join orders to all matching customer rows, handling hot keys and large customer tables."""
    detail_columns = ["full_name", "country", "segment"]
    orders = orders.select("order_id", "customer_id", "order_date")
    joined = lookup_join(
        orders,
        customers.select("customer_id", *detail_columns),
        "customer_id",
        spread_by="order_id",
    )
    return joined.select(*orders.columns, *detail_columns)

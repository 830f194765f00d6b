"""Merge orders with their updates.

An update is a full-row replacement, so its nulls also overwrite existing values. Both tables are first
deduplicated to one row per order, which leaves them partitioned and sorted for a sort-merge join: each is
shuffled once, neither is broadcast, and an order with many duplicates or versions cannot skew the join.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.grouping import drop_copies, latest_per_key
from tillhouse.operators.joins import merge_join
from tillhouse.schemas import ORDERS
from tillhouse.sinks.versioned import VersionedTable

# The latest version of an order is the one received last; the update id breaks ties.
VERSION_ORDER = ("received_at", "update_id")

_ORDER_VALUE_COLUMNS = tuple(name for name in ORDERS.names if name != "order_id")


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update for each order."""
    return latest_per_key(updates, ["order_id"], VERSION_ORDER)


def join_order_versions(
    orders: DataFrame, updates: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Full outer join deduplicated orders with their latest updates.

    Each side's ``columns`` are packed into a struct, ``stored`` or ``update``, which is null if that side is missing.
    """
    payload = F.struct(*columns)
    stored_orders = drop_copies(orders, "order_id").select(
        "order_id", payload.alias("stored")
    )
    latest_updates = get_latest_updates(updates).select(
        "order_id", payload.alias("update")
    )
    return merge_join(stored_orders, latest_updates, "order_id", "full")


def merge_updates(orders: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the current version of each order, with ``merge_action`` set to kept, updated or inserted.

    ``received_at`` and ``update_id`` identify the update that produced each row. The result can be passed back
    as ``orders`` for further batches. Only newer updates are applied, so batch order does not affect the result.
    """
    if "merge_action" not in orders.columns:
        null_version_columns = {
            name: F.lit(None).cast(updates.schema[name].dataType)
            for name in VERSION_ORDER
        }
        orders = orders.withColumns(
            {"merge_action": F.lit("kept"), **null_version_columns}
        )
    staged_updates = updates.withColumn("merge_action", F.lit("inserted"))
    joined = join_order_versions(
        orders, staged_updates, [*_ORDER_VALUE_COLUMNS, "merge_action", *VERSION_ORDER]
    )

    merge_action = F.when(
        F.col("stored.merge_action") != "inserted", "updated"
    ).otherwise("inserted")
    updated_row = F.when(
        is_newer("update", "stored"),
        F.col("update").withField("merge_action", merge_action),
    )
    return joined.select(
        "order_id", updated_row.otherwise(F.col("stored")).alias("row")
    ).select("order_id", "row.*")


def is_newer(left: str, right: str) -> Column:
    """Check whether struct column ``left`` has a later version than ``right``. A null version sorts first."""
    left_key, right_key = (
        F.struct(*[F.col(f"{side}.{name}") for name in VERSION_ORDER])
        for side in (left, right)
    )
    return left_key > right_key


def upsert_orders(
    table: VersionedTable, updates: DataFrame, orders: DataFrame | None = None
) -> DataFrame:
    """Merge ``updates`` into ``orders`` and write the result as the next version of ``table``.

    ``orders`` defaults to the table's current contents. Readers see the previous version until
    the write completes.
    """
    return table.replace(
        merge_updates(table.read() if orders is None else orders, updates)
    )


def count_status_transitions(orders: DataFrame, updates: DataFrame) -> DataFrame:
    """Count orders and updates by original and latest status, for orders present in both tables."""
    distinct_updates = updates.select("order_id", *VERSION_ORDER, "status").distinct()
    latest_statuses = distinct_updates.groupBy("order_id").agg(
        F.max_by("status", F.struct(*VERSION_ORDER)).alias("new_status"),
        F.count("*").alias("updates"),
    )
    original_statuses = drop_copies(
        orders.select("order_id", F.col("status").alias("old_status")), "order_id"
    )
    return (
        merge_join(original_statuses, latest_statuses, "order_id")
        .groupBy("old_status", "new_status")
        .agg(F.count("*").alias("order_count"), F.sum("updates").alias("update_count"))
    )

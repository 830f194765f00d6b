"""Apply order updates to published summaries and report the resulting restatements.

For each summary version, ``_applied/<version>`` stores the updates included in it. The updates are written
first and take effect only once that version is committed, so the two always stay consistent.
"""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.corrections.merge import (
    is_newer,
    get_latest_updates,
    join_order_versions,
)
from tillhouse.functions.money import to_dollars
from tillhouse.operators.filters import collect_distinct_dates, on_dates
from tillhouse.operators.grouping import drop_copies, union_all
from tillhouse.operators.joins import broadcast_if_small, lookup_join, merge_join
from tillhouse.reports.sales import (
    get_categorized_sales,
    get_completed_with_amounts,
    is_completed,
)
from tillhouse.reports.summary import summarize_days
from tillhouse.schemas import ORDER_UPDATES, ORDERS
from tillhouse.sinks.parquet import write_parquet
from tillhouse.sinks.versioned import VersionedTable
from tillhouse.sources.files import exists, join_path
from tillhouse.sources.tables import StarSchema, create_dataframe
from tillhouse.workspace import materialize


def publish_summary(table: VersionedTable, star: StarSchema) -> DataFrame:
    """Publish the daily summary of ``star``, deduplicating orders by ``order_id``."""
    write_parquet(
        create_dataframe(table.spark, [], ORDER_UPDATES),
        _applied_updates_path(table, table.next_version()),
    )
    orders = drop_copies(star.orders.filter(is_completed()), "order_id")
    return table.replace(_summarize(orders, star))


def refresh_summary(
    table: VersionedTable, star: StarSchema, updates: DataFrame
) -> DataFrame:
    """Incrementally refresh the summary of ``star``. ``updates`` may be the full history or only new updates.

    An update is applied only if it is newer than the order version in the summary. Distinct customer counts are
    not additive, so the old and new dates of each updated order are recomputed and all other dates are
    carried over. The refresh is idempotent, and an interrupted run leaves the summary unchanged.
    """
    applied_updates = _read_applied_updates(table)
    incoming, existing = (
        df.select("order_id", F.struct("*"))
        for df in (get_latest_updates(updates), applied_updates)
    )
    version_pairs = merge_join(
        incoming.toDF("order_id", "new"),
        existing.toDF("order_id", "held"),
        "order_id",
        "left",
    )
    changes = materialize(version_pairs.filter(is_newer("new", "held")), "changes")
    if changes.isEmpty():
        return table.read()

    is_affected = on_dates("order_date", find_affected_dates(star.orders, changes))
    is_in_scope = is_completed() & is_affected
    latest_updates = get_latest_updates(
        applied_updates.unionByName(
            changes.select("new.*").select(*ORDER_UPDATES.names)
        )
    )
    latest_updates = write_parquet(
        latest_updates, _applied_updates_path(table, table.next_version())
    )
    updated_ids = broadcast_if_small(latest_updates.select("order_id"))
    unchanged_orders = drop_copies(star.orders.filter(is_in_scope), "order_id").join(
        updated_ids, "order_id", "left_anti"
    )
    current_orders = unchanged_orders.select(*ORDERS.names).unionByName(
        latest_updates.filter(is_in_scope).select(*ORDERS.names)
    )
    unaffected_summary = table.read().filter(~F.coalesce(is_affected, F.lit(False)))
    return table.replace(
        unaffected_summary.unionByName(_summarize(current_orders, star))
    )


def find_affected_dates(orders: DataFrame, changes: DataFrame) -> list[date | None]:
    """Return the completed-order dates of the ``new`` versions and the ``held`` versions or ``orders`` they replace."""
    first_update_order_ids = changes.filter(F.col("held").isNull()).select("order_id")
    completed_orders = orders.filter(is_completed()).select(
        "order_id", "order_date", "status"
    )
    superseded_orders = lookup_join(
        completed_orders, first_update_order_ids, "order_id", spread_by="order_date"
    )
    versions = (changes.select("new.*"), changes.select("held.*"), superseded_orders)
    return collect_distinct_dates(
        union_all(df.filter(is_completed()).select("order_date") for df in versions),
        "order_date",
    )


def compute_restatements(orders: DataFrame, updates: DataFrame) -> DataFrame:
    """Return each date and region where updates change the completed order count, or revenue by over half a cent."""
    version_pairs = join_order_versions(
        orders.filter(is_completed()),
        updates,
        ["order_date", "region", "status", "order_amount_raw"],
    )
    versions = version_pairs.select(
        F.posexplode(F.array("stored", F.coalesce("update", "stored"))).alias(
            "side", "row"
        )
    )
    is_before = F.col("side") == 0
    is_after = F.col("side") == 1
    totals = (
        get_completed_with_amounts(versions.select("side", "row.*"))
        .groupBy("order_date", "region")
        .agg(
            F.count_if(is_before).alias("orders_before"),
            F.count_if(is_after).alias("orders_after"),
            F.zeroifnull(F.sum(F.when(is_before, F.col("cents")))).alias(
                "cents_before"
            ),
            F.zeroifnull(F.sum(F.when(is_after, F.col("cents")))).alias("cents_after"),
        )
    )
    revenue_changed = (
        F.round(F.abs(F.col("cents_after") - F.col("cents_before")), 6) > 0.5
    )
    change_kind = (
        F.when(F.col("orders_before") == 0, "added")
        .when(F.col("orders_after") == 0, "removed")
        .otherwise("changed")
    )
    return totals.filter(
        (F.col("orders_before") != F.col("orders_after")) | revenue_changed
    ).select(
        "order_date",
        "region",
        change_kind.alias("change_kind"),
        "orders_before",
        "orders_after",
        to_dollars(F.col("cents_before")).alias("revenue_before"),
        to_dollars(F.col("cents_after")).alias("revenue_after"),
    )


def _summarize(orders: DataFrame, star: StarSchema) -> DataFrame:
    return summarize_days(
        get_categorized_sales(replace(star, orders=orders), history=star.orders),
        star.customers,
    )


def _read_applied_updates(table: VersionedTable) -> DataFrame:
    """Read the updates applied to the summary. A version from another writer inherits those of its predecessor."""
    for version in reversed(range(table.next_version())):
        if exists(table.spark, _applied_updates_path(table, version)):
            return table.spark.read.schema(ORDER_UPDATES).parquet(
                _applied_updates_path(table, version)
            )
    return create_dataframe(table.spark, [], ORDER_UPDATES)


def _applied_updates_path(table: VersionedTable, version: int) -> str:
    return join_path(table.path, "_applied", str(version))

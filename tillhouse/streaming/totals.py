"""Running totals over a stream of orders.

No watermark is set, so late orders are always counted. Each micro-batch writes only the rows that it changed.

Two aggregations need deduplication: of customers within a group, and of re-sent orders. Spark's streaming
deduplication would shuffle all duplicates of a row to one task, and streaming joins cannot adapt to each batch.
The streaming queries therefore only filter. Each micro-batch is aggregated and joined as a static DataFrame, then
anti-joined against previously seen keys. As a result, the checkpoint tracks a single source and is independent of
the query plan, so it stays valid when dimensions grow or the hot keys change.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.money import to_cents, to_dollars, sum_as_dollars
from tillhouse.operators.filters import collect_distinct_dates, on_dates
from tillhouse.operators.joins import broadcast_if_small
from tillhouse.reports.sales import (
    get_completed_with_amounts,
    count_customer_matches,
    priced_orders,
    with_categories,
)
from tillhouse.reports.summary import SUMMARY_KEYS
from tillhouse.sinks.versioned import StreamBatch, VersionedTable
from tillhouse.sources.files import join_path
from tillhouse.sources.tables import StarSchema
from tillhouse.streaming import runner
from tillhouse.workspace import cached, materialize

BURST_ORDER_THRESHOLD = 5
CUSTOMER_REVENUE_SCHEMA = "customer_id bigint, order_count bigint, customer_revenue double, last_order_ts timestamp_ntz"


def start_daily_summary(
    star: StarSchema, table: VersionedTable, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain the daily summary in ``table`` from streaming orders and static dimensions."""
    customers = broadcast_if_small(
        materialize(count_customer_matches(star.customers), "customers")
    )
    dedup_keys = [*SUMMARY_KEYS, "customer_id"]

    def aggregate_by_customer(batch_df: DataFrame) -> DataFrame:
        sales = with_categories(batch_df, star.products)
        aggregated_df = sales.groupBy(*dedup_keys).agg(
            F.sum("cents").alias("cents"), F.count("*").alias("orders")
        )
        return aggregated_df.join(customers, "customer_id")

    def compute_deltas(
        customer_sales: DataFrame, new_customer_sales: DataFrame
    ) -> DataFrame:
        sales_deltas = customer_sales.select(
            *SUMMARY_KEYS,
            to_dollars(F.col("cents") * F.col("matches")).alias("total_revenue"),
            (F.col("orders") * F.col("matches")).alias("order_count"),
        )
        customer_count_deltas = new_customer_sales.select(
            *SUMMARY_KEYS, F.lit(1).alias("distinct_customers")
        )
        return sales_deltas.unionByName(customer_count_deltas, allowMissingColumns=True)

    agg_funcs = {
        "total_revenue": _sum_dollars,
        "order_count": F.sum,
        "distinct_customers": F.sum,
    }
    return _start_incremental_aggregation(
        priced_orders(star.orders),
        table,
        dedup_keys,
        aggregate_by_customer,
        compute_deltas,
        agg_funcs,
        trigger_interval,
    )


def start_customer_revenue(
    orders: DataFrame, table: VersionedTable, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain each customer's completed order count, revenue and last order time in ``table``, ignoring duplicates."""
    sales = get_completed_with_amounts(orders.filter(F.col("customer_id").isNotNull()))

    def compute_deltas(_: DataFrame, new_orders: DataFrame) -> DataFrame:
        return new_orders.select(
            "customer_id",
            F.lit(1).alias("order_count"),
            F.col("order_amount").alias("customer_revenue"),
            F.col("order_ts").alias("last_order_ts"),
        )

    projected_df = sales.select(
        "order_id", "order_date", "customer_id", "order_ts", "order_amount"
    )
    agg_funcs = {
        "order_count": F.sum,
        "customer_revenue": _sum_dollars,
        "last_order_ts": F.max,
    }
    dedup_keys = ["order_date", "order_id"]
    return _start_incremental_aggregation(
        projected_df,
        table,
        dedup_keys,
        lambda df: df.distinct(),
        compute_deltas,
        agg_funcs,
        trigger_interval,
    )


def _start_incremental_aggregation(
    stream_df: DataFrame,
    table: VersionedTable,
    dedup_keys: Sequence[str],
    reduce_batch: Callable[[DataFrame], DataFrame],
    compute_deltas: Callable[[DataFrame, DataFrame], DataFrame],
    agg_funcs: dict[str, Callable[[str], Column]],
    trigger_interval: str | None,
) -> StreamingQuery:
    """Merge each micro-batch of ``stream_df`` into the running totals in ``table`` using ``agg_funcs``.

    ``reduce_batch`` returns one row per combination of ``dedup_keys``. The keys must include the order date, so that
    the lookup of previously seen keys can be limited to the batch's dates. ``compute_deltas`` takes the reduced
    batch and its previously unseen rows, and returns the deltas to merge.
    """
    runner.require_checkpoint_for_existing_output(table.spark, table.path)
    seen_keys = VersionedTable(table.spark, join_path(table.path, "_seen"), keys=())
    agg_exprs = [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]

    def merge_batch(batch_df: DataFrame, batch_info: StreamBatch) -> None:
        with cached(reduce_batch(batch_df)) as (reduced_df,), cached(
            _filter_new_records(reduced_df, seen_keys, dedup_keys)
        ) as (new_df,):
            deltas = compute_deltas(reduced_df, new_df)
            if table.version() is not None:
                deltas = deltas.unionByName(
                    _null_safe_filter_join(
                        table.read(), deltas, table.keys, "left_semi"
                    )
                )
            table.upsert(deltas.groupBy(*table.keys).agg(*agg_exprs), batch_info)
            # Record the keys last, so a replay after a failure between the two writes finds the same new rows.
            seen_keys.upsert(
                new_df.select(*dedup_keys).sortWithinPartitions("order_date"),
                batch_info,
            )

    return runner.start_stream(stream_df, table.path, merge_batch, trigger_interval)


def _filter_new_records(
    df: DataFrame, seen_keys: VersionedTable, dedup_keys: Sequence[str]
) -> DataFrame:
    if seen_keys.version() is None:
        return df
    seen_df = seen_keys.read().filter(
        on_dates("order_date", collect_distinct_dates(df, "order_date"))
    )
    return _null_safe_filter_join(df, seen_df, dedup_keys, "left_anti")


def _null_safe_filter_join(
    left_df: DataFrame, right_df: DataFrame, join_keys: Sequence[str], how: str
) -> DataFrame:
    """Filter ``left_df`` with a null-safe semi or anti join against ``right_df``."""
    right_keys_df = (
        right_df.select(*join_keys)
        .distinct()
        .select(F.struct(*join_keys).alias("_wanted"))
    )
    return left_df.join(right_keys_df, F.struct(*join_keys) == F.col("_wanted"), how)


def _sum_dollars(name: str) -> Column:
    return sum_as_dollars(to_cents(F.col(name)))


def detect_weekly_bursts(
    orders: DataFrame, threshold: int = BURST_ORDER_THRESHOLD
) -> DataFrame:
    """Return each customer and week (starting Monday) with at least ``threshold`` order rows in any status.

    Counts only increase, so an alert never needs to be retracted.
    """
    return (
        orders.filter(F.col("customer_id").isNotNull() & F.col("order_ts").isNotNull())
        .groupBy(
            "customer_id",
            F.trunc(F.col("order_ts").cast("date"), "week").alias("week_start"),
        )
        .agg(
            F.count("*").alias("order_rows"),
            F.min("order_ts").alias("first_ts"),
            F.max("order_ts").alias("last_ts"),
        )
        .filter(F.col("order_rows") >= threshold)
    )

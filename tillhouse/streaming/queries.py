"""Streaming jobs that process all available input in a data folder and then stop.

When rerun with the same ``output``, each job resumes from its checkpoint and reads only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.corrections.merge import VERSION_ORDER
from tillhouse.reports.summary import SUMMARY_KEYS, SUMMARY_SCHEMA
from tillhouse.sinks.versioned import VersionedTable
from tillhouse.sources.streams import stream_table
from tillhouse.sources.tables import StarSchema, read_star
from tillhouse.streaming import ingest, totals
from tillhouse.streaming.runner import (
    await_termination,
    process_available_input,
    read_or_empty,
)
from tillhouse.workspace import generate_unique_folder_path


def stream_csv_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest order lines as they land and return the loaded and quarantined row counts per file."""
    output = output or generate_unique_folder_path(spark, "ingested_orders")
    await_termination(
        ingest.start_ingest(stream_table(spark, data_dir, "order_csv_lines"), output)
    )
    return ingest.read_ledger(spark, output)


def stream_daily_summary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update the daily summary as orders arrive."""
    table = VersionedTable(
        spark,
        output or generate_unique_folder_path(spark, "live_summary"),
        SUMMARY_KEYS,
    )
    static_star = read_star(spark, data_dir)
    stream_star = StarSchema(
        stream_table(spark, data_dir, "orders_raw"),
        static_star.customers,
        static_star.products,
    )
    await_termination(totals.start_daily_summary(stream_star, table))
    return read_or_empty(table, SUMMARY_SCHEMA)


def stream_customer_revenue(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain each customer's order count, revenue and latest order time, ignoring duplicate orders."""
    table = VersionedTable(
        spark,
        output or generate_unique_folder_path(spark, "live_customers"),
        ["customer_id"],
    )
    await_termination(
        totals.start_customer_revenue(
            stream_table(spark, data_dir, "orders_raw"), table
        )
    )
    return read_or_empty(table, totals.CUSTOMER_REVENUE_SCHEMA)


def stream_hot_customer_alerts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    threshold: int = totals.BURST_ORDER_THRESHOLD,
) -> DataFrame:
    """Maintain a table of customers who place at least ``threshold`` orders within a calendar week."""
    table = VersionedTable(
        spark,
        output or generate_unique_folder_path(spark, "burst_alerts"),
        ["customer_id", "week_start"],
    )
    return process_available_input(
        totals.detect_weekly_bursts(
            stream_table(spark, data_dir, "orders_raw"), threshold
        ),
        table,
    )


def stream_latest_order_state(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain the latest version of each order as corrections arrive out of order.

    The target table resolves the latest version, so the streaming query is stateless.
    """
    output = output or generate_unique_folder_path(spark, "order_state")
    table = VersionedTable(spark, output, ["order_id"], newest_by=VERSION_ORDER)
    updates = stream_table(spark, data_dir, "order_updates")
    return process_available_input(
        updates.select(
            "order_id", "update_id", "received_at", "status", "order_amount_raw"
        ),
        table,
    )

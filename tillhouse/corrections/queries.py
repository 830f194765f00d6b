"""Correction jobs that run against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.corrections import merge, restatement
from tillhouse.reports.summary import SUMMARY_KEYS
from tillhouse.sinks.versioned import VersionedTable
from tillhouse.sources.tables import read_orders, read_star, read_table
from tillhouse.workspace import generate_unique_folder_path


def orders_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert corrections and late-arriving orders, and write the result as a new table version."""
    table = VersionedTable(
        spark,
        output or generate_unique_folder_path(spark, "current_orders"),
        keys=["order_id"],
    )
    merged = merge.upsert_orders(
        table, _read_updates(spark, data_dir), read_orders(spark, data_dir)
    )
    return merged.drop(*merge.VERSION_ORDER)


def daily_summary_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally refresh the daily summary for dates affected by new updates, creating it on the first run."""
    table = VersionedTable(
        spark,
        output or generate_unique_folder_path(spark, "refreshed_summary"),
        keys=SUMMARY_KEYS,
    )
    star = read_star(spark, data_dir)
    if table.version() is None:
        restatement.publish_summary(table, star)
    return restatement.refresh_summary(table, star, _read_updates(spark, data_dir))


def summary_restatement_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare published order counts and revenue before and after updates for each day and region that changed."""
    return restatement.compute_restatements(
        read_orders(spark, data_dir), _read_updates(spark, data_dir)
    )


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count updated orders by original and latest status."""
    return merge.count_status_transitions(
        read_orders(spark, data_dir), _read_updates(spark, data_dir)
    )


def _read_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_updates")

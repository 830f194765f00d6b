"""Fact table layouts, each optimized for a different access pattern."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.layout.zorder import with_z_value
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.running import with_running_totals
from tillhouse.plans.sizes import estimate_bytes
from tillhouse.session import core_count
from tillhouse.sinks.parquet import write_clustered, write_partitioned
from tillhouse.sinks.sizing import DEFAULT_TARGET_FILE_SIZE, FileSize
from tillhouse.workspace import materialize


def write_by_region(
    orders: DataFrame, path: str, size: FileSize = DEFAULT_TARGET_FILE_SIZE
) -> DataFrame:
    """Write the orders partitioned by region, for queries that filter on a single region."""
    return write_partitioned(orders, path, ["region"], size)


def write_by_date(orders: DataFrame, path: str, files: int | None = None) -> DataFrame:
    """Write the orders sorted by date (nulls last) and then order ID, for queries that filter on date."""
    sort_keys = [F.asc_nulls_last("order_date"), "order_id"]
    return write_clustered(orders, path, sort_keys, files or default_file_count(orders))


def write_by_customer_and_date(
    orders: DataFrame, path: str, files: int | None = None
) -> DataFrame:
    """Write the orders sorted by an added ``z_value`` column, for queries that filter on customer, date or both."""
    orders_with_z = with_z_value(orders, ["order_date", "customer_id"])
    return write_clustered(
        orders_with_z, path, ["z_value"], files or default_file_count(orders)
    )


def with_row_numbers(df: DataFrame, output_col: str = "row_no") -> DataFrame:
    """Add 1-based row numbers, in storage order, to a table written by ``write_clustered``.

    Spark names each file by its task number and its sequence number within that task. A row's number is its
    position in its file plus the row count of all preceding files, which avoids sorting the table again.
    """
    indexed = df.select(
        "*",
        F.col("_metadata.file_name").alias("_file"),
        F.col("_metadata.row_index").alias("_place"),
    )
    file_order = [
        F.regexp_extract("_file", "^part-([0-9]+)", 1).cast("int"),
        F.length("_file"),
        "_file",
    ]
    file_stats = with_running_totals(
        indexed.groupBy("_file").count(), file_order, {"rows": F.col("count")}
    )
    offsets = materialize(
        file_stats.select(
            "_file", (F.col("running_rows") - F.col("count")).alias("_before")
        ),
        "offsets",
    )
    joined = lookup_join(indexed, offsets, "_file", spread_by="_place")
    return joined.select(
        (F.col("_before") + F.col("_place") + 1).alias(output_col), *df.columns
    )


def default_file_count(orders: DataFrame) -> int:
    """Return the file count for the target size, with at least one per core so small tables also sort in parallel."""
    return max(
        DEFAULT_TARGET_FILE_SIZE.files_for(estimate_bytes(orders)),
        core_count(orders.sparkSession),
    )

"""Silver layer: the current version of each order, typed, deduplicated and clustered by customer and date."""

import math
import re

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.corrections.merge import VERSION_ORDER
from tillhouse.layers.bronze import read_accepted_lines, read_bronze_table
from tillhouse.layout.merging import read_as_single_partition, side_by_side
from tillhouse.layout.zorder import compute_cell_boundaries, with_z_value
from tillhouse.operators.grouping import latest_per_key
from tillhouse.plans.sizes import estimate_bytes
from tillhouse.schemas import ORDERS
from tillhouse.sinks.sizing import DEFAULT_TARGET_FILE_SIZE, FileSize
from tillhouse.sinks.versioned import VersionedTable
from tillhouse.sources.files import join_path
from tillhouse.workspace import materialize

_CLUSTER_COLUMNS = ("order_date", "customer_id")

# Sorting orders takes about 10x their on-disk size, so a full output file is too large to sort in one task.
_ROWS_PER_SORT = 500_000


def silver_table(spark: SparkSession, base_path: str) -> VersionedTable:
    """Return the silver orders table under ``base_path``."""
    return VersionedTable(
        spark, join_path(base_path, "silver", "orders"), keys=["order_id"]
    )


def current_orders(
    lines: DataFrame, orders: DataFrame, updates: DataFrame
) -> DataFrame:
    """Deduplicate orders in one shuffle. Precedence: latest update, then raw order, then last accepted CSV line."""
    versions = lines.withColumn("trust", F.lit(0))
    for priority, source_df in enumerate((orders, updates), start=1):
        versions = versions.unionByName(
            source_df.withColumn("trust", F.lit(priority)), allowMissingColumns=True
        )
    latest = latest_per_key(
        versions, ["order_id"], ["trust", *VERSION_ORDER, "file_name", "line_no"]
    )
    return latest.select(*ORDERS.names)


def rebuild_silver(
    spark: SparkSession, base_path: str, size: FileSize = DEFAULT_TARGET_FILE_SIZE
) -> DataFrame:
    """Rebuild the current orders from all bronze data as a new table version, in files of about ``size``.

    Each file covers one z-value range and consists of sorted chunks of bounded size, which may appear in any order.
    """
    bronze_tables = [
        read_bronze_table(spark, base_path, name)
        for name in ("orders_raw", "order_updates")
    ]
    current = materialize(
        current_orders(read_accepted_lines(spark, base_path), *bronze_tables), "current"
    )
    grid = compute_cell_boundaries(current, _CLUSTER_COLUMNS)
    orders_with_z = with_z_value(current, _CLUSTER_COLUMNS, grid=grid)
    num_files = size.files_for(estimate_bytes(current))
    num_partitions = num_files * max(
        1, math.ceil(grid.row_count / (num_files * _ROWS_PER_SORT))
    )
    clustered = orders_with_z.repartitionByRange(
        num_partitions, "z_value", "order_id"
    ).sortWithinPartitions("z_value", "order_id")
    clustered = clustered.drop("z_value")
    with side_by_side(
        [clustered]
        if num_partitions == num_files
        else _stage_partition_ranges(clustered, num_files)
    ) as output_df:
        return silver_table(spark, base_path).replace(output_df)


def _stage_partition_ranges(clustered: DataFrame, files: int) -> list[DataFrame]:
    """Materialize ``clustered`` and read it back as at most ``files`` groups of adjacent partitions."""
    urls = materialize(clustered, "stretches").inputFiles()
    urls.sort(key=lambda url: int(re.search(r"/part-([0-9]+)[^/]*$", url)[1]))
    reader = clustered.sparkSession.read.schema(clustered.schema)
    return [
        read_as_single_partition(reader, group.tolist())
        for group in np.array_split(urls, min(files, len(urls)))
    ]

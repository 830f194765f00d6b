"""Parquet writers for plain, evenly distributed, size-targeted, partitioned, clustered and single-file output.

Each writer returns its output as a DataFrame read back from storage.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.plans.sizes import get_bytes_per_task
from tillhouse.session import core_count, scoped_settings, shuffle_partitions
from tillhouse.sinks.replace import create_overwrite_writer
from tillhouse.sinks.sizing import (
    DEFAULT_TARGET_FILE_SIZE,
    FileSize,
    resize_files_if_needed,
)
from tillhouse.sources.files import get_folder_size_bytes

_ORIGIN = "_origin"


def write_parquet(
    rows: DataFrame,
    path: str,
    *,
    partition_by: Sequence[str] = (),
    max_rows_per_file: int | None = None,
) -> DataFrame:
    """Write ``rows`` from its existing partitions, without a shuffle."""
    writer = create_overwrite_writer(rows, path).partitionBy(*partition_by)
    if max_rows_per_file:
        writer = writer.option("maxRecordsPerFile", max_rows_per_file)
    writer.parquet(path)
    return _read_back(rows, path)


def write_evenly(rows: DataFrame, path: str, files: int) -> DataFrame:
    """Write ``rows`` to ``files`` files using round-robin repartitioning. Row order is not preserved."""
    return write_parquet(rows.repartition(files), path)


def write_single_file(
    rows: DataFrame, path: str, sort_by: Sequence[Column | str]
) -> DataFrame:
    """Write a small result as one sorted file.

    Only the final sort and write run in a single task. ``coalesce(1)`` would also remove upstream parallelism.
    """
    return write_parquet(rows.repartition(1).sortWithinPartitions(*sort_by), path)


def write_sized(
    rows: DataFrame, path: str, size: FileSize = DEFAULT_TARGET_FILE_SIZE
) -> DataFrame:
    """Copy a stored table into files of about the target size.

    Input partitions are sized to the target, so no shuffle is needed. The table is repartitioned and rewritten
    only if the output does not meet ``size``, using a file count derived from the bytes written.
    """
    scan_settings = {
        "spark.sql.files.maxPartitionBytes": size.target_bytes,
        "spark.sql.files.minPartitionNum": 1,
        "spark.sql.files.openCostInBytes": 1,
    }
    with scoped_settings(rows.sparkSession, scan_settings):
        write_parquet(rows, path)
    resize_files_if_needed(
        rows.sparkSession, path, size, lambda files: write_evenly(rows, path, files)
    )
    return _read_back(rows, path)


def write_clustered(
    rows: DataFrame,
    path: str,
    sort_by: Sequence[Column | str],
    files: int | None = None,
) -> DataFrame:
    """Write files range-partitioned and sorted on ``sort_by``, enabling data skipping with min/max statistics.

    If ``files`` is omitted, adaptive query execution chooses the file count. The source partition id breaks
    ties in ``sort_by``, so a large group of rows with the same sort key can still span multiple files.
    """
    tagged_df = rows.withColumn(_ORIGIN, F.spark_partition_id())
    range_args = [*sort_by, _ORIGIN] if files is None else [files, *sort_by, _ORIGIN]
    return write_parquet(
        tagged_df.repartitionByRange(*range_args)
        .drop(_ORIGIN)
        .sortWithinPartitions(*sort_by),
        path,
    )


def write_partitioned(
    rows: DataFrame,
    path: str,
    columns: Sequence[str],
    size: FileSize = DEFAULT_TARGET_FILE_SIZE,
) -> DataFrame:
    """Write output partitioned by low-cardinality, skewed ``columns``.

    Adaptive query execution splits a large partition across many tasks and keeps a small one in a single file.
    Empty strings and nulls map to the same partition directory, and both are read back as null.
    """
    settings = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": get_bytes_per_task(
            rows, size.target_bytes
        )
    }
    with scoped_settings(rows.sparkSession, settings):
        return write_capped(rows.hint("rebalance", *columns), path, columns, size)


def write_finely_partitioned(
    rows: DataFrame,
    path: str,
    columns: Sequence[str],
    size: FileSize = DEFAULT_TARGET_FILE_SIZE,
) -> DataFrame:
    """Write many small partitions, each as a single file unless that file would be oversized.

    Opening files is the main cost here, so the write uses all cores regardless of data volume.
    """
    spark = rows.sparkSession
    num_tasks = max(core_count(spark), shuffle_partitions(spark))
    settings = {
        # By default, Spark would start one task per partition directory to list the output.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": core_count(spark),
        # On a local or mounted disk, Hadoop would otherwise write a checksum file for every data file.
        "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "fs.file.impl.disable.cache": "true",
    }
    with scoped_settings(spark, settings):
        return write_capped(rows.repartition(num_tasks, *columns), path, columns, size)


def write_capped(
    rows: DataFrame, path: str, columns: Sequence[str], size: FileSize
) -> DataFrame:
    """Write partitioned output, rewriting with fewer rows per file while any multi-row file is oversized."""
    written_df = write_parquet(rows, path, partition_by=columns)
    if get_folder_size_bytes(rows.sparkSession, path) <= size.max_bytes:
        return written_df
    while max_rows := _estimate_rows_per_file(written_df, size):
        written_df = write_parquet(
            rows, path, partition_by=columns, max_rows_per_file=max_rows
        )
    return written_df


def _estimate_rows_per_file(written_df: DataFrame, size: FileSize) -> int | None:
    """Estimate the row limit that brings oversized files to the target size; return None if none can be split."""
    file_metadata = written_df.select("_metadata.file_path", "_metadata.file_size")
    oversized = (
        file_metadata.filter(F.col("file_size") > size.max_bytes)
        .groupBy("file_path", "file_size")
        .count()
    )
    rows_per_file = F.ceil(F.col("count") * (size.target_bytes / F.col("file_size")))
    return oversized.filter(F.col("count") > 1).agg(F.min(rows_per_file)).first()[0]


def _read_back(rows: DataFrame, path: str) -> DataFrame:
    """Read ``path`` with the schema and column order of ``rows``, even if the output is empty or partitioned."""
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )

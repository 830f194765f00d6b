"""File size auditing and compaction planning from a listing of ``file_path`` and ``size_bytes``.

A listing can be a storage inventory table or come from ``sources.files.list_data_files``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.text import file_name_of, folder_of
from tillhouse.operators.medians import grouped_median
from tillhouse.operators.running import with_running_totals
from tillhouse.sinks.sizing import DEFAULT_TARGET_FILE_SIZE, FileSize


def filter_data_files(listing: DataFrame) -> DataFrame:
    """Filter out marker and hidden files, which readers ignore, and add a ``folder`` column."""
    path = F.col("file_path")
    is_data_file = ~F.left(file_name_of(path), F.lit(1)).isin("_", ".")
    return listing.filter(is_data_file).select(
        path, folder_of(path).alias("folder"), "size_bytes"
    )


def audit_folders(
    listing: DataFrame, size: FileSize = DEFAULT_TARGET_FILE_SIZE
) -> DataFrame:
    """Return data file counts and size statistics per folder, including the number of small and oversized files."""
    files = filter_data_files(listing)
    totals = files.groupBy("folder").agg(
        F.count("*").alias("file_count"),
        F.sum("size_bytes").alias("total_bytes"),
        F.max("size_bytes").alias("largest_bytes"),
        F.count_if(F.col("size_bytes") < size.min_bytes).alias("small_files"),
        F.count_if(F.col("size_bytes") > size.max_bytes).alias("oversized_files"),
    )
    return totals.join(
        grouped_median(files, ["folder"], "size_bytes", "median_bytes"), "folder"
    ).select(
        "folder",
        "file_count",
        "total_bytes",
        "median_bytes",
        "largest_bytes",
        "small_files",
        "oversized_files",
        (F.col("small_files") / F.col("file_count")).alias("small_share"),
    )


def plan_compaction(
    listing: DataFrame, size: FileSize = DEFAULT_TARGET_FILE_SIZE
) -> DataFrame:
    """Assign small files to zero-based merge groups in each folder that has more than one of them.

    A folder's small files are ordered by path and binned by cumulative start offset, with a boundary
    at every multiple of the target size. Any remainder joins the last group. No file exceeds half
    the target, so every group is between half and twice the target size, unless the folder's small
    files total less than that.
    """
    small_files = filter_data_files(listing).filter(
        F.col("size_bytes") < size.min_bytes
    )
    files_with_totals = with_running_totals(
        small_files,
        ["file_path"],
        {"bytes": F.col("size_bytes"), "files": F.lit(1)},
        within=["folder"],
    )
    start_group = F.floor(
        (F.col("running_bytes") - F.col("size_bytes")) / size.target_bytes
    )
    last_group = F.greatest(
        F.floor(F.col("total_bytes") / size.target_bytes) - 1, F.lit(0)
    )
    return files_with_totals.filter(F.col("total_files") > 1).select(
        *small_files.columns, F.least(start_group, last_group).alias("group_no")
    )

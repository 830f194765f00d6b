"""Target file sizes and helpers for rewriting output to meet them."""

import logging
import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tillhouse.sources.files import MIB, list_data_files

log = logging.getLogger(__name__)


class FileSizeError(ValueError):
    """Raised when the data cannot be split into files of the requested size."""


@dataclass(frozen=True)
class FolderStats:
    """Count, total size and maximum size of the data files in a folder."""

    file_count: int
    total_bytes: int
    largest_bytes: int


@dataclass(frozen=True)
class FileSize:
    """A target file size. The accepted range is half to twice the target: 128 to 512 MiB by default."""

    target_bytes: int = 256 * MIB

    def __post_init__(self) -> None:
        if self.target_bytes < 2:
            raise ValueError(f"not a usable file size: {self.target_bytes} bytes")

    @property
    def min_bytes(self) -> int:
        return self.target_bytes // 2

    @property
    def max_bytes(self) -> int:
        return self.target_bytes * 2

    def files_for(self, total_bytes: int) -> int:
        """Return the target file count for ``total_bytes``."""
        return max(1, math.ceil(total_bytes / self.target_bytes))

    def most_files(self, total_bytes: int) -> int:
        """Return the maximum acceptable file count for ``total_bytes``."""
        return max(1, math.ceil(total_bytes / self.min_bytes))

    def accepts(self, stats: FolderStats) -> bool:
        """Return whether no file is oversized and the file count is within the limit for the total size."""
        return (
            stats.largest_bytes <= self.max_bytes
            and stats.file_count <= self.most_files(stats.total_bytes)
        )


DEFAULT_TARGET_FILE_SIZE = FileSize()


def get_folder_stats(spark: SparkSession, folder: str) -> FolderStats:
    """Return count and size statistics for the data files in ``folder`` and its subfolders."""
    stats_df = list_data_files(spark, folder).agg(
        F.count("*"),
        F.zeroifnull(F.sum("size_bytes")),
        F.zeroifnull(F.max("size_bytes")),
    )
    return FolderStats(*stats_df.first())


def resize_files_if_needed(
    spark: SparkSession, folder: str, size: FileSize, rewrite: Callable[[int], object]
) -> FolderStats:
    """Check a newly written folder and call ``rewrite(file_count)`` if its files do not meet ``size``.

    Compression makes output size hard to predict, so the file count is derived from the bytes actually written.
    Retries use binary search on the file count. Raises ``FileSizeError`` if the search is exhausted, for example when
    one row exceeds the maximum file size; the folder still contains all rows, in files that do not meet ``size``.
    """
    stats = get_folder_stats(spark, folder)
    lower_bound = 0
    upper_bound = math.inf
    file_count = size.files_for(stats.total_bytes)
    while not size.accepts(stats):
        if not lower_bound < file_count < upper_bound:
            raise FileSizeError(
                f"no number of files gives {size} in {folder}; it was left with {stats}"
            )
        log.info(
            "%s is off target with %s; writing it again as %d files",
            folder,
            stats,
            file_count,
        )
        rewrite(file_count)
        stats = get_folder_stats(spark, folder)
        if stats.largest_bytes > size.max_bytes and file_count < size.most_files(
            stats.total_bytes
        ):
            lower_bound = file_count
        else:
            upper_bound = file_count
        file_count = (
            2 * file_count
            if upper_bound == math.inf
            else (lower_bound + upper_bound) // 2
        )
    return stats

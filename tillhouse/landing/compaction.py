"""Compact the archived lines of many small CSV files into a few files of the target size.

Malformed lines are preserved, but each line is treated as one record. Use ``landing.records`` to compact a live
folder, which may contain multiline records.
"""

import logging
import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.landing.parse import is_data_line, compute_delivery_stats
from tillhouse.sinks.replace import create_overwrite_writer
from tillhouse.sinks.sizing import (
    DEFAULT_TARGET_FILE_SIZE,
    FileSize,
    resize_files_if_needed,
)

log = logging.getLogger(__name__)

# A task rolls over to a new file at this fraction of the maximum file size, estimated from the average line length.
_MAX_FILL_RATIO = 0.75

# monotonically_increasing_id starts each partition's ids at a multiple of this value.
_IDS_PER_PARTITION = 2**33


@dataclass(frozen=True)
class Compaction:
    """The result of a compaction run."""

    path: str
    header: str
    files_before: int
    files_after: int
    bytes_after: int


def compact_lines(
    lines: DataFrame, path: str, target_size: FileSize = DEFAULT_TARGET_FILE_SIZE
) -> Compaction:
    """Write all data lines to ``path`` in files of about ``target_size``, each starting with one header.

    Lines are not parsed, so malformed and duplicate lines are preserved. Adjacent splits are coalesced
    without a shuffle; the data is repartitioned only if the resulting files miss ``target_size``.
    """
    input_stats = compute_delivery_stats(lines)
    data_lines = lines.filter(is_data_line()).select("line_text")

    def repartition_and_write(num_files: int) -> None:
        _write_with_headers(
            data_lines.repartition(num_files),
            input_stats.header,
            path,
            input_stats.data_lines,
        )

    if input_stats.data_lines:
        max_lines_per_file = math.ceil(
            _MAX_FILL_RATIO
            * target_size.max_bytes
            * input_stats.data_lines
            / input_stats.data_bytes
        )
        _write_with_headers(
            data_lines.coalesce(target_size.files_for(input_stats.data_bytes)),
            input_stats.header,
            path,
            max_lines_per_file,
        )
    else:
        create_overwrite_writer(data_lines.agg(F.lit(input_stats.header)), path).text(
            path
        )
    output_stats = resize_files_if_needed(
        lines.sparkSession, path, target_size, repartition_and_write
    )
    log.info(
        "compacted %d files into %d in %s",
        input_stats.files,
        output_stats.file_count,
        path,
    )
    return Compaction(
        path,
        input_stats.header,
        input_stats.files,
        output_stats.file_count,
        output_stats.total_bytes,
    )


def count_compacted_lines(spark: SparkSession, compaction: Compaction) -> DataFrame:
    """Count the occurrences of each ``line_text`` in the compacted folder, excluding headers."""
    counts = (
        spark.read.text(compaction.path, lineSep="\n")
        .groupBy(F.col("value").alias("line_text"))
        .count()
    )
    # A data line may be identical to the header, so subtract one header per file instead of filtering by text.
    header_count = F.when(
        F.col("line_text") == compaction.header, compaction.files_after
    ).otherwise(0)
    return counts.select(
        "line_text", (F.col("count") - header_count).alias("copies")
    ).filter(F.col("copies") > 0)


def _write_with_headers(
    data_lines: DataFrame, header: str, path: str, lines_per_file: int
) -> None:
    """Write each partition in files of up to ``lines_per_file`` data lines, prepending the header to each file."""
    is_first_line = (
        F.monotonically_increasing_id() % _IDS_PER_PARTITION % lines_per_file == 0
    )
    output_lines = data_lines.select(
        F.concat_ws("\n", F.when(is_first_line, header), "line_text")
    )
    create_overwrite_writer(output_lines, path).option(
        "maxRecordsPerFile", lines_per_file
    ).text(path)

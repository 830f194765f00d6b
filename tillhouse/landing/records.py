"""Record-level compaction of any folder of small CSV files to a target file size.

All fields are read as strings, so values are preserved, including line breaks. Only empty strings become null.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.grouping import union_all
from tillhouse.sinks.replace import create_overwrite_writer
from tillhouse.sinks.sizing import (
    DEFAULT_TARGET_FILE_SIZE,
    FileSize,
    resize_files_if_needed,
    get_folder_stats,
)
from tillhouse.sources.csv import CSV_OPTIONS

log = logging.getLogger(__name__)

_FILE_PATH_COLUMN = "_metadata.file_path"

# monotonically_increasing_id starts each partition's IDs at a multiple of this value.
_IDS_PER_PARTITION = 2**33


@dataclass(frozen=True)
class RecordCompactionResult:
    """Data file and record counts (excluding headers) before and after compaction."""

    files_before: int
    records_before: int
    files_after: int
    records_after: int


def compact_records(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    size: FileSize = DEFAULT_TARGET_FILE_SIZE,
) -> RecordCompactionResult:
    """Compact all CSV files under ``input_path`` into files of about ``size``, each with one header.

    Raises ``ValueError`` before modifying ``output_path`` if headers differ or a record has the wrong number of
    fields. Adjacent files are coalesced without a shuffle; records are repartitioned only if the resulting
    files miss the target size.
    """
    input_stats = get_folder_stats(spark, input_path)
    if not input_stats.file_count:
        raise ValueError(f"there is no CSV file in {input_path}")
    line_endings = _detect_line_endings(spark, input_path)
    header, records_before = _scan_header_and_count(spark, input_path, line_endings)
    records = _read_records(spark, input_path, line_endings, skip_headers=True).select(
        "fields"
    )

    def write_records(df: DataFrame) -> None:
        flattened = df.select(*[F.col("fields")[index] for index in range(len(header))])
        # An unquoted null in a single-column file would be a blank line, which readers skip.
        create_overwrite_writer(flattened, output_path).options(**CSV_OPTIONS).csv(
            output_path, header=False, quoteAll=len(header) == 1
        )

    def repartition_and_write(num_files: int) -> None:
        write_records(_prepend_headers(records.repartition(num_files), header))

    if records_before:
        write_records(
            _prepend_headers(
                records.coalesce(size.files_for(input_stats.total_bytes)), header
            )
        )
    else:
        write_records(records.agg(F.lit(header).cast("array<string>").alias("fields")))
    output_stats = resize_files_if_needed(
        spark, output_path, size, repartition_and_write
    )
    _, records_after = _scan_header_and_count(spark, output_path, {"\n": F.lit(True)})
    result = RecordCompactionResult(
        input_stats.file_count, records_before, output_stats.file_count, records_after
    )
    log.info("compacted %s into %s: %s", input_path, output_path, result)
    return result


def _detect_line_endings(spark: SparkSession, folder: str) -> dict[str, Column]:
    """Map each line ending in use to a predicate that selects the files using it.

    Spark's reader can auto-detect line endings, but then converts CRLF inside quoted values to LF.
    """
    lines = spark.read.text(folder, lineSep="\n", recursiveFileLookup=True).filter(
        "_metadata.file_block_start = 0"
    )
    numbered = lines.select(
        _FILE_PATH_COLUMN, "value", F.monotonically_increasing_id().alias("place")
    )
    files = numbered.groupBy("file_path").agg(
        F.min_by(F.col("value").endswith("\r"), "place").alias("has_cr")
    )
    cr_flags = [row.has_cr for row in files.select("has_cr").distinct().collect()]
    if len(cr_flags) == 1:
        return {"\r\n" if cr_flags[0] else "\n": F.lit(True)}
    # File pruning requires a literal list. The list is no larger than the scan's own file index.
    has_cr = F.col(_FILE_PATH_COLUMN).isin(
        [row.file_path for row in files.filter("has_cr").collect()]
    )
    return {"\r\n": has_cr, "\n": ~has_cr}


def _read_records(
    spark: SparkSession,
    folder: str,
    line_endings: dict[str, Column],
    *,
    skip_headers: bool,
) -> DataFrame:
    """Return each record's ``fields``, its source ``file``, and a ``misfits`` flag for a wrong field count.

    Fields are read by position, so a header may contain duplicate or missing names.
    """
    options = CSV_OPTIONS | {
        "multiLine": True,
        "recursiveFileLookup": True,
        "columnNameOfCorruptRecord": "misfit",
    }
    column_names = spark.read.options(**options).csv(folder, header=False).columns
    schema = ", ".join(f"{name} string" for name in [*column_names, "misfit"])
    columns = (
        F.array(*column_names).alias("fields"),
        F.col(_FILE_PATH_COLUMN).alias("file"),
        F.isnotnull("misfit").alias("misfits"),
    )
    return union_all(
        spark.read.options(**options)
        .csv(folder, schema, header=skip_headers, lineSep=line_sep)
        .filter(file_filter)
        .select(*columns)
        for line_sep, file_filter in line_endings.items()
    )


def _scan_header_and_count(
    spark: SparkSession, folder: str, line_endings: dict[str, Column]
) -> tuple[list[str | None], int]:
    """Validate the files with a full scan and return their shared header and total data record count."""
    records = _read_records(spark, folder, line_endings, skip_headers=False)
    numbered = records.withColumn("place", F.monotonically_increasing_id())
    file_stats = numbered.groupBy("file").agg(
        F.min_by("fields", "place").alias("header"),
        F.max("misfits").alias("misfits"),
        F.count("*").alias("rows"),
    )
    header_groups = file_stats.groupBy("header", "misfits").agg(
        F.min("file").alias("file"), F.sum(F.col("rows") - 1).alias("rows")
    )
    first, *others = header_groups.take(2)
    if others:
        raise ValueError(
            f"{first.file} and {others[0].file} differ in their headers or numbers of fields"
        )
    if first.misfits or any("\r" in name for name in first.header if name):
        raise ValueError(
            f"{first.file} has records of different widths, or lines that do not end with a line feed"
        )
    return first.header, first.rows


def _prepend_headers(records: DataFrame, header: list[str | None]) -> DataFrame:
    """Insert ``header`` before the first record of each partition."""
    flagged = records.withColumn(
        "opens_file", F.monotonically_increasing_id() % _IDS_PER_PARTITION == 0
    )
    output_rows = F.when(
        F.col("opens_file"), F.array(F.lit(header), "fields")
    ).otherwise(F.array("fields"))
    return flagged.select(F.explode(output_rows).alias("fields"))

"""Read a folder of text files as one row per line: ``file_name``, ``line_no`` (1-based) and ``line_text``.

The landing jobs consume this schema, whether the source is a live folder or an archive table. For files in
subfolders, ``file_name`` is the relative path, such as ``day=1/orders.csv``.
"""

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.text import file_name_of
from tillhouse.sources.files import MIB, get_uri_path

BYTE_ORDER_MARK = "\ufeff"


def read_lines(
    spark: SparkSession, folder: str, whole_file_bytes: int = 8 * MIB
) -> DataFrame:
    """Read all files in ``folder`` as numbered lines.

    Files of up to ``whole_file_bytes`` are read whole and numbered without a shuffle. Larger ones are
    read in parallel splits.
    """
    is_small = F.col("_metadata.file_size") <= whole_file_bytes
    small_files = spark.read.text(folder, wholetext=True).filter(is_small)
    large_files = spark.read.text(folder).filter(~is_small)
    return _split_into_lines(small_files, folder).unionByName(
        number_lines(with_source_metadata(large_files, folder))
    )


def with_source_metadata(text_df: DataFrame, folder: str) -> DataFrame:
    """Return the lines of a batch or streaming text scan of ``folder`` with their file name and split offset."""
    return text_df.select(
        _relative_file_path(text_df.sparkSession, folder),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.col("value").alias("line_text"),
    )


def number_lines(lines: DataFrame) -> DataFrame:
    """Assign per-file line numbers to the output of ``with_source_metadata``.

    A scan yields each split's lines in order, so lines are numbered within each split and then offset
    by the line count of the preceding splits. No task processes more than one split of a file.
    """
    split_keys = ["file_name", "split_start"]
    file_window = Window.partitionBy("file_name").orderBy("split_start")
    offsets = (
        lines.groupBy(*split_keys)
        .count()
        .select(
            *split_keys,
            (F.sum("count").over(file_window) - F.col("count")).alias("lines_before")
        )
    )
    numbered_df = lines.withColumn(
        "read_order", F.monotonically_increasing_id()
    ).withColumn(
        "place",
        F.row_number().over(Window.partitionBy(*split_keys).orderBy("read_order")),
    )
    return numbered_df.join(offsets, split_keys).select(
        "file_name",
        (F.col("lines_before") + F.col("place")).alias("line_no"),
        "line_text",
    )


def _split_into_lines(files_df: DataFrame, folder: str) -> DataFrame:
    """Split whole files into numbered lines. Like Spark's line reader, handle LF, CRLF and CR and strip the BOM."""
    # Normalizing line endings and splitting on one character is many times faster than a regex split.
    text = F.col("value")
    normalized_text = F.replace(
        F.replace(text, F.lit("\r\n"), F.lit("\n")), F.lit("\r"), F.lit("\n")
    )
    contents_df = (
        files_df.select(_relative_file_path(files_df.sparkSession, folder), "value")
        .withColumn(
            "value", F.when(text.contains("\r"), normalized_text).otherwise(text)
        )
        .withColumn(
            "value",
            F.when(
                text.startswith(BYTE_ORDER_MARK), F.substr(text, F.lit(2))
            ).otherwise(text),
        )
        .withColumn(
            "value",
            F.when(
                text.endswith("\n"), F.substring(text, 1, F.length(text) - 1)
            ).otherwise(text),
        )
    )
    lines = contents_df.select(
        "file_name", F.posexplode(F.split(text, "\n")).alias("index", "line_text")
    )
    return lines.select(
        "file_name", (F.col("index").cast("bigint") + 1).alias("line_no"), "line_text"
    )


def _relative_file_path(spark: SparkSession, folder: str) -> Column:
    """Return the source file's path relative to ``folder``, or to its base folder if it is a glob pattern.

    Spark reports the path URL-encoded, except that plus signs are literal.
    """
    path = F.url_decode(
        F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))
    )
    root = re.sub(r"[^/]*[*?\[{].*", "", get_uri_path(spark, folder).rstrip("/") + "/")
    start = F.instr(path, root)
    return (
        F.when(start > 0, F.substr(path, start + len(root)))
        .otherwise(file_name_of(path))
        .alias("file_name")
    )

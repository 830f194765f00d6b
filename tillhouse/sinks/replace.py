"""Safe overwrite logic that all jobs use to replace previous output.

Spark's overwrite mode deletes the target before reading any input. To prevent data loss from a mistyped path,
a target is rejected if it contains the job's input or anything that Spark did not write.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tillhouse.sources.files import contains_only, reads_from

# Entries left by a completed or interrupted write: data files, markers, and partition and staging directories.
_TABLE_FILE_PATTERNS = ("part-*", "*=*", "_*", ".*.crc", ".spark-staging-*")


def create_overwrite_writer(df: DataFrame, path: str) -> DataFrameWriter:
    """Return a writer that overwrites any complete or partial output from a previous run at ``path``."""
    if reads_from(df, path):
        raise ValueError(f"cannot write to {path}: it holds the input of this job")
    require_safe_to_overwrite(df.sparkSession, path, _TABLE_FILE_PATTERNS)
    return df.write.mode("overwrite").option("partitionOverwriteMode", "static")


def require_safe_to_overwrite(
    spark: SparkSession, path: str, own_entries: Sequence[str]
) -> None:
    """Raise ``ValueError`` unless ``path`` is unused or all its entries match the ``own_entries`` patterns."""
    if not contains_only(spark, path, own_entries):
        raise ValueError(
            f"cannot write to {path}: it holds something other than an earlier output"
        )

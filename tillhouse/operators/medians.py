"""Exact medians of groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def grouped_median(
    df: DataFrame, keys: Sequence[str], column: str, output_col: str
) -> DataFrame:
    """Return ``keys`` and the median of the integer ``column`` as ``output_col``, omitting all-null groups.

    Spark's ``median`` holds all distinct values of a group in memory. This counts values per bucket,
    finds the buckets that contain the median, and searches only those. Values are bucketed by integer
    square root, so for values up to v a task sees at most about 2 * sqrt(v) rows of one group.
    """
    value = F.col(column)
    counts = (
        df.filter(value.isNotNull())
        .groupBy(F.struct(*keys).alias("group"), value.alias("value"))
        .count()
        .withColumn(
            "bucket", (F.signum("value") * F.sqrt(F.abs("value"))).cast("bigint")
        )
    )
    group_window = Window.partitionBy("group")
    median_buckets = (
        counts.groupBy("group", "bucket")
        .agg(F.sum("count").alias("count"))
        .withColumn("size", F.sum("count").over(group_window))
        .withColumn(
            "before",
            F.sum("count").over(group_window.orderBy("bucket")) - F.col("count"),
        )
        .filter(_contains_median())
        .drop("count")
    )
    bucket_window = Window.partitionBy("group", "bucket").orderBy("value")
    return (
        counts.join(median_buckets, ["group", "bucket"])
        .withColumn(
            "before",
            F.col("before") + F.sum("count").over(bucket_window) - F.col("count"),
        )
        .filter(_contains_median())
        .groupBy(*[F.col("group")[key].alias(key) for key in keys])
        .agg(F.avg("value").alias(output_col))
    )


def _contains_median() -> Column:
    """Check whether the ``count`` ranks after ``before`` include a median rank of a group of ``size`` rows."""
    return (F.col("size") / 2).between(
        F.col("before"), F.col("before") + F.col("count")
    )

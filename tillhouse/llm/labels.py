"""Validation and holdout split for manually annotated document labels."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_FOLDS = 5


def get_valid_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one 0 or 1 ``label`` per ``doc_id``, dropping nulls, other values and ids with conflicting labels."""
    valid_labels = labels.filter(
        F.col("doc_id").isNotNull() & F.col(label_col).cast("int").isin(0, 1)
    )
    mean_labels = valid_labels.groupBy("doc_id").agg(
        F.avg(F.col(label_col).cast("int")).alias("label")
    )
    return mean_labels.filter(F.col("label").isin(0, 1)).withColumn(
        "label", F.col("label").cast("int")
    )


def is_held_out() -> Column:
    """Return whether a row's ``doc_id`` is in the 20% holdout set used to evaluate a classifier."""
    return F.crc32(F.col("doc_id").cast("string")) % _FOLDS == 0

"""Fault injection helpers for Spark jobs."""

from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INJECTED_FAULT_MESSAGE = "made-up fault"


def inject_failure(df: DataFrame) -> DataFrame:
    """Wrap ``df`` so that any job evaluating its rows fails at execution time."""
    return df.filter(
        F.assert_true(F.spark_partition_id() < 0, INJECTED_FAULT_MESSAGE).isNull()
    )


def inject_transient_failure(df: DataFrame) -> DataFrame:
    """Wrap ``df`` so that every task fails on its first attempt, after emitting its rows."""

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError(INJECTED_FAULT_MESSAGE)

    return df.mapInArrow(fail_first_attempt, df.schema)

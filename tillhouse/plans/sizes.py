"""Table size estimation and the size check that guards every broadcast."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructType

from tillhouse.session import core_count, scoped_settings, shuffle_partitions
from tillhouse.sources.files import MIB

BROADCAST_LIMIT_BYTES = 128 * MIB

# Broadcast limit for key lists derived from a large table. They grow with it, several are in use at once, and
# the hash table that Spark builds for each, all in one process, is three to four times the size of such narrow rows.
KEY_LIST_LIMIT_BYTES = 16 * MIB

# Estimates ignore filters, so measure a table unless its estimate exceeds the limit by this factor.
_MAX_OVERESTIMATE_FACTOR = 100

# In memory a row takes one word for its null bitmap and one per field, plus its variable-length data.
_WORD_BYTES = 8


def estimate_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate without running a job. For a plain scan, this is the total file size."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def get_bytes_per_task(rows: DataFrame, most_bytes: int) -> int:
    """Return the target bytes per task for ``rows``: ``most_bytes``, or less if that would leave cores idle."""
    return min(
        most_bytes, max(MIB, estimate_bytes(rows) // core_count(rows.sparkSession))
    )


@contextmanager
def bounded_tasks(stored: DataFrame, most_bytes: int) -> Iterator[None]:
    """Temporarily cap task input at about ``most_bytes`` for scans and shuffles of the ``stored`` table.

    Shuffles get at least one partition per scan task. Smaller size limits already set on the session are kept.
    """
    spark = stored.sparkSession
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    config_keys = (
        "spark.sql.files.maxPartitionBytes",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    )
    with scoped_settings(
        spark,
        {key: min(most_bytes, parse_bytes(spark.conf.get(key))) for key in config_keys},
    ):
        num_partitions = max(
            shuffle_partitions(spark), stored.select("*").rdd.getNumPartitions()
        )
        with scoped_settings(spark, {"spark.sql.shuffle.partitions": num_partitions}):
            yield


def measure_bytes(rows: DataFrame) -> int:
    """Scan ``rows`` and return their uncompressed size in bytes."""
    return rows.agg(F.sum(_row_bytes(rows, rows.schema))).first()[0] or 0


def _row_bytes(row: DataFrame | Column, schema: StructType) -> Column:
    num_bytes = F.lit(_WORD_BYTES * (len(schema) + 1)).cast("bigint")
    for field in schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            num_bytes += F.zeroifnull(F.octet_length(row[field.name]))
        elif isinstance(field.dataType, StructType):
            num_bytes += _row_bytes(row[field.name], field.dataType)
        elif not isinstance(field.dataType, AtomicType):
            num_bytes += (
                F.zeroifnull(F.octet_length(F.to_json(row[field.name]))) * _WORD_BYTES
            )
    return num_bytes


def fits_broadcast(rows: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES) -> bool:
    """Check whether ``rows`` is small enough to broadcast.

    Returns False without a scan if the estimate is far above the limit or the session has broadcasts disabled.
    Otherwise the table is measured, because a few megabytes on disk can be gigabytes in memory.
    """
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    estimate = estimate_bytes(rows)
    if threshold < 0 or estimate > _MAX_OVERESTIMATE_FACTOR * limit_bytes:
        return False
    # If the estimate is small, measure in a single task to avoid shuffling the partial sums.
    return (
        measure_bytes(rows.coalesce(1) if estimate <= threshold else rows)
        <= limit_bytes
    )

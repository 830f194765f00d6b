"""Write streams to storage with exactly-once semantics across restarts.

Spark's checkpoint records which input makes up each micro-batch, and replays an unfinished batch with
the same batch ID. Every sink here records which batch it has written, so replays are idempotent.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillhouse.session import scoped_settings
from tillhouse.sinks.versioned import StreamBatch, VersionedTable
from tillhouse.sources.files import list_child_names, exists, join_path
from tillhouse.sources.tables import create_dataframe

_CHECKPOINT = "_checkpoint"

# Late data is always accepted, so state is never evicted. RocksDB keeps it off-heap, and changelog
# checkpointing uploads only each batch's changes. Explicit session settings override these defaults.
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def start_stream(
    rows: DataFrame,
    path: str,
    write_batch: Callable[[DataFrame, StreamBatch], None],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch's new and updated rows to ``write_batch`` to write under ``path``.

    With a ``trigger_interval``, such as ``"1 minute"``, the query runs until it is stopped. Otherwise, it ends after
    processing all available input. The checkpoint is also stored under ``path``, so it cannot outlive the output.
    """
    spark = rows.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        write_batch(
            batch_df,
            StreamBatch(
                spark.sparkContext.getLocalProperty("sql.streaming.queryId"), batch_id
            ),
        )

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = (
        rows.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    settings = {
        name: spark.conf.get(name, value) for name, value in _STATE_STORE_CONFIG.items()
    }
    with scoped_settings(spark, settings):
        return writer.option("checkpointLocation", join_path(path, _CHECKPOINT)).start()


def require_checkpoint_for_existing_output(spark: SparkSession, path: str) -> None:
    """Raise if ``path`` contains output but no checkpoint, since adding to it would double-count input."""
    existing_output = [
        name for name in list_child_names(spark, path) if name != _CHECKPOINT
    ]
    if existing_output and not exists(spark, join_path(path, _CHECKPOINT, "offsets")):
        raise ValueError(
            f"cannot add to {path}: it holds output without a checkpoint; choose a new folder"
        )


def start_upserts(
    rows: DataFrame, table: VersionedTable, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start upserting a stream into ``table``, which may already contain rows or be missing its checkpoint."""

    def upsert_batch(batch_df: DataFrame, batch_info: StreamBatch) -> None:
        if not table.upsert(batch_df, batch_info):
            # A replayed batch has already been written, but must still run for its state to be committed.
            batch_df.write.format("noop").mode("append").save()

    return start_stream(rows, table.path, upsert_batch, trigger_interval)


def append_new_rows(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> None:
    """Append all input that has arrived since the last run to the Parquet folder ``path``, using Spark's file sink."""
    require_checkpoint_for_existing_output(rows.sparkSession, path)
    writer = rows.writeStream.trigger(availableNow=True).option(
        "checkpointLocation", join_path(path, _CHECKPOINT)
    )
    await_termination(
        writer.start(path, "parquet", partitionBy=list(partition_by) or None)
    )


def process_available_input(rows: DataFrame, table: VersionedTable) -> DataFrame:
    """Upsert all input that has arrived since the last run and return the updated table."""
    await_termination(start_upserts(rows, table))
    return read_or_empty(table, rows.schema)


def read_or_empty(table: VersionedTable, schema: StructType | str) -> DataFrame:
    """Read ``table``, or return an empty DataFrame if it has no version because no input has arrived yet."""
    return (
        create_dataframe(table.spark, [], schema)
        if table.version() is None
        else table.read()
    )


def await_termination(query: StreamingQuery) -> None:
    """Wait for ``query`` to terminate, stopping it if the wait is interrupted."""
    try:
        query.awaitTermination()
    finally:
        query.stop()

"""Ingest order files as they land and record each file's load results in a ledger::

lines/batch=7/outcome=loaded/    and the other tables of ``landing.load``
ledger/batch=7/                  loaded and quarantined row counts per file
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.landing.load import LoadResult, load_orders, read_load
from tillhouse.sinks.parquet import write_parquet
from tillhouse.sinks.versioned import StreamBatch
from tillhouse.sources.files import exists, join_path
from tillhouse.sources.lines import number_lines
from tillhouse.sources.tables import create_dataframe
from tillhouse.streaming.runner import (
    require_checkpoint_for_existing_output,
    start_stream,
)

_LINES, _LEDGER = "lines", "ledger"
_LEDGER_SCHEMA = "file_name string, loaded_rows bigint, quarantined_rows bigint"


def start_ingest(
    lines: DataFrame, path: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start ingesting a stream of numbered lines, or the output of ``sources.streams.stream_lines``, into ``path``.

    The latter delivers whole files, and any file with an unexpected header is quarantined.
    """
    require_checkpoint_for_existing_output(lines.sparkSession, path)
    is_live_source = "line_no" not in lines.columns

    def write_batch(batch_df: DataFrame, batch_info: StreamBatch) -> None:
        partition_dir = f"batch={batch_info.number}"
        numbered_df = number_lines(batch_df) if is_live_source else batch_df
        load_result = load_orders(
            numbered_df,
            join_path(path, _LINES, partition_dir),
            check_headers=is_live_source,
        )
        write_parquet(load_result.ledger(), join_path(path, _LEDGER, partition_dir))

    return start_stream(lines, path, write_batch, trigger_interval)


def read_ingested(spark: SparkSession, path: str) -> LoadResult:
    """Read the loaded orders and quarantined lines from all batches so far."""
    return read_load(spark, join_path(path, _LINES))


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """Return the loaded and quarantined row counts for each ingested file, summed across batches."""
    ledger_path = join_path(path, _LEDGER)
    if not exists(spark, ledger_path):
        return create_dataframe(spark, [], _LEDGER_SCHEMA)
    ledger_df = spark.read.schema(_LEDGER_SCHEMA).parquet(ledger_path)
    return ledger_df.groupBy("file_name").agg(
        F.sum("loaded_rows").alias("loaded_rows"),
        F.sum("quarantined_rows").alias("quarantined_rows"),
    )

"""Bronze layer: every raw source row and CSV line, unmodified and tagged with its ``source_file``::

    bronze/orders_raw/, bronze/order_updates/, bronze/order_csv_lines/
    bronze/checked_lines/outcome=accepted/       valid data lines, parsed into typed orders
    bronze/checked_lines/outcome=quarantined/    all other data lines, with the rejection reason

The tables are loaded by streaming queries that stop once all available data is processed. Each source file is
therefore ingested, and each line parsed, exactly once, even if a run is interrupted or repeated.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tillhouse import schemas
from tillhouse.landing.parse import check_lines, is_data_line
from tillhouse.session import run_concurrently
from tillhouse.sources.files import join_path
from tillhouse.sources.streams import stream_table
from tillhouse.streaming.runner import append_new_rows

ACCEPTED, QUARANTINED = "accepted", "quarantined"
MISSING_ORDER_ID = "missing_order_id"

_SOURCE_TABLES = ("orders_raw", "order_updates", "order_csv_lines")
_VALIDATED_LINES_TABLE = "checked_lines"


def ingest_new_files(spark: SparkSession, data_dir: str, base_path: str) -> None:
    """Incrementally ingest the files in ``data_dir`` that previous runs have not processed."""
    streams = {
        name: stream_table(spark, data_dir, name).withColumn(
            "source_file", F.col("_metadata.file_path")
        )
        for name in _SOURCE_TABLES
    }
    validated = _classify_lines(stream_table(spark, data_dir, "order_csv_lines"))
    run_concurrently(
        spark,
        *[
            partial(append_new_rows, stream, _folder(base_path, name))
            for name, stream in streams.items()
        ],
        partial(
            append_new_rows,
            validated,
            _folder(base_path, _VALIDATED_LINES_TABLE),
            partition_by=["outcome"],
        ),
    )


def read_bronze_table(spark: SparkSession, base_path: str, name: str) -> DataFrame:
    """Read all rows ingested so far into the bronze table ``name``."""
    schema = StructType(
        [*schemas.BY_TABLE[name], StructField("source_file", StringType())]
    )
    return spark.read.schema(schema).parquet(_folder(base_path, name))


def read_accepted_lines(spark: SparkSession, base_path: str) -> DataFrame:
    """Read the orders parsed from valid CSV lines, with their ``file_name`` and ``line_no``."""
    return _read_lines_by_outcome(spark, base_path, ACCEPTED).select(
        *schemas.ORDERS.names, "file_name", "line_no"
    )


def read_quarantine(spark: SparkSession, base_path: str) -> DataFrame:
    """Read the raw quarantined data lines with their rejection ``reason``."""
    return _read_lines_by_outcome(spark, base_path, QUARANTINED).select(
        *schemas.LANDED_LINES.names, "reason"
    )


def _classify_lines(lines: DataFrame) -> DataFrame:
    reason = F.coalesce("reason", F.when(F.col("order_id").isNull(), MISSING_ORDER_ID))
    validated = check_lines(lines.filter(is_data_line())).withColumn("reason", reason)
    is_rejected = F.col("reason").isNotNull()
    outcome = F.when(is_rejected, QUARANTINED).otherwise(ACCEPTED)
    return validated.withColumns(
        {"line_text": F.when(is_rejected, F.col("line_text")), "outcome": outcome}
    )


def _read_lines_by_outcome(
    spark: SparkSession, base_path: str, outcome: str
) -> DataFrame:
    schema = (
        StructType([*schemas.LANDED_LINES, *schemas.ORDERS])
        .add("reason", "string")
        .add("outcome", "string")
    )
    return (
        spark.read.schema(schema)
        .parquet(_folder(base_path, _VALIDATED_LINES_TABLE))
        .filter(F.col("outcome") == outcome)
    )


def _folder(base_path: str, name: str) -> str:
    return join_path(base_path, "bronze", name)

"""Load raw CSV lines into Parquet, quarantining malformed lines.

Each line is parsed once and routed to one of three partitions, all committed in a single write::

    outcome=loaded/         typed orders
    outcome=quarantined/    malformed lines, unchanged, with the rejection reason
    outcome=skipped/        headers and blank lines
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from tillhouse.landing.parse import (
    UNEXPECTED_HEADER,
    check_lines,
    find_header_mismatches,
    is_data_line,
    validate_lines,
)
from tillhouse.operators.joins import broadcast_if_small
from tillhouse.schemas import ORDERS
from tillhouse.sinks.parquet import write_parquet
from tillhouse.workspace import materialize

LOADED = "loaded"
QUARANTINED = "quarantined"
SKIPPED = "skipped"

_STORED_SCHEMA = (
    StructType(list(ORDERS.fields))
    .add("file_name", StringType())
    .add("line_no", LongType())
    .add("line_text", StringType())
    .add("reason", StringType())
    .add("outcome", StringType())
)


@dataclass(frozen=True)
class LoadResult:
    """The stored output of one or more loads."""

    lines: DataFrame

    def orders(self) -> DataFrame:
        """Return the typed orders, each with its ``source_file``."""
        loaded = self.lines.filter(F.col("outcome") == LOADED)
        return loaded.select(*ORDERS.names, F.col("file_name").alias("source_file"))

    def quarantine(self) -> DataFrame:
        """Return the quarantined lines with their original text and rejection reason."""
        quarantined = self.lines.filter(F.col("outcome") == QUARANTINED)
        return quarantined.select("file_name", "line_no", "line_text", "reason")

    def ledger(self) -> DataFrame:
        """Count the loaded and quarantined lines per file. Both counts are zero for a header-only file."""
        return self.lines.groupBy("file_name").agg(
            F.count_if(F.col("outcome") == LOADED).alias("loaded_rows"),
            F.count_if(F.col("outcome") == QUARANTINED).alias("quarantined_rows"),
        )


def load_orders(
    lines: DataFrame, path: str, *, strict: bool = False, check_headers: bool = False
) -> LoadResult:
    """Load ``lines`` into ``path``, overwriting any previous load.

    With ``check_headers``, a file whose header does not match the schema is quarantined entirely, since its
    fields cannot be reliably mapped to columns. With ``strict``, a header mismatch or a malformed line raises
    ``MalformedLineError`` before ``path`` is modified.
    """
    if strict:
        validate_lines(lines)
    parsed_lines = check_lines(lines)
    is_data = is_data_line()
    if check_headers and not strict:
        header_mismatches = materialize(
            find_header_mismatches(lines), "headers"
        ).withColumn("suspect", F.lit(True))
        reason = F.when(F.col("suspect"), UNEXPECTED_HEADER).otherwise(F.col("reason"))
        parsed_lines = parsed_lines.join(
            broadcast_if_small(header_mismatches), "file_name", "left"
        ).withColumn("reason", reason)
        is_data |= F.col("suspect").isNotNull() & (F.trim("line_text") != "")
    outcome = (
        F.when(~is_data, SKIPPED)
        .when(F.col("reason").isNull(), LOADED)
        .otherwise(QUARANTINED)
    )
    is_not_loaded = F.col("outcome") != LOADED
    routed_lines = parsed_lines.withColumn("outcome", outcome).withColumns(
        {
            "line_text": F.when(is_not_loaded, F.col("line_text")),
            "reason": F.when(F.col("outcome") == QUARANTINED, F.col("reason")),
        }
    )
    return LoadResult(
        write_parquet(
            routed_lines.select(*_STORED_SCHEMA.names), path, partition_by=["outcome"]
        )
    )


def read_load(spark: SparkSession, path: str) -> LoadResult:
    """Read the load stored at ``path``, or all loads stored under it."""
    return LoadResult(spark.read.schema(_STORED_SCHEMA).parquet(path))

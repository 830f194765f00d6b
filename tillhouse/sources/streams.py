"""File sources for Structured Streaming."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from tillhouse import schemas
from tillhouse.session import core_count
from tillhouse.sources.files import MIB, join_path
from tillhouse.sources.lines import with_source_metadata

BATCH_BYTES_PER_CORE = 256 * MIB

# By default Spark ignores a new file whose modification time is a week older than the newest one.
_MAX_FILE_AGE = "36500d"


def stream_table(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int | None = None
) -> DataFrame:
    """Stream the table ``name`` with its declared schema, reading about ``batch_bytes`` per micro-batch."""
    # The file stream source rejects a plain file path, but accepts a glob that matches a file or a folder.
    pattern = join_path(data_dir, f"{{{name}.parquet}}")
    return (
        _create_stream_reader(spark, batch_bytes)
        .schema(schemas.BY_TABLE[name])
        .parquet(pattern)
    )


def stream_lines(
    spark: SparkSession, folder: str, batch_bytes: int | None = None
) -> DataFrame:
    """Stream lines from text files as they land in ``folder``. Each micro-batch can be passed to ``number_lines``."""
    return with_source_metadata(
        _create_stream_reader(spark, batch_bytes).text(folder), folder
    )


def _create_stream_reader(
    spark: SparkSession, batch_bytes: int | None
) -> DataStreamReader:
    """Create a reader that processes a backlog in bounded micro-batches, so an interruption loses little work."""
    batch_bytes = batch_bytes or BATCH_BYTES_PER_CORE * core_count(spark)
    return spark.readStream.options(
        maxBytesPerTrigger=batch_bytes, maxFileAge=_MAX_FILE_AGE
    )

"""Schemas and read helpers for the corpus tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans.sizes import estimate_bytes
from tillhouse.session import core_count
from tillhouse.sources.files import MIB
from tillhouse.sources.tables import get_table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

_MIN_SPLIT_BYTES = 4 * MIB


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(get_table_path(data_dir, name))


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a table too small for Spark to split across cores, as text processing costs far more than I/O."""
    cores = core_count(df.sparkSession)
    return (
        df.repartition(cores) if estimate_bytes(df) < cores * _MIN_SPLIT_BYTES else df
    )

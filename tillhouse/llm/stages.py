"""Pipeline stages that wrap the corpus operators.

Each stage takes the session, the previous stage's output, and the data directory containing the labels and
benchmark tables. All stages except packing return only the columns of the documents table. See each stage's
operator for how it handles nulls, duplicate rows and empty tables.
"""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.decontamination import drop_contaminated
from tillhouse.llm.line_dedup import delete_repeated_lines
from tillhouse.llm.near_duplicates import drop_near_duplicates
from tillhouse.llm.packing import packing_manifest
from tillhouse.llm.quality import drop_low_quality
from tillhouse.llm.tables import read
from tillhouse.operators.filters import filter_without_pushdown
from tillhouse.workspace import materialize

log = logging.getLogger(__name__)

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the co-trained classifier rejects."""
    return drop_low_quality(docs.select(*_COLUMNS), read(spark, data_dir, "labels"))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deduplicate runs of lines, keeping the first occurrence, and drop documents that become blank as a result."""
    has_deletions = F.col("deleted_lines") > 0
    n_chars = F.when(has_deletions, F.length("text")).otherwise(F.col("n_chars"))
    deduped_df = filter_without_pushdown(
        delete_repeated_lines(docs.select(*_COLUMNS)),
        ~has_deletions | F.col("text").rlike(r"\S"),
    )
    return deduped_df.withColumn("n_chars", n_chars).select(*_COLUMNS)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of near duplicates."""
    return drop_near_duplicates(docs.select(*_COLUMNS))


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that contain a benchmark item."""
    return drop_contaminated(docs.select(*_COLUMNS), read(spark, data_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Assign each document chunk a position in the packed training sequences."""
    return packing_manifest(docs)


def run_stages(
    spark: SparkSession, data_dir: str, stages: Sequence[tuple[str, Stage]]
) -> DataFrame:
    """Run ``stages`` on the documents in order, materializing each result as Parquet in the shared directory."""
    docs = read(spark, data_dir, "documents")
    for name, stage in stages:
        docs = materialize(stage(spark, docs, data_dir), name)
        if log.isEnabledFor(logging.INFO):
            log.info("%d rows after the stage %s", docs.count(), name)
    return docs

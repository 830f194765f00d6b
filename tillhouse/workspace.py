"""Storage for intermediate results, either in the executor cache or in the shared folder.

The shared folder is configured by ``spark.checkpoint.dir``. It is accessible to every executor, so data
written there survives executor loss. It is also the default location for outputs with no explicit path.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from pathlib import Path

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from tillhouse.session import run_concurrently
from tillhouse.sources.files import join_path

SHARED_FOLDER_CONFIG_KEY = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's shared folder, falling back to a temp directory in local mode only."""
    context = spark.sparkContext
    folder = (
        spark.conf.get(SHARED_FOLDER_CONFIG_KEY, None) or context.getCheckpointDir()
    )
    if folder:
        return folder
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_CONFIG_KEY} to a folder that every executor can reach"
        )
    return _get_process_temp_folder()


@cache
def _get_process_temp_folder() -> str:
    return Path(tempfile.mkdtemp(prefix="tillhouse-")).as_uri()


def generate_unique_folder_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared folder."""
    return join_path(
        get_shared_folder(spark), "tillhouse", f"{label}-{uuid.uuid4().hex}"
    )


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to the shared folder as Parquet and read the result back.

    This truncates the lineage, freezes partition-dependent values, and gives the query planner
    accurate size statistics.
    """
    spark = rows.sparkSession
    path = generate_unique_folder_path(spark, label)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(*tables: DataFrame) -> Iterator[tuple[DataFrame, ...]]:
    """Eagerly cache ``tables`` in parallel for a ``with`` block and unpersist them on exit, even on error.

    All columns are cached, including unused ones, so select the required columns first. Lineage is
    preserved, so Spark can recompute cached partitions after executor loss.
    """
    try:
        for table in tables:
            table.persist(StorageLevel.MEMORY_AND_DISK)
        # Populate the cache with a noop write; count() would also rescan it and shuffle the partial counts.
        cache_actions = [
            table.select().write.format("noop").mode("append").save for table in tables
        ]
        run_concurrently(tables[0].sparkSession, *cache_actions)
        yield tables
    finally:
        for table in tables:
            table.unpersist()

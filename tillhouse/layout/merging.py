"""Helpers for merging files without a shuffle, where rows would take several times their on-disk size."""

import re
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameReader

from tillhouse.session import scoped_settings


def read_as_single_partition(reader: DataFrameReader, urls: Iterable[str]) -> DataFrame:
    """Read the Parquet files at ``urls`` as one partition. Their total size should not exceed the file size limit."""
    return reader.parquet(
        *[re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(url)) for url in urls]
    ).coalesce(1)


@contextmanager
def side_by_side(parts: Sequence[DataFrame]) -> Iterator[DataFrame]:
    """Yield the union of ``parts``, with settings that let each of their tasks stream rows to its own file."""
    settings = {
        # Otherwise Spark would run a union of single-partition inputs as one task.
        "spark.sql.unionOutputPartitioning": False,
        # Skip the sort by partition columns, which is unnecessary when a task writes to a single directory.
        "spark.sql.maxConcurrentOutputFileWriters": 2,
    }
    with scoped_settings(parts[0].sparkSession, settings):
        yield _balanced_union(parts)


def _balanced_union(parts: Sequence[DataFrame]) -> DataFrame:
    """Union ``parts`` as a balanced binary tree to keep the query plan shallow."""
    mid = len(parts) // 2
    return (
        _balanced_union(parts[:mid]).unionByName(_balanced_union(parts[mid:]))
        if mid
        else parts[0]
    )

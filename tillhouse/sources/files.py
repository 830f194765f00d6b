"""Read-only file system helpers for paths, sizes and listings."""

from collections.abc import Sequence

import pyarrow as pa
from py4j.java_collections import JavaArray
from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MIB = 1024 * 1024


def join_path(folder: str, *parts: str) -> str:
    """Join ``folder`` and ``parts`` with slashes."""
    return "/".join([str(folder).rstrip("/"), *parts])


def list_data_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the data files in ``folder`` with their ``file_path``, ``size_bytes`` and ``modified_at``.

    The listing runs on the cluster and opens no files. Marker files, hidden files and empty files
    are excluded, as in every Spark reader.
    """
    return _read_binary_files(spark, folder).select(
        F.col("path").alias("file_path"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
    )


def list_files_including_empty(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the ``file_path`` URL and ``size_bytes`` of the data files in ``folder``, including empty ones.

    Empty files appear in the file index that Spark builds for a scan, although it never schedules tasks for them.
    """
    files_df = _read_binary_files(spark, folder)
    paths = _paths_to_strings(spark, files_df._jdf.inputFiles())
    indexed_df = spark.createDataFrame(
        pa.table({"file_path": pa.array(paths, pa.string())})
    )
    scanned_df = files_df.select(
        "_metadata.file_path", F.col("length").alias("size_bytes")
    )
    union_df = indexed_df.unionByName(scanned_df, allowMissingColumns=True)
    return union_df.groupBy(_normalize_file_url("file_path")).agg(
        F.zeroifnull(F.max("size_bytes")).alias("size_bytes")
    )


def source_file_path() -> Column:
    """Return each row's source file path, normalized to match ``list_files_including_empty``."""
    return _normalize_file_url("_metadata.file_path")


def _normalize_file_url(url_col: str) -> Column:
    return F.replace(url_col, F.lit(":///"), F.lit(":/")).alias("file_path")


def _read_binary_files(spark: SparkSession, folder: str) -> DataFrame:
    return (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    )


def get_uri_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as an absolute path within its file system, without scheme or host."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().getPath()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of the direct children of ``folder``, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        file_system.listStatus(hadoop_path)
    )
    return [path.rpartition("/")[2] for path in _paths_to_strings(spark, paths)]


def contains_only(spark: SparkSession, path: str, patterns: Sequence[str]) -> bool:
    """Return whether ``path`` is missing, or is a folder whose entries each match one of the glob ``patterns``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return True
    if not file_system.getFileStatus(hadoop_path).isDirectory():
        return False
    glob_filter = spark._jvm.org.apache.hadoop.fs.GlobFilter(
        "{" + ",".join(patterns) + "}"
    )
    return len(file_system.listStatus(hadoop_path, glob_filter)) == len(
        file_system.listStatus(hadoop_path)
    )


def get_folder_size_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size of ``folder`` in bytes, including subfolders."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    return file_system.getContentSummary(hadoop_path).getLength()


def reads_from(df: DataFrame, path: str) -> bool:
    """Return whether any input file of ``df`` is at or under ``path``."""
    file_system, hadoop_path = _resolve_hadoop_path(df.sparkSession, path)
    if not file_system.exists(hadoop_path):
        return False
    prefix = _to_uri_prefix(file_system.makeQualified(hadoop_path).toUri().toString())
    return any(
        _to_uri_prefix(uri).startswith(prefix)
        for uri in _paths_to_strings(df.sparkSession, df._jdf.inputFiles())
    )


def _paths_to_strings(spark: SparkSession, paths: JavaArray) -> list[str]:
    """Fetch all ``paths`` in one Py4J call. Iterating makes one call per path, which takes minutes on large tables."""
    joined = spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\0")
    return joined.split("\0") if joined else []


def _to_uri_prefix(uri: str) -> str:
    return join_path(uri.replace(":///", ":/"), "")


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``, using the session's credentials."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )

"""Small-file compaction for a partitioned Parquet table that leaves the source table unmodified.

Only the small files are read. The merged files are written to a separate output directory::

    merged-<id>/region=EU/...    one file per merge group, partitioned like the source table
    plan/                        the list of source files that the merged files replace

The plan is committed last, so an interrupted run never loses or duplicates rows, and the next run starts over.
"""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.layout.listings import plan_compaction
from tillhouse.layout.merging import read_as_single_partition, side_by_side
from tillhouse.operators.joins import broadcast_if_small
from tillhouse.operators.running import with_running_totals
from tillhouse.session import scoped_settings
from tillhouse.sinks.parquet import write_capped
from tillhouse.sinks.sizing import DEFAULT_TARGET_FILE_SIZE, FileSize
from tillhouse.sinks.versioned import VersionedTable
from tillhouse.sources.files import (
    join_path,
    list_files_including_empty,
    source_file_path,
    get_uri_path,
)
from tillhouse.workspace import materialize

_MERGE_GROUP_KEYS = ["folder", "group_no"]


@dataclass(frozen=True)
class Compaction:
    """Compacts the table at ``path`` into ``output``. Source files may be added in the meantime, but not removed."""

    spark: SparkSession
    path: str
    output: str
    schema: StructType | str
    partition_by: Sequence[str]

    @classmethod
    def of_any_table(cls, spark: SparkSession, path: str, output: str) -> "Compaction":
        """Create a compaction by merging all file schemas and discovering the partition columns as strings."""
        with scoped_settings(
            spark, {"spark.sql.sources.partitionColumnTypeInference.enabled": False}
        ):
            schema = spark.read.parquet(path, mergeSchema=True).schema
            partition_by = spark.read.schema(StructType()).parquet(path).columns
        return cls(spark, path, output, schema, partition_by)

    def run(self, size: FileSize = DEFAULT_TARGET_FILE_SIZE) -> None:
        """Compact every partition that has multiple small files, using one task per merge group."""
        table_prefix, output_prefix = (
            join_path(get_uri_path(self.spark, folder), "")
            for folder in (self.path, self.output)
        )
        if output_prefix.startswith(table_prefix):
            raise ValueError(
                f"cannot write to {self.output}: readers of {self.path} would see its rows twice"
            )
        plan = materialize(
            plan_compaction(list_files_including_empty(self.spark, self.path), size),
            "compaction_plan",
        )
        merged_dir = f"merged-{uuid.uuid4().hex}"
        if groups := self._merge_groups(plan, size):
            with side_by_side(groups) as merged_df:
                write_capped(
                    merged_df,
                    join_path(self.output, merged_dir),
                    self.partition_by,
                    size,
                )
        self._plans.replace(
            plan.select(
                *_MERGE_GROUP_KEYS,
                "file_path",
                "size_bytes",
                F.lit(merged_dir).alias("merged_into"),
            )
        )

    def replaced_files(self) -> DataFrame:
        """Return the last completed run's plan: each compacted ``file_path`` and its ``merged_into`` subdirectory."""
        return self._plans.read()

    def read(self, *extra_columns: Column | str) -> DataFrame:
        """Read the full table without opening any replaced file. ``extra_columns`` may reference ``_metadata``."""
        plan = self.replaced_files()
        table = self._scan(self.path)
        merged_dir, max_replaced_bytes = plan.agg(
            F.max("merged_into"), F.max("size_bytes")
        ).first()
        if merged_dir is None:
            return table.select("*", *extra_columns)
        small_files = list_files_including_empty(self.spark, self.path).filter(
            F.col("size_bytes") <= max_replaced_bytes
        )
        if stale_entry := plan.join(
            small_files, ["file_path", "size_bytes"], "left_anti"
        ).first():
            raise ValueError(
                f"{stale_entry.file_path} has changed or gone since it was merged; run the compaction again"
            )
        # File pruning requires a literal list. It has at most one entry per partition until the table grows.
        unmerged_paths = [
            row.file_path
            for row in small_files.join(plan, "file_path", "left_anti").collect()
        ]
        unmerged_df = table.filter(
            (F.col("_metadata.file_size") > max_replaced_bytes)
            | source_file_path().isin(unmerged_paths)
        )
        return unmerged_df.select("*", *extra_columns).unionByName(
            self._scan(join_path(self.output, merged_dir)).select("*", *extra_columns)
        )

    def report(self, *metrics: Column) -> DataFrame:
        """Report files and bytes before compaction, and files, rows and ``metrics`` after, per non-empty partition."""
        partition_col = F.struct(*self.partition_by).alias("_directory")
        file_col = source_file_path().alias("_file")
        files = (
            self._scan(self.path)
            .select(partition_col, file_col, "_metadata.file_size")
            .distinct()
        )
        before_aggs = F.count("*").alias("files_before"), F.sum("file_size").alias(
            "bytes_before"
        )
        after_aggs = (
            F.count_distinct("_file").alias("files_after"),
            F.count("*").alias("row_count"),
            *metrics,
        )
        compacted_stats = self.read(file_col).groupBy(partition_col).agg(*after_aggs)
        joined = (
            files.groupBy("_directory")
            .agg(*before_aggs)
            .join(compacted_stats, "_directory")
        )
        return joined.select("_directory.*", "*").drop("_directory")

    @property
    def _plans(self) -> VersionedTable:
        return VersionedTable(self.spark, join_path(self.output, "plan"), ["file_path"])

    def _merge_groups(self, plan: DataFrame, size: FileSize) -> list[DataFrame]:
        """Read the files in ``plan``, with one task per merge group.

        Each large group is read directly from its files. Small groups can be too numerous to scan separately,
        so they share one scan and a shuffle.
        """
        is_large = (
            F.sum("size_bytes").over(Window.partitionBy(*_MERGE_GROUP_KEYS))
            > size.min_bytes // 4
        )
        flagged_plan = plan.withColumn("is_large", is_large)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        large_groups = (
            flagged_plan.filter("is_large")
            .groupBy(*_MERGE_GROUP_KEYS)
            .agg(F.collect_list("file_path").alias("urls"))
        )
        groups = [
            read_as_single_partition(reader, row.urls)
            for row in large_groups.toLocalIterator()
        ]

        small_groups = _with_task_ids(flagged_plan.filter("not is_large"))
        if num_tasks := small_groups.agg(F.max("task") + 1).first()[0]:
            small_file_rows = self._scan(self.path).filter(
                F.col("_metadata.file_size") < size.min_bytes
            )
            task_lookup = broadcast_if_small(
                small_groups.select("file_path", "task").toDF("_file", "_task")
            )
            repartitioned = (
                small_file_rows.withColumn("_file", source_file_path())
                .join(task_lookup, "_file")
                .repartitionById(num_tasks, "_task")
            )
            groups.append(repartitioned.drop("_file", "_task"))
        return groups

    def _scan(self, folder: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(folder)


def _with_task_ids(plan: DataFrame) -> DataFrame:
    """Assign each merge group a zero-based ``task`` ID that is unique across folders."""
    numbered = with_running_totals(
        plan.select(*_MERGE_GROUP_KEYS).distinct(),
        _MERGE_GROUP_KEYS,
        {"groups": F.lit(1)},
    )
    tasks = numbered.select(
        *_MERGE_GROUP_KEYS, (F.col("running_groups") - 1).cast("int").alias("task")
    )
    return materialize(plan.join(tasks, _MERGE_GROUP_KEYS), "compaction_tasks")

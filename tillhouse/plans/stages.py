"""Detect stragglers, disk spills and repeated scans in the event log of a completed application."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# A task that reads at least this multiple of its stage's median row count suggests a hot key.
STRAGGLER_FACTOR = 10

_EVENT_SCHEMA = """
    `Event` string,
    `Stage ID` int,
    `Task End Reason` struct<`Reason`: string>,
    `Task Metrics` struct<
        `Executor Run Time`: bigint,
        `Disk Bytes Spilled`: bigint,
        `Input Metrics`: struct<`Records Read`: bigint, `Bytes Read`: bigint>,
        `Shuffle Read Metrics`: struct<`Total Records Read`: bigint>,
        `Shuffle Write Metrics`: struct<`Shuffle Bytes Written`: bigint>
    >"""


def event_log_settings(log_dir: str) -> dict[str, str]:
    """Return the session startup config for writing an event log to ``log_dir`` that ``read_tasks`` can read."""
    return {
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": log_dir,
        "spark.eventLog.compress": "false",
    }


def read_tasks(spark: SparkSession, event_log_path: str) -> DataFrame:
    """Read one row per successful task from a single application's uncompressed event log (file or directory)."""
    events = (
        spark.read.schema(_EVENT_SCHEMA)
        .option("recursiveFileLookup", True)
        .json(event_log_path)
    )
    succeeded = (F.col("Event") == "SparkListenerTaskEnd") & (
        F.col("Task End Reason.Reason") == "Success"
    )
    metrics = F.col("Task Metrics")
    rows_read = (
        metrics["Input Metrics"]["Records Read"]
        + metrics["Shuffle Read Metrics"]["Total Records Read"]
    )
    return events.filter(succeeded).select(
        F.col("Stage ID").alias("stage_id"),
        (metrics["Executor Run Time"] / 1000).alias("seconds"),
        rows_read.alias("rows_read"),
        metrics["Input Metrics"]["Bytes Read"].alias("input_bytes"),
        metrics["Shuffle Write Metrics"]["Shuffle Bytes Written"].alias(
            "shuffled_bytes"
        ),
        metrics["Disk Bytes Spilled"].alias("spilled_bytes"),
    )


def profile_stages(tasks: DataFrame, slow_seconds: float = 1.0) -> DataFrame:
    """Return the max and median task runtime and row count per stage, sorted by max runtime descending.

    Stages with a task that ran for at least ``slow_seconds`` are checked for these ``findings``:

    - ``straggler``: one task read far more rows than the others. Pre-aggregate or salt the hot key.
    - ``spill``: data spilled to disk. Use more partitions, or hold less of each group in memory.
    - ``single_task``: the stage had no parallelism, e.g. after ``coalesce(1)``.
    - ``repeated_input``: an earlier stage read the same number of bytes. Cache the input if it is not already cached.
    """
    stages = tasks.groupBy("stage_id").agg(
        F.count("*").alias("tasks"),
        F.max("seconds").alias("max_seconds"),
        F.percentile_approx("seconds", 0.5).alias("median_seconds"),
        F.max("rows_read").alias("max_rows"),
        F.percentile_approx("rows_read", 0.5).alias("median_rows"),
        *[
            F.sum(name).alias(name)
            for name in ("input_bytes", "shuffled_bytes", "spilled_bytes")
        ],
    )
    first_scan_stage_id = F.min("stage_id").over(Window.partitionBy("input_bytes"))
    checks = {
        "straggler": F.col("max_rows")
        >= STRAGGLER_FACTOR * F.greatest("median_rows", F.lit(1)),
        "spill": F.col("spilled_bytes") > 0,
        "single_task": F.col("tasks") == 1,
        "repeated_input": (F.col("input_bytes") > 0)
        & (F.col("stage_id") > first_scan_stage_id),
    }
    is_slow = F.col("max_seconds") >= slow_seconds
    findings = F.array_compact(
        F.array(
            *[F.when(is_slow & condition, name) for name, condition in checks.items()]
        )
    )
    return stages.withColumn("findings", findings).orderBy(
        F.desc("max_seconds"), "stage_id"
    )

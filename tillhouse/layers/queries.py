"""End-to-end bronze-to-gold job that runs on a data directory."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tillhouse.layers.bronze import ingest_new_files
from tillhouse.layers.silver import rebuild_silver
from tillhouse.reports.gold import write_gold
from tillhouse.sinks.sizing import DEFAULT_TARGET_FILE_SIZE, FileSize
from tillhouse.sources.files import join_path
from tillhouse.sources.tables import read_star
from tillhouse.workspace import generate_unique_folder_path


def bronze_to_gold_run(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    target_bytes: int = DEFAULT_TARGET_FILE_SIZE.target_bytes,
) -> DataFrame:
    """Load new orders, CSV lines and corrections into the layers under ``output``; return the gold daily summary."""
    base_path = output or generate_unique_folder_path(spark, "layers")
    ingest_new_files(spark, data_dir, base_path)
    silver = rebuild_silver(spark, base_path, FileSize(target_bytes))
    star = replace(read_star(spark, data_dir), orders=silver)
    return write_gold(star, join_path(base_path, "gold")).daily_summary

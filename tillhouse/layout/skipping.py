"""Data skipping benchmarks that evaluate a layout by the number of files a point lookup must read.

A Parquet reader skips a file's data when its min/max statistics exclude the lookup value.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.layout.rewrites import write_by_customer_and_date, write_by_date
from tillhouse.operators.grouping import union_all
from tillhouse.operators.running import with_running_totals
from tillhouse.session import run_concurrently
from tillhouse.sinks.parquet import write_evenly
from tillhouse.sources.files import join_path

BENCHMARK_FILE_COUNT = 16

_LOOKUP_COLUMNS = ("order_date", "customer_id")


def compare_layouts(orders: DataFrame, base_path: str, num_files: int) -> DataFrame:
    """Write only the orders' key columns to ``num_files`` files per layout and measure data skipping for each."""
    keys = orders.select("order_id", *_LOOKUP_COLUMNS)
    writers = {
        "unsorted": write_evenly,
        "by_date": write_by_date,
        "zorder": write_by_customer_and_date,
    }
    write_jobs = [
        partial(write, keys, join_path(base_path, name), num_files)
        for name, write in writers.items()
    ]
    return measure_lookups(
        dict(zip(writers, run_concurrently(orders.sparkSession, *write_jobs))),
        _LOOKUP_COLUMNS,
    )


def measure_lookups(
    layouts: Mapping[str, DataFrame], columns: Sequence[str]
) -> DataFrame:
    """Return the files read per point lookup, averaged over distinct values, for each layout and column of a table.

    A file is read for every value in its min/max range. The number of such values is derived from the ranks
    of the two bounds, which avoids comparing every value with every file.
    """
    table = next(iter(layouts.values()))

    def measure_column(column: str) -> DataFrame:
        distinct_values = table.select(F.col(column).alias("value")).dropna().distinct()
        ranks = with_running_totals(distinct_values, ["value"], {"values": F.lit(1)})
        file_bounds = union_all(
            _file_min_max(df, column).withColumn("layout", F.lit(name))
            for name, df in layouts.items()
        )
        rank = F.col("running_values")
        read_probabilities = (
            file_bounds.join(ranks, "value", "left")
            .groupBy("layout", "file")
            .agg(
                F.zeroifnull(
                    (F.max(rank) - F.min(rank) + 1) / F.max("total_values")
                ).alias("chance")
            )
        )
        return read_probabilities.groupBy("layout").agg(
            F.lit(column).alias("lookup_column"),
            F.count("*").alias("file_count"),
            F.sum("chance").alias("mean_files_read"),
            (1 - F.avg("chance")).alias("skipped_share"),
        )

    return union_all(map(measure_column, columns))


def _file_min_max(df: DataFrame, column: str) -> DataFrame:
    """Return two rows per ``file``, with the minimum and maximum of ``column`` as ``value``."""
    by_file = df.select(F.col("_metadata.file_path").alias("file"), column).groupBy(
        "file"
    )
    return by_file.agg(F.explode(F.array(F.min(column), F.max(column))).alias("value"))

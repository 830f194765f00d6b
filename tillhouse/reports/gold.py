"""The report pipeline that builds the two gold outputs from the raw CSV directories."""

import logging
import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.money import to_cents, sum_as_dollars
from tillhouse.operators.grouping import union_all
from tillhouse.reports.customers import REPORT_FILES, revenue_with_sample
from tillhouse.reports.sales import sales_read_once
from tillhouse.reports.summary import read_summary, summarize_days, write_by_region
from tillhouse.session import run_concurrently
from tillhouse.sinks.parquet import write_evenly
from tillhouse.sources.files import join_path
from tillhouse.sources.raw_zone import read_raw_zone
from tillhouse.sources.tables import StarSchema

log = logging.getLogger(__name__)

DAILY_SUMMARY = "daily_summary"
TOP_CUSTOMERS = "top_customers"


@dataclass(frozen=True)
class GoldOutputs:
    """The two outputs of a report run, read back from storage."""

    daily_summary: DataFrame
    top_customers: DataFrame


@dataclass(frozen=True)
class ReportRun:
    """The outputs of a report run and its elapsed time from the first read to the last write."""

    outputs: GoldOutputs
    elapsed_seconds: float


def run_gold_report(
    spark: SparkSession, base_path: str, customer_files: int = REPORT_FILES
) -> ReportRun:
    """Read ``<base_path>/raw``, failing on malformed rows, and overwrite the outputs in ``<base_path>/gold``."""
    start_time = time.perf_counter()
    outputs = write_gold(
        read_raw_zone(spark, base_path), join_path(base_path, "gold"), customer_files
    )
    run = ReportRun(outputs, time.perf_counter() - start_time)
    log.info("gold report of %s written in %.1f s", base_path, run.elapsed_seconds)
    return run


def write_gold(
    star: StarSchema, output_dir: str, customer_files: int = REPORT_FILES
) -> GoldOutputs:
    """Clean, join and cache the orders once, write both outputs from the cache, then release it."""
    # Materializing the caches scans all input, so a malformed row fails the run before any output is overwritten.
    with sales_read_once(star) as (sales, customers):

        def write_daily_summary() -> DataFrame:
            return write_by_region(
                summarize_days(sales, customers), join_path(output_dir, DAILY_SUMMARY)
            )

        def write_top_customers() -> DataFrame:
            report = revenue_with_sample(sales, customers)
            return write_evenly(
                report, join_path(output_dir, TOP_CUSTOMERS), customer_files
            )

        return GoldOutputs(
            *run_concurrently(
                sales.sparkSession, write_daily_summary, write_top_customers
            )
        )


def read_gold(spark: SparkSession, output_dir: str) -> GoldOutputs:
    """Read the outputs of a previous run from ``output_dir``."""
    return GoldOutputs(
        daily_summary=read_summary(spark, join_path(output_dir, DAILY_SUMMARY)),
        top_customers=spark.read.parquet(join_path(output_dir, TOP_CUSTOMERS)),
    )


def reconcile_outputs(outputs: GoldOutputs) -> DataFrame:
    """Return each output's row count and total revenue. Both aggregate the same orders, so revenue must match."""
    revenues = {
        DAILY_SUMMARY: outputs.daily_summary.select(
            F.col("total_revenue").alias("revenue")
        ),
        TOP_CUSTOMERS: outputs.top_customers.select(
            F.col("customer_revenue").alias("revenue")
        ),
    }
    return union_all(
        df.agg(
            F.lit(name).alias("output_name"),
            F.count("*").alias("row_count"),
            sum_as_dollars(to_cents(F.col("revenue"))).alias("revenue"),
        )
        for name, df in revenues.items()
    )

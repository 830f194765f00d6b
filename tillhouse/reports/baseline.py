"""A deliberately naive report, used as a benchmark for the tuned one. Not intended for production.

It infers schemas, counts its inputs, parses amounts in a Python UDF, joins full tables, previews
uncached results, collects every order id and writes unpartitioned output. It shares no logic with
the tuned report, so comparing the two is an independent correctness check. Its only concessions to
scale are writing from all tasks, letting Spark split skewed join partitions, and chunking very long
order id lists across multiple rows.
"""

import logging
import time

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.domains import COMPLETED
from tillhouse.operators.joins import skew_join_settings
from tillhouse.operators.running import collect_in_chunks
from tillhouse.reports.gold import DAILY_SUMMARY, TOP_CUSTOMERS, GoldOutputs, ReportRun
from tillhouse.reports.summary import SUMMARY_KEYS
from tillhouse.sinks.parquet import write_parquet
from tillhouse.sources.files import join_path
from tillhouse.sources.raw_zone import read_raw_zone_inferred
from tillhouse.sources.tables import StarSchema

log = logging.getLogger(__name__)

_PREVIEW_ROWS = 5
_CUSTOMER_KEYS = ("customer_id", "segment")
_IDS_PER_ROW = 100_000


def run_baseline_report(spark: SparkSession, base_path: str) -> ReportRun:
    """Read ``<base_path>/raw`` with schema inference and overwrite the outputs in ``<base_path>/baseline``."""
    start_time = time.perf_counter()
    star = read_raw_zone_inferred(spark, base_path)
    _show_counts_and_previews(star)
    outputs = write_baseline(star, join_path(base_path, "baseline"))
    return ReportRun(outputs, time.perf_counter() - start_time)


def write_baseline(star: StarSchema, output_dir: str) -> GoldOutputs:
    """Write both outputs, scanning the input separately for each."""
    sales = joined_rows(star)
    with skew_join_settings(star.orders):
        daily_summary = write_parquet(
            _build_daily_summary(sales), join_path(output_dir, DAILY_SUMMARY)
        )
        customer_report = write_parquet(
            _build_customer_report(sales), join_path(output_dir, TOP_CUSTOMERS)
        )
    return GoldOutputs(daily_summary, customer_report.filter("chunk_no = 1"))


def joined_rows(star: StarSchema) -> DataFrame:
    """Join completed orders to all matching customer and product rows."""
    return (
        star.orders.join(star.customers, "customer_id")
        .join(star.products, "product_id")
        .filter(F.col("status") == COMPLETED)
        .replace("", None)
        .withColumn(
            "amount", parse_amount_in_python(F.col("order_amount_raw").cast("string"))
        )
    )


def parse_amount_in_python(text: Column) -> Column:
    """Parse amounts like ``functions.money.parse_amount``, but round-trip each batch through a Python worker."""

    @F.arrow_udf("double")
    def parse(raw_amounts: pa.Array) -> pa.Array:
        stripped = pc.ascii_trim(pc.replace_substring(raw_amounts, "$", ""), " ")
        is_number = pc.match_substring_regex(
            stripped, r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
        )
        amounts = pc.if_else(is_number, stripped, None).cast(pa.float64())
        return pc.if_else(pc.is_finite(amounts), amounts, None)

    return parse(text)


def _build_daily_summary(sales: DataFrame) -> DataFrame:
    return sales.groupBy(*SUMMARY_KEYS).agg(
        F.sum("amount").alias("total_revenue"),
        F.count("*").alias("order_count"),
        F.count_distinct("customer_id").alias("distinct_customers"),
    )


def _build_customer_report(sales: DataFrame) -> DataFrame:
    """Build one row per customer and segment; hot customers overflow into rows with a higher ``chunk_no``."""
    chunks = collect_in_chunks(
        sales, _CUSTOMER_KEYS, "order_id", _IDS_PER_ROW, "all_order_ids", total="amount"
    )
    return chunks.withColumnRenamed("amount", "customer_revenue")


def _show_counts_and_previews(star: StarSchema) -> None:
    """Log row counts and previews. Each action looks cheap but triggers a full scan."""
    log.debug(
        "input rows: %s", {name: table.count() for name, table in vars(star).items()}
    )
    sales = joined_rows(star)
    with skew_join_settings(star.orders):
        for preview in (
            _build_daily_summary(sales),
            sales.groupBy(*_CUSTOMER_KEYS).sum("amount"),
        ):
            log.debug("first rows: %s", preview.take(_PREVIEW_ROWS))

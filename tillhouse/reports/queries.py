"""Entry points for running the gold reports on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.reports import customers, sales, summary
from tillhouse.reports.baseline import write_baseline
from tillhouse.reports.comparison import compare_outputs
from tillhouse.reports.gold import write_gold
from tillhouse.sinks.parquet import write_clustered, write_evenly, write_parquet
from tillhouse.sources.files import join_path
from tillhouse.sources.tables import read_orders, read_star
from tillhouse.workspace import generate_unique_folder_path


def clean_completed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return completed orders with a parsed amount and a region-prefixed order key."""
    return sales.clean_completed(read_orders(spark, data_dir))


def enriched_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned completed orders enriched with customer segment, customer country and product category."""
    return sales.enrich_orders(read_star(spark, data_dir))


def daily_summary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write revenue, orders and distinct customers per day, region, category and channel, partitioned by region."""
    return summary.write_by_region(
        _build_summary(spark, data_dir),
        output or generate_unique_folder_path(spark, "daily_summary"),
    )


def vip_daily_summary(
    spark: SparkSession, data_dir: str, segment: str = "VIP"
) -> DataFrame:
    """Return the daily summary for one customer segment."""
    return summary.summarize_star(
        summary.filter_by_segment(read_star(spark, data_dir), segment)
    )


def region_pruned_read(
    spark: SparkSession, data_dir: str, output: str | None = None, region: str = "NA"
) -> DataFrame:
    """Write the daily summary partitioned by region, then read back only the partition for ``region``."""
    output = output or generate_unique_folder_path(spark, "daily_summary")
    summary.write_by_region(_build_summary(spark, data_dir), output)
    return summary.read_region(spark, output, region)


def summary_by_region_date_layout(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the daily summary partitioned by region and date, so that readers can prune on either."""
    output = output or generate_unique_folder_path(spark, "daily_summary_by_date")
    return summary.write_by_region_and_date(_build_summary(spark, data_dir), output)


def top_customers(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files: int = customers.REPORT_FILES,
) -> DataFrame:
    """Write all customers with up to 20 order ids each evenly across ``files`` files; return them sorted by revenue."""
    with sales.sales_read_once(read_star(spark, data_dir)) as tables:
        report = customers.revenue_with_sample(*tables)
        return customers.sort_by_revenue(
            write_evenly(
                report,
                output or generate_unique_folder_path(spark, "top_customers"),
                files,
            )
        )


def top_customers_all_orders(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all customers with their full order id lists to Parquet; return them sorted by revenue."""
    star = read_star(spark, data_dir)
    report = customers.revenue_with_all_orders(
        sales.get_categorized_sales(star), star.customers
    )
    return customers.sort_by_revenue(
        write_parquet(
            report, output or generate_unique_folder_path(spark, "customer_order_lists")
        )
    )


def customer_order_id_chunks(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    length: int = customers.SAMPLE_ORDERS,
) -> DataFrame:
    """Write each customer's order ids to Parquet in numbered chunks of ``length`` ids."""
    with sales.sales_read_once(read_star(spark, data_dir)) as tables:
        report = customers.revenue_with_order_chunks(*tables, length)
        return write_parquet(
            report,
            output or generate_unique_folder_path(spark, "customer_order_chunks"),
        )


def top_five_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five customers by revenue."""
    star = read_star(spark, data_dir)
    return customers.leaders(sales.get_categorized_sales(star), star.customers, count=5)


def customer_order_rows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a row per customer and reported order, clustered by customer so that lookups skip most files."""
    customer_orders = customers.order_rows(read_star(spark, data_dir))
    return write_clustered(
        customer_orders,
        output or generate_unique_folder_path(spark, "customer_orders"),
        ["customer_id", "order_id"],
    )


def report_equivalence_check(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the baseline and tuned versions of both reports and count the mismatched groups."""
    output = output or generate_unique_folder_path(spark, "report_forms")
    star = read_star(spark, data_dir)
    baseline = write_baseline(star, join_path(output, "baseline"))
    return compare_outputs(baseline, write_gold(star, join_path(output, "gold")))


def _build_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary.summarize_star(read_star(spark, data_dir))

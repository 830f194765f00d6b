"""Tests for the gold reports and the job that writes them."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tests.support.results import (
    assert_matches_sql,
    assert_same_rows,
    collect_column,
    with_row_counter,
    list_data_files,
    read_parquet_column,
)
from tests.support.rows import (
    DAY,
    CSV_HEADER,
    customer,
    order,
    order_line,
    product,
    make_star,
)
from tillhouse.landing.export import export_raw_zone
from tillhouse.plans.explain import get_physical_plan
from tillhouse.reports import customers, queries, sql, summary
from tillhouse.reports.comparison import compare_outputs, compare_runtimes
from tillhouse.reports.gold import (
    reconcile_outputs,
    read_gold,
    run_gold_report,
    write_gold,
)
from tillhouse.reports.sales import get_categorized_sales
from tillhouse.session import scoped_settings
from tillhouse.sources.tables import read_star


@pytest.fixture
def star(spark):
    """Star schema where customer 2 has three rows in two segments. Reports exclude the last four orders."""
    orders = [
        order(1),
        order(1),
        order(2, order_amount_raw="n/a"),
        order(3, customer_id=2, order_amount_raw="$0.5"),
        order(4, region="", order_amount_raw=None),
        order(5, status="completed"),
        order(6, customer_id=None),
        order(7, customer_id=9),
        order(8, product_id=9),
    ]
    return make_star(
        spark,
        orders,
        [customer(1), customer(2), customer(2), customer(2, segment="VIP")],
    )


@pytest.fixture
def base_path(spark, awkward_lake, tmp_path):
    export_raw_zone(read_star(spark, awkward_lake), str(tmp_path))
    return tmp_path


def count_persisted_rdds(spark) -> int:
    return spark.sparkContext._jsc.getPersistentRDDs().size()


class TestDailySummary:
    def test_aggregates_all_joined_rows(self, star):
        expected = [
            (DAY, "NA", "Books", "web", 21.5, 6, 2),
            (DAY, None, "Books", "web", None, 1, 1),
        ]
        assert_same_rows(summary.summarize_star(star), expected)

    def test_segment_filter_includes_only_matching_customer_rows(self, star):
        vip_df = summary.summarize_star(summary.filter_by_segment(star, "VIP"))
        assert_same_rows(vip_df, [(DAY, "NA", "Books", "web", 0.5, 1, 1)])

    def test_plan_uses_predicate_pushdown_and_column_pruning(self, spark, small_lake):
        plan = get_physical_plan(summary.summarize_star(read_star(spark, small_lake)))
        assert "EqualTo(status,COMPLETED)" in plan
        assert plan.count("BroadcastHashJoin") == 2
        assert not any(
            text in plan
            for text in ("EvalPython", "payment_method", "full_name", "list_price")
        )

    def test_region_filter_prunes_other_partitions(self, spark, awkward_lake, tmp_path):
        eu_df = queries.region_pruned_read(
            spark, awkward_lake, str(tmp_path), region="EU"
        )
        # Deliberately corrupt the other regions' files so that any read of them fails.
        for path in set(list_data_files(tmp_path)) - set(
            list_data_files(tmp_path / "region=EU")
        ):
            path.write_text("damaged on purpose")
        assert_matches_sql(
            eu_df,
            awkward_lake,
            f"SELECT * FROM ({sql.DAILY_SUMMARY}) WHERE region = 'EU'",
        )

    def test_writes_one_file_per_region_date_partition(
        self, spark, awkward_lake, tmp_path
    ):
        written_df = queries.summary_by_region_date_layout(
            spark, awkward_lake, str(tmp_path)
        )
        partition_dirs = list(tmp_path.glob("region=*/order_date=*"))
        assert (
            len(partition_dirs)
            == written_df.select("region", "order_date").distinct().count()
        )
        assert {
            len(list_data_files(partition_dir)) for partition_dir in partition_dirs
        } == {1}


class TestCustomerReports:
    def test_duplicate_customer_rows_fan_out_order_ids(self, star):
        expected = [
            (1, "Regular", 20.0, [1, 1, 2, 4]),
            (2, "Regular", 1.0, [3, 3]),
            (2, "VIP", 0.5, [3]),
        ]
        assert_same_rows(
            customers.revenue_with_all_orders(
                get_categorized_sales(star), star.customers
            ),
            expected,
        )
        assert_same_rows(
            customers.revenue_with_sample(get_categorized_sales(star), star.customers),
            expected,
        )

    def test_sample_is_capped_at_twenty_order_ids(self, spark):
        order_counts = (1, 20, 21)
        orders = [
            order(100 * count + i, customer_id=count)
            for count in order_counts
            for i in range(count)
        ]
        star = make_star(spark, orders, map(customer, (0, *order_counts)))
        report_df = customers.revenue_with_sample(
            get_categorized_sales(star), star.customers
        )
        sample_sizes_df = report_df.select(
            "customer_revenue", F.size("sample_order_ids")
        )
        assert_same_rows(sample_sizes_df, [(10.0, 1), (200.0, 20), (210.0, 20)])

    @pytest.mark.parametrize(
        "query", [queries.top_customers, queries.top_customers_all_orders]
    )
    def test_sorts_by_revenue_descending_with_nulls_last(
        self, spark, awkward_lake, query
    ):
        revenues = collect_column(query(spark, awkward_lake), "customer_revenue")
        non_null_revenues = sorted(
            (revenue for revenue in revenues if revenue is not None), reverse=True
        )
        assert revenues == non_null_revenues + [None] * revenues.count(None)

    def test_output_file_count_is_configurable(self, spark, small_lake, tmp_path):
        queries.top_customers(spark, small_lake, str(tmp_path))
        assert len(list_data_files(tmp_path)) == 50
        queries.top_customers(spark, small_lake, str(tmp_path), files=3)
        assert len(list_data_files(tmp_path)) == 3

    def test_ranking_rounds_to_cents_and_breaks_ties_by_id_and_segment(self, spark):
        amounts = {1: "n/a", 2: "$-1", 3: "$5.001", 4: "$5.004", 5: "$5.005"}
        orders = [
            order(customer_id, customer_id=customer_id, order_amount_raw=amount)
            for customer_id, amount in amounts.items()
        ]
        customer_versions = [customer(3, segment=None), customer(3, segment="vip")]
        star = make_star(spark, orders, [*map(customer, amounts), *customer_versions])
        ranking_df = customers.leaders(
            get_categorized_sales(star), star.customers, count=9
        ).drop("customer_revenue")
        expected_keys = [
            (5, "Regular"),
            (3, "Regular"),
            (3, "vip"),
            (3, None),
            (4, "Regular"),
            (2, "Regular"),
            (1, "Regular"),
        ]
        assert ranking_df.collect() == [
            (rank, *key) for rank, key in enumerate(expected_keys, start=1)
        ]

    def test_order_rows_are_written_sorted_by_customer_id(
        self, spark, awkward_lake, tmp_path
    ):
        queries.customer_order_rows(spark, awkward_lake, str(tmp_path))
        customer_ids = [
            value
            for path in list_data_files(tmp_path)
            for value in read_parquet_column(path, "customer_id")
        ]
        assert customer_ids == sorted(customer_ids)


class TestReportRun:
    def test_both_outputs_match_reference_sql_after_rerun(
        self, spark, awkward_lake, base_path
    ):
        persisted_before = count_persisted_rdds(spark)
        run_gold_report(spark, str(base_path), customer_files=3)
        run = run_gold_report(spark, str(base_path), customer_files=2)
        assert run.elapsed_seconds > 0
        assert count_persisted_rdds(spark) <= persisted_before

        outputs = read_gold(spark, str(base_path / "gold"))
        assert_matches_sql(outputs.daily_summary, awkward_lake, sql.DAILY_SUMMARY)
        assert_matches_sql(outputs.top_customers, awkward_lake, sql.TOP_CUSTOMERS)
        assert (base_path / "gold" / "daily_summary" / "region=NA").is_dir()
        daily_totals, customer_totals = reconcile_outputs(run.outputs).collect()
        assert (daily_totals.row_count, customer_totals.row_count) == (
            outputs.daily_summary.count(),
            outputs.top_customers.count(),
        )
        assert daily_totals.revenue == pytest.approx(customer_totals.revenue, abs=1e-4)

    @pytest.mark.usefixtures("without_broadcasts")
    def test_runs_without_broadcasting_dimensions(self, spark, awkward_lake, base_path):
        outputs = run_gold_report(spark, str(base_path), customer_files=2).outputs
        assert_matches_sql(outputs.daily_summary, awkward_lake, sql.DAILY_SUMMARY)

    @pytest.mark.parametrize(
        ("folder", "text"),
        # Synthetic input files with malformed values in columns the report does not use.
        [
            (
                "orders_csv",
                f"{CSV_HEADER}\n{order_line(1, status='PENDING', quantity='many')}\n",
            ),
            ("customers_csv", ",".join(customer(1)) + "\n1,a,b,EU,last week,VIP\n"),
            ("products_csv", ",".join(product(1)) + "\n777,a,Books,b,free,1.0\n"),
        ],
        ids=["orders", "customers", "products"],
    )
    def test_malformed_row_fails_run_and_preserves_previous_outputs(
        self, spark, base_path, folder, text
    ):
        run_gold_report(spark, str(base_path), customer_files=2)
        previous_files = list_data_files(base_path / "gold")
        (base_path / "raw" / folder / "late.csv").write_text(text)
        with pytest.raises(Exception, match="MALFORMED_RECORD"):
            run_gold_report(spark, str(base_path))
        assert list_data_files(base_path / "gold") == previous_files

    @pytest.mark.parametrize(
        "threshold", ["10m", -1], ids=["broadcasts on", "broadcasts off"]
    )
    def test_orders_are_read_once_for_both_outputs(
        self, spark, star, tmp_path, monkeypatch, threshold
    ):
        orders_df, rows_read = with_row_counter(star.orders)
        monkeypatch.setattr(
            queries, "read_star", lambda *_: replace(star, orders=orders_df)
        )
        with scoped_settings(
            spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}
        ):
            write_gold(replace(star, orders=orders_df), str(tmp_path), customer_files=2)
            assert rows_read.value == star.orders.count()
            queries.top_customers(spark, "anywhere", files=2)
            assert rows_read.value == 2 * star.orders.count()

    @pytest.mark.parametrize(
        "threshold", ["10m", -1], ids=["broadcasts on", "broadcasts off"]
    )
    def test_product_dimension_with_nulls_and_duplicates_is_read_once(
        self, spark, tmp_path, threshold
    ):
        orders = [
            order(1),
            order(2, product_id=2),
            order(3, product_id=3),
            order(4, product_id=None),
        ]
        products = [
            product(1),
            product(1),
            product(2, category=""),
            product(3, category=None),
            product(None),
        ]
        star = make_star(spark, orders, products=products)
        products_df, rows_read = with_row_counter(star.products)
        persisted_before = count_persisted_rdds(spark)
        with scoped_settings(
            spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}
        ):
            outputs = write_gold(
                replace(star, products=products_df), str(tmp_path), customer_files=1
            )
        assert rows_read.value == len(products)
        assert count_persisted_rdds(spark) <= persisted_before
        expected_summary = [
            (DAY, "NA", category, "web", 20.0, 2, 1) for category in ("Books", None)
        ]
        assert_same_rows(outputs.daily_summary, expected_summary)
        assert_same_rows(outputs.top_customers, [(1, "Regular", 40.0, [1, 1, 2, 3])])


class TestComparison:
    def test_baseline_and_tuned_reports_are_timed_and_match(self, spark, base_path):
        [result] = compare_runtimes(spark, str(base_path), repeats=2).collect()
        assert result.differing_rows == 0
        assert result.speedup == pytest.approx(
            result.baseline_seconds / result.tuned_seconds
        )
        assert result.gain_percent == pytest.approx(100 - 100 / result.speedup)

    def test_detects_each_mismatch_type(self, star, tmp_path):
        outputs = write_gold(star, str(tmp_path), customer_files=1)
        summary_df = outputs.daily_summary

        def count_mismatches(modified_df):
            return collect_column(
                compare_outputs(outputs, replace(outputs, daily_summary=modified_df)),
                "differing_rows",
            )

        assert count_mismatches(
            summary_df.withColumn("total_revenue", F.col("total_revenue") + 0.01)
        ) == [0, 0]
        assert count_mismatches(
            summary_df.withColumn("total_revenue", F.col("total_revenue") + 0.02)
        ) == [1, 0]
        assert count_mismatches(summary_df.fillna(0, "total_revenue")) == [1, 0]
        assert count_mismatches(
            summary_df.withColumn("distinct_customers", F.lit(9))
        ) == [2, 0]
        assert count_mismatches(summary_df.fillna("EU", "region")) == [2, 0]
        assert count_mismatches(summary_df.union(summary_df)) == [2, 0]

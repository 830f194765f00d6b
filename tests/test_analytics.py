"""Tests for business analytics: hand-computed cases and error bounds for approximate aggregations."""

import bisect
from datetime import timedelta

import pytest

from tests.support.results import (
    assert_same_rows,
    list_data_files,
    read_parquet_column,
    sql_rows,
)
from tests.support.rows import DAY, customer, order, product, table
from tillhouse.analytics import queries, sql
from tillhouse.analytics.accounts import build_email_edges, link_accounts
from tillhouse.analytics.customers import estimate_monthly_buyers, revenue_concentration
from tillhouse.analytics.products import compute_margins
from tillhouse.analytics.revenue import compute_rolling_week_by_region
from tillhouse.functions.sql import AMOUNT
from tillhouse.sources.tables import read_orders

ALL_LAKES = pytest.mark.parametrize(
    "lake", ["medium_lake", "awkward_lake", "empty_lake"]
)


def test_monthly_report_is_single_sorted_file_after_rerun(
    spark, awkward_lake, tmp_path
):
    queries.single_file_export(spark, awkward_lake, str(tmp_path))
    queries.single_file_export(spark, awkward_lake, str(tmp_path))
    [path] = list_data_files(tmp_path)
    stored_keys = list(
        zip(
            read_parquet_column(path, "month_start"),
            read_parquet_column(path, "region"),
        )
    )
    assert stored_keys == [
        row[:2] for row in sql_rows(awkward_lake, sql.MONTHLY_REVENUE)
    ]


def test_rolling_window_spans_seven_calendar_days(spark):
    orders = table(
        spark,
        "orders_raw",
        [order(days, order_date=DAY + timedelta(days)) for days in (0, 6, 7, 14)],
    )
    rolling_totals = (
        compute_rolling_week_by_region(orders)
        .orderBy("order_date")
        .select("revenue_7d", "orders_7d")
    )
    assert rolling_totals.collect() == [(10.0, 1), (20.0, 2), (20.0, 2), (10.0, 1)]


def test_margin_rounds_half_cent_away_from_zero(spark):
    orders = [
        order(1, order_amount_raw="$7.005"),
        order(2, product_id=2, order_amount_raw="$4.995"),
    ]
    products = table(spark, "products_raw", [product(1), product(2, brand="Other")])
    assert_same_rows(
        compute_margins(table(spark, "orders_raw", orders), products).select("margin"),
        [(1.01,), (-1.01,)],
    )


def test_concentration_ranks_rounded_revenue_and_cumulative_share_reaches_one(spark):
    amounts = {1: "$0.004", 2: "$-3", 3: "$2.499", 4: "$2.501", 5: "$5"}
    orders = [
        order(order_id, customer_id=order_id, order_amount_raw=text)
        for order_id, text in amounts.items()
    ]
    expected = [(5, 5.0, 1, 0.5), (3, 2.5, 2, 0.75), (4, 2.5, 3, 1.0)]
    assert_same_rows(
        revenue_concentration(table(spark, "orders_raw", orders)), expected
    )


@ALL_LAKES
def test_approx_quantiles_are_input_values_within_rank_tolerance(spark, request, lake):
    data_dir = request.getfixturevalue(lake)
    amounts_sql = f"""
        SELECT region, channel, list(amount ORDER BY amount)
        FROM (SELECT *, {AMOUNT} AS amount FROM orders_raw)
        WHERE status = 'COMPLETED' AND amount IS NOT NULL GROUP BY ALL"""
    amounts = {
        (region, channel): values
        for region, channel, values in sql_rows(data_dir, amounts_sql)
    }
    result = queries.approx_amount_quantiles(spark, data_dir).collect()
    assert {row[:2]: row.amount_count for row in result} == {
        key: len(values) for key, values in amounts.items()
    }
    for region, channel, count, *estimates in result:
        values, tolerance = amounts[region, channel], count / 100 + 1
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            min_rank = bisect.bisect_left(values, estimate) + 1
            max_rank = bisect.bisect_right(values, estimate)
            assert estimate in values
            assert min_rank - tolerance <= quantile * count <= max_rank + tolerance


@ALL_LAKES
def test_buyer_estimates_are_within_tolerance_and_ignore_duplicates(
    spark, request, lake
):
    data_dir = request.getfixturevalue(lake)
    exact_counts_sql = """
        SELECT CAST(date_trunc('month', order_date) AS DATE), region, count(*), count(DISTINCT customer_id)
        FROM orders_raw WHERE status = 'COMPLETED' GROUP BY ALL"""
    exact_counts = {row[:3]: row[3] for row in sql_rows(data_dir, exact_counts_sql)}
    result = queries.approx_distinct_customers(spark, data_dir)
    estimates = {row[:3]: row[3] for row in result.collect()}
    assert estimates.keys() == exact_counts.keys()
    errors = [
        (abs(estimates[key] - count), count) for key, count in exact_counts.items()
    ]
    assert all(error <= max(0.15 * count, 5) for error, count in errors)
    assert sum(error <= max(0.05 * count, 2) for error, count in errors) >= 0.95 * len(
        errors
    )

    orders = read_orders(spark, data_dir)
    assert_same_rows(
        estimate_monthly_buyers(orders.union(orders)).drop("order_count"),
        result.drop("order_count"),
    )


class TestLinkedAccounts:
    """Tests for linking accounts by email. All addresses are synthetic."""

    def test_accounts_link_transitively_through_shared_emails(self, spark):
        usernames = [(5, " Ann"), (3, "ann"), (3, "bo"), (9, "BO"), (1, "É"), (2, "é")]
        accounts = [
            customer(customer_id, email=f"{name}@example.org")
            for customer_id, name in usernames
        ]
        accounts_without_email = [
            customer(6, email=" "),
            customer(7, email=" "),
            customer(8, email=None),
        ]
        expected = [
            (3, 3, 3),
            (5, 3, 3),
            (9, 3, 3),
            *[(customer_id, customer_id, 1) for customer_id in (1, 2, 6, 7, 8)],
        ]
        assert_same_rows(
            link_accounts(
                table(spark, "customers_raw", accounts + accounts_without_email)
            ),
            expected,
        )

    def test_shared_email_creates_one_edge_per_account_not_per_pair(self, spark):
        accounts = [
            customer(customer_id, email="test@example.org")
            for customer_id in range(500)
        ]
        assert build_email_edges(table(spark, "customers_raw", accounts)).count() == 500

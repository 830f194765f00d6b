"""Check that each query with a SQL equivalent matches DuckDB on regular, edge-case and empty tables."""

import pytest

from tests.support.results import assert_matches_sql
from tillhouse.analytics import sql as analytics
from tillhouse.catalog import get_queries_by_name
from tillhouse.corrections import sql as corrections
from tillhouse.landing import sql as landing
from tillhouse.layers import sql as layers
from tillhouse.layout import sql as layout
from tillhouse.models import sql as models
from tillhouse.quality import sql as quality
from tillhouse.reports import sql as reports
from tillhouse.skew import sql as skew
from tillhouse.streaming import sql as streaming
from tillhouse.workforce import sql as workforce

QUERIES = get_queries_by_name()

# Queries whose plan depends on whether a table can be broadcast, or on how rows are partitioned.
SIZE_DEPENDENT = {
    "enriched_orders": reports.ENRICHED_ORDERS,
    "daily_summary": reports.DAILY_SUMMARY,
    "vip_daily_summary": reports.VIP_DAILY_SUMMARY,
    "top_customers": reports.TOP_CUSTOMERS,
    "customer_order_id_chunks": reports.CUSTOMER_ORDER_ID_CHUNKS,
    "top_customers_all_orders": reports.TOP_CUSTOMERS_ALL_ORDERS,
    "top_five_customers": reports.TOP_FIVE_CUSTOMERS,
    "customer_order_rows": reports.CUSTOMER_ORDER_ROWS,
    "report_equivalence_check": reports.REPORT_EQUIVALENCE,
    "file_layout_audit": layout.FOLDER_AUDIT,
    "compaction_plan": layout.COMPACTION_PLAN,
    "sorted_orders_rewrite": layout.ORDERS_IN_DATE_ORDER,
    "zorder_orders_rewrite": layout.ORDER_Z_VALUES,
    "daily_summary_refresh": corrections.CURRENT_DAILY_SUMMARY,
    "skewed_customer_join": skew.ORDERS_WITH_CUSTOMER_DETAILS,
    "join_loss_audit": quality.JOIN_LOSS_AUDIT,
    "revenue_subtotals": analytics.REVENUE_SUBTOTALS,
    "segment_category_revenue": analytics.SEGMENT_CATEGORY_REVENUE,
    "customer_revenue_concentration": analytics.REVENUE_CONCENTRATION,
    "linked_accounts": analytics.LINKED_ACCOUNTS,
    "customer_departments": workforce.CUSTOMER_DEPARTMENTS,
    "stream_daily_summary": reports.DAILY_SUMMARY,
}

REFERENCE_SQL = SIZE_DEPENDENT | {
    "clean_completed_orders": reports.CLEAN_COMPLETED_ORDERS,
    "region_pruned_read": reports.NA_DAILY_SUMMARY,
    "summary_by_region_date_layout": reports.DAILY_SUMMARY,
    "customers_csv_roundtrip": landing.CUSTOMERS_AFTER_CSV,
    "csv_untyped_read": landing.UNTYPED_ORDERS,
    "csv_typed_read": landing.TYPED_ORDERS,
    "csv_inferred_schema": landing.INFERRED_TYPES,
    "csv_malformed_rows": landing.MALFORMED_LINES,
    "csv_to_parquet_load": landing.LOADED_ORDERS,
    "landing_file_profile": landing.FILE_PROFILE,
    "small_file_compaction": landing.DATA_LINE_COUNTS,
    "orders_by_region_layout": layout.ORDERS_PER_REGION,
    "orders_upsert": corrections.MERGED_ORDERS,
    "summary_restatement_diff": corrections.RESTATED_FIGURES,
    "status_transitions": corrections.STATUS_TRANSITIONS,
    "key_skew_profile": skew.KEY_SKEW_PROFILE,
    "hot_keys": skew.HOT_KEYS,
    "hot_account_impact": skew.HOT_ACCOUNT_IMPACT,
    "table_row_counts": quality.TABLE_ROW_COUNTS,
    "order_column_profile": quality.ORDER_COLUMN_PROFILE,
    "orders_head_preview": quality.FIRST_ORDERS,
    "amount_parse_audit": quality.AMOUNT_PARSE_AUDIT,
    "amount_reconciliation": quality.AMOUNT_MISMATCHES,
    "order_validation": quality.RULE_VIOLATIONS,
    "orders_deduplicated": quality.DISTINCT_ORDERS,
    "customer_key_conflicts": quality.CUSTOMER_KEY_CONFLICTS,
    "single_file_export": analytics.MONTHLY_REVENUE,
    "rolling_region_revenue": analytics.ROLLING_REGION_REVENUE,
    "status_rates_by_channel": analytics.STATUS_RATES,
    "category_margin": analytics.CATEGORY_MARGIN,
    "top_products_per_category": analytics.TOP_PRODUCTS_PER_CATEGORY,
    "signup_cohort_activity": analytics.COHORT_ACTIVITY,
    "revenue_trend_forecast": models.REVENUE_TREND_FORECAST,
    "high_earners": workforce.HIGH_EARNERS,
    "it_high_earners": workforce.IT_HIGH_EARNERS,
    "it_or_finance_staff": workforce.IT_OR_FINANCE_STAFF,
    "employee_bonus": workforce.EMPLOYEE_BONUS,
    "salary_levels": workforce.SALARY_LEVELS,
    "total_payroll": workforce.TOTAL_PAYROLL,
    "department_salary_stats": workforce.DEPARTMENT_SALARY_STATS,
    "high_pay_departments": workforce.HIGH_PAY_DEPARTMENTS,
    "student_results": workforce.STUDENT_RESULTS,
    "bronze_to_gold_run": layers.SUMMARY_OF_ALL_DELIVERIES,
    "stream_csv_ingest": landing.LOAD_LEDGER,
    "stream_customer_revenue": streaming.CUSTOMER_REVENUE,
    "stream_hot_customer_alerts": streaming.WEEKLY_BURSTS,
    "stream_latest_order_state": streaming.LATEST_ORDER_STATE,
}


@pytest.mark.parametrize("lake", ["small_lake", "awkward_lake", "empty_lake"])
@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_query_matches_reference_sql(spark, request, name, lake):
    data_dir = request.getfixturevalue(lake)
    assert_matches_sql(QUERIES[name](spark, data_dir), data_dir, REFERENCE_SQL[name])


@pytest.mark.usefixtures("without_broadcasts", "many_partitions")
@pytest.mark.parametrize("name", SIZE_DEPENDENT)
def test_query_matches_reference_sql_with_large_table_plan(spark, awkward_lake, name):
    assert_matches_sql(
        QUERIES[name](spark, awkward_lake), awkward_lake, REFERENCE_SQL[name]
    )

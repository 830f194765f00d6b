"""Tests that job results are unchanged when every task reading orders fails once, simulating executor loss."""

import pytest

from tests.support.faults import inject_transient_failure
from tests.support.results import assert_matches_sql
from tests.test_sql_agreement import QUERIES, REFERENCE_SQL
from tillhouse.sources import tables

pytestmark = pytest.mark.usefixtures("without_broadcasts")


@pytest.mark.parametrize(
    "name",
    [
        "daily_summary",
        "top_customers",
        "report_equivalence_check",
        "skewed_customer_join",
        "sorted_orders_rewrite",
        "orders_upsert",
        "customer_revenue_concentration",
    ],
)
def test_task_retries_do_not_drop_or_duplicate_rows(
    spark, awkward_lake, monkeypatch, name
):
    original_read_table = tables.read_table

    def read_with_transient_failure(spark, data_dir, table):
        df = original_read_table(spark, data_dir, table)
        return inject_transient_failure(df) if table == "orders_raw" else df

    monkeypatch.setattr(tables, "read_table", read_with_transient_failure)
    assert_matches_sql(
        QUERIES[name](spark, awkward_lake), awkward_lake, REFERENCE_SQL[name]
    )

"""Tests for order upserts and incremental refresh of the published summary."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests.support.faults import INJECTED_FAULT_MESSAGE, inject_failure
from tests.support.results import assert_matches_sql, assert_same_rows
from tests.support.rows import DAY, order, make_star, table, update
from tillhouse.corrections import merge, queries, restatement, sql
from tillhouse.plans.explain import get_physical_plan
from tillhouse.reports.summary import SUMMARY_KEYS
from tillhouse.sinks.versioned import VersionedTable
from tillhouse.sources.tables import read_orders, read_table

NEXT_DAY = DAY + timedelta(1)
THIRD_DAY = DAY + timedelta(2)


def test_latest_update_replaces_entire_row(spark):
    orders = table(spark, "orders_raw", [order(1), order(1), order(2), order(3)])
    updates = [
        update(9, 2, minute=0, status="PENDING"),
        update(5, 2, minute=1, status="RETURNED"),
        update(6, 2, minute=1, status=None),
        update(7, 3),
        update(8, 4),
        update(8, 4),
    ]
    expected = {
        "kept": [order(1)],
        "updated": [order(2, status=None), order(3)],
        "inserted": [order(4)],
    }
    merged = merge.merge_updates(orders, table(spark, "order_updates", updates)).drop(
        *merge.VERSION_ORDER
    )
    assert_same_rows(
        merged,
        [(*row.values(), action) for action, rows in expected.items() for row in rows],
    )


def test_upsert_is_atomic_and_idempotent(spark, awkward_lake, tmp_path):
    orders_table = VersionedTable(spark, str(tmp_path), keys=["order_id"])
    updates = read_table(spark, awkward_lake, "order_updates")
    merged = queries.orders_upsert(spark, awkward_lake, orders_table.path)
    with pytest.raises(Exception, match=INJECTED_FAULT_MESSAGE):
        merge.upsert_orders(orders_table, inject_failure(updates))
    assert_matches_sql(
        orders_table.read().drop(*merge.VERSION_ORDER), awkward_lake, sql.MERGED_ORDERS
    )
    assert_same_rows(
        merge.upsert_orders(orders_table, updates).drop(*merge.VERSION_ORDER), merged
    )


def test_merge_result_is_independent_of_batch_order(spark):
    orders = table(spark, "orders_raw", [order(1), order(3)])
    later_batch, earlier_batch = (
        table(
            spark,
            "order_updates",
            [
                update(order_id - minute, order_id, minute, status=status)
                for order_id in (1, 2)
            ],
        )
        for minute, status in ((5, "RETURNED"), (0, "PENDING"))
    )
    single_batch_result = merge.merge_updates(orders, later_batch.union(earlier_batch))
    assert_same_rows(
        single_batch_result.select("order_id", "status"),
        [(1, "RETURNED"), (2, "RETURNED"), (3, "COMPLETED")],
    )
    assert_same_rows(
        merge.merge_updates(merge.merge_updates(orders, later_batch), earlier_batch),
        single_batch_result,
    )
    assert_same_rows(
        merge.merge_updates(merge.merge_updates(orders, earlier_batch), later_batch),
        single_batch_result,
    )


@pytest.mark.parametrize("match", [merge.merge_updates, merge.count_status_transitions])
def test_orders_and_updates_use_sort_merge_join_without_broadcast(
    spark, small_lake, match
):
    plan = get_physical_plan(
        match(
            read_orders(spark, small_lake),
            read_table(spark, small_lake, "order_updates"),
        )
    )
    assert "SortMergeJoin" in plan
    assert "Broadcast" not in plan


def test_refresh_recomputes_only_old_and_new_dates_of_updated_orders(spark, tmp_path):
    star = make_star(spark, [order(1), order(2, order_date=NEXT_DAY)])
    summary_table = VersionedTable(spark, str(tmp_path), SUMMARY_KEYS)
    # Recomputation cannot produce the sentinel count 99, so it identifies the rows that are carried over.
    summary_table.replace(
        restatement.publish_summary(summary_table, star).withColumn(
            "order_count", F.lit(99).cast("bigint")
        )
    )
    updates = table(
        spark,
        "order_updates",
        [update(1, 2, order_date=THIRD_DAY), update(2, 3, order_date=None)],
    )
    refreshed = restatement.refresh_summary(summary_table, star, updates)
    assert_same_rows(
        refreshed.select("order_date", "order_count"),
        [(DAY, 99), (THIRD_DAY, 1), (None, 1)],
    )


def test_refresh_processes_only_new_updates(spark, tmp_path):
    star = make_star(spark, [order(1), order(2), order(3, order_date=NEXT_DAY)])
    summary_table = VersionedTable(spark, str(tmp_path), SUMMARY_KEYS)
    summary_table.replace(
        restatement.publish_summary(summary_table, star).withColumn(
            "order_count", F.lit(99).cast("bigint")
        )
    )
    superseded = update(1, 1, order_date=NEXT_DAY)
    current = update(2, 1, minute=1, order_date=THIRD_DAY)

    def refresh(*updates):
        refreshed = restatement.refresh_summary(
            summary_table, star, table(spark, "order_updates", updates)
        )
        return dict(refreshed.select("order_date", "order_count").collect())

    assert refresh(superseded, current) == {DAY: 1, NEXT_DAY: 99, THIRD_DAY: 1}
    version = summary_table.version()
    assert (
        refresh(superseded) == refresh(current) == {DAY: 1, NEXT_DAY: 99, THIRD_DAY: 1}
    )
    assert summary_table.version() == version
    assert refresh(update(3, 2, order_date=THIRD_DAY)) == {NEXT_DAY: 99, THIRD_DAY: 2}


def test_refresh_is_idempotent(spark, awkward_lake, tmp_path):
    queries.daily_summary_refresh(spark, awkward_lake, str(tmp_path))
    rerun_result = queries.daily_summary_refresh(spark, awkward_lake, str(tmp_path))
    assert_matches_sql(rerun_result, awkward_lake, sql.CURRENT_DAILY_SUMMARY)


def test_changing_order_date_twice_leaves_no_stale_summary_rows(spark, tmp_path):
    star = make_star(spark, [order(1)])
    summary_table = VersionedTable(spark, str(tmp_path), SUMMARY_KEYS)
    date_updates = [
        update(1, 1, order_date=NEXT_DAY),
        update(2, 1, minute=1, order_date=THIRD_DAY),
    ]
    restatement.publish_summary(summary_table, star)
    restatement.refresh_summary(
        summary_table, star, table(spark, "order_updates", date_updates[:1])
    )
    refreshed = restatement.refresh_summary(
        summary_table, star, table(spark, "order_updates", date_updates)
    )
    assert_same_rows(refreshed.select("order_date", "order_count"), [(THIRD_DAY, 1)])


def test_half_cent_change_does_not_trigger_restatement(spark):
    orders = table(
        spark, "orders_raw", [order(1), order(2, region="EU"), order(3, region="MEA")]
    )
    updates = [
        update(1, 1, order_amount_raw="$10.005"),
        update(2, 2, region="EU", order_amount_raw="$10.006"),
        update(3, 3, region=None),
    ]
    expected = [
        (DAY, "EU", "changed", 1, 1, 10.0, 10.006),
        (DAY, "MEA", "removed", 1, 0, 10.0, 0.0),
        (DAY, None, "added", 0, 1, 0.0, 10.0),
    ]
    assert_same_rows(
        restatement.compute_restatements(
            orders, table(spark, "order_updates", updates)
        ),
        expected,
    )

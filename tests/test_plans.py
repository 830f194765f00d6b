"""Tests for performance diagnostics based on query plans and event logs."""

import json
from dataclasses import replace

from pyspark.sql import functions as F

from tests.support.results import assert_same_rows, with_row_counter
from tillhouse.functions.text import order_key
from tillhouse.plans.explain import find_plan_warnings, get_physical_plan
from tillhouse.plans.stages import profile_stages, read_tasks
from tillhouse.reports.baseline import joined_rows
from tillhouse.reports.sales import enrich_orders
from tillhouse.reports.summary import summarize_star
from tillhouse.sources.tables import read_star


def get_symptom_names(df) -> list[str]:
    return [warning.name for warning in find_plan_warnings(df)]


def test_unoptimized_query_triggers_plan_warnings(
    spark, small_lake, without_broadcasts
):
    sales_df = joined_rows(read_star(spark, small_lake))
    unoptimized_df = (
        sales_df.groupBy("customer_id").agg(F.collect_list("amount")).coalesce(1)
    )
    assert get_symptom_names(unoptimized_df) == [
        "python_udf",
        "shuffle_join",
        "single_task",
        "collected_list",
    ]


def test_filter_after_joins_is_pushed_down_to_scan(spark, small_lake):
    assert "EqualTo(status,COMPLETED)" in get_physical_plan(
        joined_rows(read_star(spark, small_lake))
    )


def test_native_order_key_matches_udf_without_python_worker(spark, awkward_lake):
    order_key_udf = F.udf(
        lambda region, order_id: (
            str(order_id) if region is None else f"{region}-{order_id}"
        )
    )
    orders_df = read_star(spark, awkward_lake).orders
    udf_df, native_df = (
        orders_df.select(key_fn(F.col("region"), F.col("order_id")))
        for key_fn in (order_key_udf, order_key)
    )
    assert_same_rows(native_df, udf_df)
    assert (get_symptom_names(udf_df), get_symptom_names(native_df)) == (
        ["python_udf"],
        [],
    )


def test_non_equi_join_triggers_plan_warning(spark):
    df = spark.range(3)
    assert get_symptom_names(
        df.join(df.toDF("other"), F.col("id") < F.col("other"))
    ) == ["all_pairs"]


def test_tuned_join_has_no_plan_warnings(spark, small_lake):
    assert get_symptom_names(enrich_orders(read_star(spark, small_lake))) == []


def test_building_summary_plan_does_not_scan_orders(spark, small_lake):
    star = read_star(spark, small_lake)
    orders_df, rows_read = with_row_counter(star.orders)
    summarize_star(replace(star, orders=orders_df))
    assert rows_read.value == 0


def make_task_event(
    stage_id, run_time_ms, shuffle_records, reason="Success", spilled=0, scanned=0
) -> dict:
    """Build a synthetic SparkListenerTaskEnd event log entry."""
    return {
        "Event": "SparkListenerTaskEnd",
        "Stage ID": stage_id,
        "Task End Reason": {"Reason": reason},
        "Task Metrics": {
            "Executor Run Time": run_time_ms,
            "Disk Bytes Spilled": spilled,
            "Input Metrics": {"Records Read": 0, "Bytes Read": scanned},
            "Shuffle Read Metrics": {"Total Records Read": shuffle_records},
            "Shuffle Write Metrics": {"Shuffle Bytes Written": 5},
        },
    }


def profile_events(spark, log_dir, events):
    (log_dir / "events").write_text("\n".join(map(json.dumps, events)))
    return profile_stages(read_tasks(spark, str(log_dir)))


def test_stage_profile_flags_straggler_and_spill(spark, tmp_path):
    events = [
        {"Event": "SparkListenerJobStart"},
        make_task_event(1, 1000, 10),
        make_task_event(1, 2000, 20),
        make_task_event(1, 90_000, 900, spilled=77),
        make_task_event(1, 500_000, 1, reason="ExecutorLostFailure"),
    ]
    assert_same_rows(
        profile_events(spark, tmp_path, events),
        [(1, 3, 90.0, 2.0, 900, 20, 0, 15, 77, ["straggler", "spill"])],
    )


def test_slow_stages_are_flagged_for_repeated_scan_or_single_task(spark, tmp_path):
    scan_events = [
        make_task_event(stage_id, 5000, 10, scanned=64) for stage_id in (1, 1, 2, 2)
    ]
    stages_df = profile_events(
        spark,
        tmp_path,
        [*scan_events, make_task_event(3, 5000, 10), make_task_event(4, 50, 10)],
    )
    expected = [(1, []), (2, ["repeated_input"]), (3, ["single_task"]), (4, [])]
    assert_same_rows(stages_df.select("stage_id", "findings"), expected)

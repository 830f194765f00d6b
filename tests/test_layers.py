"""Tests for the pipeline from source files through bronze and silver to gold. The malformed lines are synthetic."""

import pytest
from pyspark.sql import functions as F

from tests.support.awkward import make_edge_case_tables
from tests.support.faults import INJECTED_FAULT_MESSAGE, inject_failure
from tests.support.results import (
    assert_matches_sql,
    assert_same_rows,
    with_row_counter,
    list_data_files,
    read_parquet_column,
)
from tests.support.rows import (
    append_table_file,
    make_csv_line_rows,
    order,
    order_line,
    update,
    write_lake,
)
from tillhouse.layers import bronze, queries, silver, sql
from tillhouse.layout.zorder import with_z_value
from tillhouse.reports.gold import reconcile_outputs, read_gold
from tillhouse.sinks.sizing import FileSize

SOURCE_TABLES = ("orders_raw", "order_updates", "order_csv_lines")


def test_incremental_load_with_failure_and_retry_matches_full_load(spark, tmp_path):
    tables = make_edge_case_tables()
    lake = tmp_path / "lake"
    base_path = str(tmp_path / "layers")
    data_dir = write_lake(
        lake, **tables | {name: tables[name][1::2] for name in SOURCE_TABLES}
    )
    queries.bronze_to_gold_run(spark, data_dir, base_path)
    for name in SOURCE_TABLES:
        append_table_file(lake, name, tables[name][::2])
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match=INJECTED_FAULT_MESSAGE
    ):
        patch.setattr(
            bronze,
            "check_lines",
            lambda lines, check=bronze.check_lines: inject_failure(check(lines)),
        )
        queries.bronze_to_gold_run(spark, data_dir, base_path)

    assert_matches_sql(
        queries.bronze_to_gold_run(spark, data_dir, base_path),
        data_dir,
        sql.SUMMARY_OF_ALL_DELIVERIES,
    )
    assert_matches_sql(
        silver.silver_table(spark, base_path).read(), data_dir, sql.SILVER_ORDERS
    )
    for name in SOURCE_TABLES:
        assert_matches_sql(
            bronze.read_bronze_table(spark, base_path, name).drop("source_file"),
            data_dir,
            f"FROM {name}",
        )
    daily_totals, customer_totals = reconcile_outputs(
        read_gold(spark, f"{base_path}/gold")
    ).collect()
    assert daily_totals.revenue == pytest.approx(customer_totals.revenue)


def test_source_precedence_is_update_then_raw_order_then_last_valid_csv_line(
    spark, tmp_path
):
    files = {
        "b.csv": [
            order_line(1),
            order_line(2),
            order_line(3),
            order_line(3, quantity=3),
            order_line(3, quantity="x"),
        ],
        "a.csv": ["", "", "", "", "", order_line(3), order_line("")],
    }
    tables = {
        "orders_raw": [order(1), order(2, quantity=2)],
        "order_updates": [update(1, 1, quantity=None)],
    }
    base_path = str(tmp_path / "layers")
    bronze.ingest_new_files(
        spark,
        write_lake(
            tmp_path / "lake", order_csv_lines=make_csv_line_rows(files), **tables
        ),
        base_path,
    )
    silver_df = silver.rebuild_silver(spark, base_path)
    assert_same_rows(
        silver_df.select("order_id", "quantity"), [(1, None), (2, 2), (3, 3)]
    )
    quarantined = [
        ("b.csv", 6, files["b.csv"][-1], "quantity"),
        ("a.csv", 8, order_line(""), bronze.MISSING_ORDER_ID),
    ]
    assert_same_rows(bronze.read_quarantine(spark, base_path), quarantined)


def test_layout_planning_scans_current_orders_once(
    spark, awkward_lake, tmp_path, monkeypatch
):
    rows_read = {}

    def materialize_spy(df, label, materialize=silver.materialize):
        materialized_df, rows_read[label] = with_row_counter(materialize(df, label))
        return materialized_df

    bronze.ingest_new_files(spark, awkward_lake, str(tmp_path))
    monkeypatch.setattr(silver, "materialize", materialize_spy)
    silver_df = silver.rebuild_silver(spark, str(tmp_path))
    assert_matches_sql(silver_df, awkward_lake, sql.SILVER_ORDERS)
    # Expect two scans: one to plan the layout and one to write the rows.
    assert rows_read["current"].value == 2 * silver_df.count()


def test_filters_on_customer_or_date_can_skip_silver_files(
    spark, medium_lake, tmp_path
):
    bronze.ingest_new_files(spark, medium_lake, str(tmp_path))
    silver.rebuild_silver(spark, str(tmp_path), FileSize(50_000))
    files = list_data_files(tmp_path / "silver")
    for column in ("customer_id", "order_date"):
        values_per_file = [
            sorted(filter(None, read_parquet_column(path, column))) for path in files
        ]
        lookup_values = set().union(*values_per_file)
        files_read = sum(
            values[0] <= value <= values[-1]
            for values in values_per_file
            for value in lookup_values
        )
        assert files_read / len(lookup_values) < 2 / 3 * len(files)


def test_silver_file_sort_is_split_across_tasks(
    spark, medium_lake, tmp_path, monkeypatch
):
    dataframe_cls = type(spark.range(0))
    partition_sizes = []

    def sort_spy(df, *sort_cols, sort=dataframe_cls.sortWithinPartitions):
        partition_sizes.extend(
            row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
        )
        return sort(df, *sort_cols)

    bronze.ingest_new_files(spark, medium_lake, str(tmp_path))
    monkeypatch.setattr(silver, "_ROWS_PER_SORT", 2000, raising=False)
    monkeypatch.setattr(dataframe_cls, "sortWithinPartitions", sort_spy)
    silver_df = silver.rebuild_silver(spark, str(tmp_path), FileSize(400_000))
    assert max(partition_sizes) < 4000
    assert_matches_sql(silver_df, medium_lake, sql.SILVER_ORDERS)
    z_df = with_z_value(
        silver_df.select("*", "_metadata.file_name"), ["order_date", "customer_id"]
    )
    z_ranges = sorted(
        row[1:]
        for row in z_df.groupBy("file_name")
        .agg(F.min("z_value"), F.max("z_value"))
        .collect()
    )
    assert 1 < len(z_ranges) <= 4 and all(
        prev[1] <= curr[0] for prev, curr in zip(z_ranges, z_ranges[1:])
    )

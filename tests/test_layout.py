"""Tests for compaction planning and fact table layout rewrites."""

import bisect
import random
from collections import defaultdict
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from tests.support.results import (
    assert_matches_sql,
    assert_same_rows,
    list_data_files,
    read_parquet_column,
    sql_rows,
)
from tests.support.rows import table
from tillhouse.layout import queries, sql
from tillhouse.layout.listings import plan_compaction
from tillhouse.layout.zorder import compute_cell_boundaries, with_z_value
from tillhouse.session import scoped_settings
from tillhouse.sources.files import MIB
from tillhouse.sources.tables import create_dataframe, read_orders


@pytest.mark.usefixtures("many_partitions")
def test_compaction_groups_are_size_bounded_consecutive_and_deterministic(spark):
    rng = random.Random(4)
    files = [
        {
            "file_path": f"/{folder}/{i}",
            "size_bytes": rng.choice([0, 128 * MIB - 1, rng.randrange(128 * MIB)]),
        }
        for folder, count in enumerate([900, *(rng.randint(2, 14) for _ in range(150))])
        for i in range(count)
    ]
    plan = plan_compaction(table(spark, "lake_files", files))
    assert_same_rows(plan_compaction(table(spark, "lake_files", reversed(files))), plan)
    assert plan.count() == len(files)

    sizes_by_folder = defaultdict(dict)
    for folder, group, size in (
        plan.groupBy("folder", "group_no").sum("size_bytes").collect()
    ):
        sizes_by_folder[folder][group] = size
    for group_sizes in sizes_by_folder.values():
        assert sorted(group_sizes) == list(range(len(group_sizes)))
        assert max(group_sizes.values()) <= 512 * MIB
        assert min(group_sizes.values()) >= 128 * MIB or len(group_sizes) == 1


@pytest.mark.parametrize("lake", ["awkward_lake", "empty_lake"])
def test_size_targeted_write_stats_match_output_files(spark, request, tmp_path, lake):
    data_dir = request.getfixturevalue(lake)
    result = queries.size_targeted_write(spark, data_dir, str(tmp_path))
    [counts] = sql_rows(
        data_dir, "SELECT count(*), count(DISTINCT order_id) FROM orders_raw"
    )
    [size] = [path.stat().st_size for path in list_data_files(tmp_path)]
    assert_same_rows(result, [(*counts, 1, size, size)])
    assert_same_rows(spark.read.parquet(str(tmp_path)), read_orders(spark, data_dir))


def test_region_partitioning_preserves_rows_but_nulls_empty_regions(
    spark, awkward_lake, tmp_path
):
    queries.orders_by_region_layout(spark, awkward_lake, str(tmp_path))
    orders = read_orders(spark, awkward_lake)
    assert_same_rows(
        spark.read.parquet(str(tmp_path)).select(*orders.columns),
        orders.replace("", None, "region"),
    )


def test_sorted_rewrite_orders_rows_by_date_across_files(spark, awkward_lake, tmp_path):
    queries.sorted_orders_rewrite(spark, awkward_lake, str(tmp_path), files=12)
    actual = [
        (order_id,)
        for path in list_data_files(tmp_path)
        for order_id in read_parquet_column(path, "order_id")
    ]
    assert actual == sql_rows(
        awkward_lake,
        "SELECT order_id FROM orders_raw ORDER BY order_date NULLS LAST, order_id",
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path)), read_orders(spark, awkward_lake)
    )


def test_row_numbers_are_correct_with_multiple_files_per_task(spark, awkward_lake):
    with scoped_settings(spark, {"spark.sql.files.maxRecordsPerFile": 40}):
        result = queries.sorted_orders_rewrite(spark, awkward_lake)
    assert_matches_sql(result, awkward_lake, sql.ORDERS_IN_DATE_ORDER)


def test_z_ordered_files_preserve_rows_and_do_not_overlap(spark, small_lake, tmp_path):
    queries.zorder_orders_rewrite(spark, small_lake, str(tmp_path), files=9)
    z_values_per_file = [
        read_parquet_column(path, "z_value") for path in list_data_files(tmp_path)
    ]
    assert len(z_values_per_file) == 9
    assert all(max(prev) <= min(curr) for prev, curr in pairwise(z_values_per_file))
    assert_same_rows(
        spark.read.parquet(str(tmp_path)).drop("z_value"),
        read_orders(spark, small_lake),
    )


def test_z_values_when_cardinality_exceeds_cell_count(spark):
    rng = random.Random(5)
    rows = [
        (rng.randrange(-(2**63), 2**63), rng.choice([None, 1, 2, 3]))
        for _ in range(3000)
    ]
    distinct = [sorted(set(column) - {None}) for column in zip(*rows)]

    def compute_z_value(row):
        cells = [
            1023 if x is None else 1024 * bisect.bisect_left(xs, x) // len(xs)
            for x, xs in zip(row, distinct)
        ]
        return int(
            "".join(
                high + low for low, high in zip(*(f"{cell:010b}" for cell in cells))
            ),
            2,
        )

    result = with_z_value(create_dataframe(spark, rows, "a bigint, b int"), ["a", "b"])
    assert_same_rows(result, [(*row, compute_z_value(row)) for row in rows])


@pytest.mark.parametrize(
    "expected",
    [
        [],
        [(None, None, 0xFFFFF)] * 3,
        [(7, None, 0xAAAAA), (9, None, 0xEAAAA)],
        [(1, 1, 0), (1, 1, 0), (2, 1, 0x40000), (None, 2, 0xD5555), (1, None, 0xAAAAA)],
    ],
    ids=["no rows", "only nulls", "a column of nulls", "nulls and repeats"],
)
def test_nulls_and_duplicates_are_counted_but_add_no_cell_boundaries(spark, expected):
    df = create_dataframe(spark, [row[:2] for row in expected], "a bigint, b int")
    assert_same_rows(with_z_value(df, ["a", "b"]), expected)
    assert compute_cell_boundaries(df, ["a", "b"]).row_count == len(expected)


def test_z_order_rejects_string_columns(spark):
    with pytest.raises(TypeError, match="name is string"):
        with_z_value(spark.range(1).withColumn("name", F.lit("x")), ["id", "name"])


class TestSkipping:
    def test_skipping_stats_match_brute_force(self, spark, awkward_lake, tmp_path):
        result = queries.layout_skipping_comparison(spark, awkward_lake, str(tmp_path))

        def compute_expected_stats(layout, column):
            files = [
                set(read_parquet_column(path, column)) - {None}
                for path in list_data_files(tmp_path / layout)
            ]
            values = set().union(*files)
            avg_read = sum(
                min(file) <= value <= max(file)
                for file in files
                if file
                for value in values
            ) / len(values)
            return layout, column, len(files), avg_read, 1 - avg_read / len(files)

        layouts = ("unsorted", "by_date", "zorder")
        columns = ("order_date", "customer_id")
        assert_same_rows(
            result,
            [
                compute_expected_stats(layout, column)
                for layout in layouts
                for column in columns
            ],
        )

    def test_only_z_order_skips_files_for_both_filter_columns(self, spark, medium_lake):
        result = queries.layout_skipping_comparison(spark, medium_lake)
        min_skipped_share = dict(
            result.groupBy("layout").min("skipped_share").collect()
        )
        assert min_skipped_share["zorder"] > 0.4
        assert max(min_skipped_share["unsorted"], min_skipped_share["by_date"]) < 0.1

    def test_empty_table_returns_no_stats(self, spark, empty_lake):
        assert queries.layout_skipping_comparison(spark, empty_lake).isEmpty()

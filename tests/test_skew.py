"""Tests for skew profiling, heavy-hitter sketches and key salting."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.support.results import assert_same_rows, collect_column, sql_rows
from tillhouse.skew import profiles, queries
from tillhouse.skew.salting import measure_partition_balance
from tillhouse.sources.tables import create_dataframe, read_orders


def test_hot_keys_are_non_null_with_at_least_ten_times_median_count(spark):
    counts = {1: 1, 2: 1, 3: 1, 4: 2, 5: 14, 6: 15, None: 66}
    df = create_dataframe(
        spark, [[key] for key in Counter(counts).elements()], "key bigint"
    )
    assert_same_rows(profiles.find_hot_keys(df, "key"), [("key", 6, 15, 10.0, 0.15)])
    assert_same_rows(
        profiles.profile_keys(df, ["key"]), [("key", 66, 6, 15, 1.5, 10.0, 15 / 34)]
    )


class TestHeavyKeySketch:
    @staticmethod
    def assert_within_bounds(df, column, estimates_df):
        exact_counts = Counter(collect_column(df.select(column), column))
        total_rows = exact_counts.total()
        del exact_counts[None]
        approx_counts = {
            row.key_value: row.approx_rows
            for row in estimates_df.collect()
            if row.key_column == column
        }
        assert {
            key for key, count in exact_counts.items() if count >= 0.01 * total_rows
        } <= set(approx_counts)
        assert all(exact_counts[key] >= 0.005 * total_rows for key in approx_counts)
        assert all(
            abs(approx_counts[key] - exact_counts[key])
            <= math.ceil(0.0025 * total_rows)
            for key in approx_counts
        )

    @pytest.mark.parametrize("lake", ["medium_lake", "awkward_lake", "empty_lake"])
    def test_error_bounds_hold_on_orders(self, spark, request, lake):
        data_dir = request.getfixturevalue(lake)
        for column in ("customer_id", "product_id"):
            self.assert_within_bounds(
                read_orders(spark, data_dir),
                column,
                queries.approx_hot_keys(spark, data_dir),
            )

    def test_error_bounds_hold_when_cardinality_exceeds_sketch_capacity(self, spark):
        id_col = F.col("id")
        key_col = (
            F.when(id_col % 100 < 5, -1 - id_col % 100)
            .when(id_col % 210 == 7, -9)
            .otherwise(id_col)
        )
        df = spark.range(200_000, numPartitions=9).select(key_col.alias("key"))
        self.assert_within_bounds(df, "key", profiles.estimate_heavy_keys(df, ["key"]))


class TestSalting:
    @pytest.mark.parametrize("lake", ["medium_lake", "awkward_lake", "empty_lake"])
    def test_salt_buckets_are_balanced(self, spark, request, lake):
        data_dir = request.getfixturevalue(lake)
        balance_df = queries.hot_key_salting(spark, data_dir)
        expected = sql_rows(
            data_dir,
            "SELECT customer_id, count(DISTINCT order_id) FROM orders_raw GROUP BY ALL",
        )
        assert_same_rows(balance_df.select("customer_id", "order_count"), expected)
        for _, order_count, salts_used, max_bucket_size in balance_df.collect():
            assert 1 <= salts_used <= min(8, order_count)
            assert (
                order_count / 8
                <= max_bucket_size
                <= order_count / 8 + 3 * math.sqrt(order_count)
            )

    def test_salt_count_is_configurable(self, spark, small_lake):
        assert (
            max(
                collect_column(
                    queries.hot_key_salting(spark, small_lake, salts=3), "salts_used"
                )
            )
            == 3
        )


class TestPartitionBalance:
    def test_unsalted_metrics_match_actual_shuffle(self, spark, awkward_lake):
        orders_df = read_orders(spark, awkward_lake)
        shuffled_df = orders_df.dropna(subset="customer_id").repartition(
            20, "customer_id"
        )
        partition_sizes = collect_column(
            shuffled_df.groupBy(F.spark_partition_id()).count(), "count"
        )
        unsalted_df = measure_partition_balance(
            orders_df, "customer_id", partitions=20
        ).filter("strategy = 'plain'")
        expected = [
            (
                len(partition_sizes),
                max(partition_sizes),
                max(partition_sizes) * 20 / sum(partition_sizes),
            )
        ]
        assert_same_rows(
            unsalted_df.select("busy_partitions", "max_rows", "slowdown"), expected
        )

    def test_salting_reduces_customer_key_skew(self, spark, medium_lake):
        balance_df = queries.join_partition_balance(spark, medium_lake, 200).filter(
            "key_column = 'customer_id'"
        )
        slowdown = dict(balance_df.select("strategy", "slowdown").collect())
        assert slowdown["plain"] > 15
        assert slowdown["hot_keys_salted"] < slowdown["salted"] < slowdown["plain"] / 3

    def test_empty_table_returns_no_metrics(self, spark, empty_lake):
        assert queries.join_partition_balance(spark, empty_lake).isEmpty()


class TestStrategyComparison:
    @pytest.mark.parametrize("lake", ["awkward_lake", "empty_lake"])
    def test_all_strategies_return_same_rows(self, spark, request, lake):
        data_dir = request.getfixturevalue(lake)
        trials = queries.join_strategy_comparison(spark, data_dir, repeats=1).collect()
        [(expected_count,)] = sql_rows(
            data_dir,
            "SELECT count(*) FROM orders_raw JOIN customers_raw USING (customer_id)",
        )
        assert [trial.joined_rows for trial in trials] == [expected_count] * 6
        assert len({trial.checksum for trial in trials}) == 1
        assert all(trial.seconds > 0 for trial in trials)

    @pytest.mark.usefixtures("without_broadcasts")
    def test_skips_broadcast_strategy_for_large_dimension(self, spark, awkward_lake):
        trials_df = queries.join_strategy_comparison(spark, awkward_lake, repeats=1)
        timed_statuses = dict.fromkeys(
            [
                "plain",
                "adaptive_merge",
                "salted",
                "hot_keys_salted",
                "hot_keys_broadcast",
            ],
            "timed",
        )
        assert dict(
            trials_df.select("strategy", "status").collect()
        ) == timed_statuses | {"broadcast": "too large to broadcast"}

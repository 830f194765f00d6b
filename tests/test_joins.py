"""Tests that every join strategy matches a plain join and that skew-aware strategies balance hot keys."""

import pytest
from pyspark.sql import functions as F

from tests.support.results import assert_same_rows, collect_column, with_row_counter
from tillhouse.operators import joins
from tillhouse.operators.hot_keys import HotKeys
from tillhouse.plans.explain import get_physical_plan
from tillhouse.plans.sizes import fits_broadcast, measure_bytes, estimate_bytes
from tillhouse.session import scoped_settings
from tillhouse.sources.files import MIB
from tillhouse.sources.tables import create_dataframe

ROW_COUNT = 120_000

JOIN_STRATEGIES = {
    "lookup": lambda fact, dimension, how: joins.lookup_join(
        fact, dimension, "key", spread_by="id", how=how
    ),
    "merge": lambda fact, dimension, how: joins.merge_join(fact, dimension, "key", how),
    "salted": lambda fact, dimension, how: joins.salted_join(
        fact, dimension, "key", spread_by="id", how=how
    ),
    "hot_keys_salted": lambda fact, dimension, how: joins.hot_salted_join(
        fact, dimension, HotKeys.sample(fact, "key"), spread_by="id", how=how
    ),
    "hot_keys_broadcast": lambda fact, dimension, how: joins.hot_broadcast_join(
        fact, dimension, HotKeys.sample(fact, "key"), how
    ),
}


def make_skewed_df(spark, hot_key=1, as_copies=False, rows=ROW_COUNT):
    """Build a DataFrame where a third of the rows have ``hot_key``; with ``as_copies`` they also share an id."""
    is_hot, row_id = F.col("id") % 3 == 0, F.col("id")
    return spark.range(rows, numPartitions=48).select(
        F.when(is_hot & as_copies, 0).otherwise(row_id).alias("id"),
        F.when(is_hot, hot_key).otherwise(row_id % 5000).alias("key"),
    )


def keys(spark):
    return spark.range(5000).select(
        F.col("id").alias("key"), F.col("id").cast("string").alias("label")
    )


def max_partition_share(rows) -> float:
    # The checksum references every column so the optimizer cannot prune or eliminate the join.
    partition_stats = rows.groupBy(F.spark_partition_id()).agg(
        F.count("*").alias("rows"), F.bit_xor(F.hash("*"))
    )
    counts = collect_column(partition_stats, "rows")
    return max(counts) / sum(counts)


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("strategy", JOIN_STRATEGIES)
def test_strategy_matches_plain_join(spark, strategy, how):
    fact = (
        make_skewed_df(spark, rows=3000)
        .union(make_skewed_df(spark, hot_key=None, as_copies=True, rows=900))
        .coalesce(3)
    )
    labels = [
        (1, "hot"),
        (1, "hot"),
        (1, "other version"),
        (2, None),
        (None, "no key"),
        (-4, "unused"),
    ]
    dimension = create_dataframe(spark, labels, "key bigint, label string")
    assert_same_rows(
        JOIN_STRATEGIES[strategy](fact, dimension, how),
        fact.join(dimension, "key", how),
    )


@pytest.mark.usefixtures("without_broadcasts", "many_partitions")
class TestBalance:
    def test_plain_join_has_skewed_partition(self, spark):
        assert (
            max_partition_share(make_skewed_df(spark).join(keys(spark), "key")) > 1 / 3
        )

    def test_salted_join_balances_hot_key(self, spark):
        assert (
            max_partition_share(
                joins.salted_join(
                    make_skewed_df(spark), keys(spark), "key", spread_by="id"
                )
            )
            < 0.2
        )

    @pytest.mark.parametrize(
        ("hot_key", "as_copies"), [(1, False), (1, True), (None, False)]
    )
    def test_lookup_join_balances_hot_keys_duplicates_and_nulls(
        self, spark, hot_key, as_copies
    ):
        fact = make_skewed_df(spark, hot_key, as_copies)
        joined = joins.lookup_join(fact, keys(spark), "key", spread_by="id", how="left")
        assert max_partition_share(joined) < 2 / 16

    def test_aqe_splits_skewed_partition_in_merge_join(self, spark):
        with joins.skew_join_settings(make_skewed_df(spark), most_bytes=64_000):
            assert (
                max_partition_share(
                    joins.merge_join(make_skewed_df(spark), keys(spark), "key")
                )
                < 2 / 16
            )

    def test_only_frequent_keys_are_detected_as_hot(self, spark):
        [(key, num_slices)] = HotKeys.sample(
            make_skewed_df(spark), "key"
        ).listing.collect()
        assert key == 1
        assert num_slices == pytest.approx(8 * 16 / 3, rel=0.15)


def test_small_dimension_is_broadcast_without_shuffling_fact(spark):
    plan = get_physical_plan(
        joins.lookup_join(make_skewed_df(spark), keys(spark), "key", spread_by="id")
    )
    assert "BroadcastHashJoin" in plan
    assert "Exchange hashpartitioning" not in plan


def test_large_dimension_is_not_broadcast(spark):
    large_dim = spark.range(10**10).withColumnRenamed("id", "key")
    fact = spark.range(ROW_COUNT).withColumn("key", F.col("id"))
    assert "Broadcast" not in get_physical_plan(
        joins.lookup_join(fact, large_dim, "key", spread_by="id")
    )
    assert "Broadcast" not in get_physical_plan(
        fact.hint("merge").join(joins.broadcast_if_small(large_dim), "key")
    )


@pytest.mark.usefixtures("without_broadcasts")
def test_large_dimensions_need_one_fact_scan_and_one_sampling_pass(spark):
    fact, rows_read = with_row_counter(
        make_skewed_df(spark, rows=9000)
        .coalesce(3)
        .withColumn("other", F.col("id") % 2)
    )
    dimensions = {"key": keys(spark), "other": keys(spark).toDF("other", "other_label")}
    assert joins.star_join(fact, dimensions, spread_by="id").count() == 9000
    assert rows_read.value == 2 * 9000


@pytest.mark.parametrize(
    ("rows", "value"),
    [(2000, "repeat('x', 100000)"), (6_000_000, "0L")],
    ids=["wide", "long"],
)
def test_highly_compressed_large_table_is_not_broadcast(spark, tmp_path, rows, value):
    path = str(tmp_path / "table")
    spark.range(rows, numPartitions=1).selectExpr(
        "1L as key", f"{value} as value"
    ).write.parquet(path)
    dimension = spark.read.parquet(path)
    fact = make_skewed_df(spark, rows=900).coalesce(1)
    assert estimate_bytes(dimension) < 10 * MIB
    assert "SortMergeJoin" in get_physical_plan(
        joins.lookup_join(fact, dimension, "key", spread_by="id")
    )
    assert "Broadcast" not in get_physical_plan(
        fact.join(joins.broadcast_if_small(dimension), "key")
    )


def test_size_check_accounts_for_filter_selectivity(spark):
    assert not fits_broadcast(spark.range(100_000), limit_bytes=100_000)
    assert fits_broadcast(
        spark.range(100_000).filter("id % 100 = 0"), limit_bytes=100_000
    )


def test_size_check_uses_uncompressed_size(spark, tmp_path):
    spark.range(1000).select(F.repeat(F.lit("x"), 1000).alias("text")).write.parquet(
        str(tmp_path / "wide")
    )
    wide_df = spark.read.parquet(str(tmp_path / "wide"))
    assert measure_bytes(wide_df) == 1000 * (1000 + 16)
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": 100}):
        assert fits_broadcast(wide_df, limit_bytes=2_000_000)
        assert not fits_broadcast(wide_df, limit_bytes=500_000)


@pytest.mark.parametrize("arguments", [{"salts": 0}, {"how": "full"}])
def test_salted_join_rejects_invalid_arguments(spark, arguments):
    with pytest.raises(ValueError):
        joins.salted_join(
            make_skewed_df(spark), keys(spark), "key", spread_by="id", **arguments
        )

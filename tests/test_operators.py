"""Tests for the skew-safe operators against brute-force reference implementations."""

import random
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support.results import assert_same_rows, collect_column, with_row_counter
from tillhouse.operators.components import connected_components
from tillhouse.operators.filters import filter_without_pushdown
from tillhouse.operators.grouping import collect_smallest, drop_copies, latest_per_key
from tillhouse.operators.medians import grouped_median
from tillhouse.operators.running import collect_in_chunks, with_running_totals
from tillhouse.plans.explain import get_physical_plan
from tillhouse.sources.tables import create_dataframe


def make_key_value_df(spark, rows):
    return create_dataframe(spark, rows, "key bigint, value bigint")


def test_collect_smallest_keeps_duplicates_and_skips_nulls(spark):
    df = make_key_value_df(
        spark, [(1, 9), (1, 2), (1, 2), (1, 5), (1, None), (None, 4), (3, None)]
    )
    assert_same_rows(
        collect_smallest(df, ["key"], "value", 3, "values"),
        [(1, [2, 2, 5]), (None, [4])],
    )


def test_latest_per_key_breaks_ties_by_secondary_sort_columns(spark):
    df = create_dataframe(
        spark,
        [(1, 5, 1), (1, 5, 2), (1, 4, 9), (2, 0, 0), (2, 0, 0)],
        "key int, time int, id int",
    )
    assert_same_rows(
        latest_per_key(df, ["key"], ["time", "id"]), [(1, 5, 2), (2, 0, 0)]
    )


@pytest.mark.parametrize(
    "pick",
    [
        lambda df: drop_copies(df, "key"),
        lambda df: latest_per_key(df, ["key"], ["id"]),
        lambda df: collect_smallest(df, ["key"], "id", 20, "ids"),
    ],
    ids=["drop_copies", "latest_per_key", "collect_smallest"],
)
def test_window_group_limit_is_applied_before_shuffle(spark, pick):
    plan = get_physical_plan(pick(spark.range(1000).withColumn("key", F.col("id") % 3)))
    _, before_shuffle = plan.split("Exchange hashpartitioning")
    assert "WindowGroupLimit" in before_shuffle


def test_grouped_median_is_exact(spark):
    rng = random.Random(1)
    groups = {None: [3, 10**12], 0: [0] * 50, 1: [15, 16], 2: [-9, 0, 0, 9], 3: [7]}
    for key in range(4, 80):
        scale = 10 ** rng.randrange(10)
        groups[key] = [
            rng.randint(-scale, 3 * scale) for _ in range(rng.randint(1, 40))
        ]
    rows = [
        (key, value) for key, values in groups.items() for value in [*values, None]
    ] + [(99, None)]
    expected = [
        (key, float(statistics.median(values))) for key, values in groups.items()
    ]
    assert_same_rows(
        grouped_median(make_key_value_df(spark, rows), ["key"], "value", "median"),
        expected,
    )


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("within", [[], ["key"]])
def test_running_totals_match_window_function(spark, within):
    rng = random.Random(2)
    df = make_key_value_df(
        spark,
        [
            (rng.choice([1, 1, 1, None, rng.randrange(40)]), value)
            for value in range(-100, 700)
        ],
    )
    window = Window.partitionBy(*within)
    expected = df.select(
        "*",
        F.sum("value").over(window.orderBy(F.desc("value"))),
        F.sum("value").over(window),
    )
    assert_same_rows(
        with_running_totals(df, [F.desc("value")], {"value": F.col("value")}, within),
        expected,
    )


def reference_connected_components(edges) -> set[frozenset]:
    component_by_node = {}
    for src, dst in edges:
        merged = component_by_node.get(src, frozenset([src])) | component_by_node.get(
            dst, frozenset([dst])
        )
        component_by_node.update(dict.fromkeys(merged, merged))
    return {nodes for nodes in component_by_node.values() if len(nodes) > 1}


def test_connected_components_match_reference_on_chain_star_and_random_graphs(spark):
    rng = random.Random(3)
    chain_edges = [(node, node + 1) for node in range(1500)]
    star_edges = [(5000, leaf) for leaf in range(5001, 5500)]
    random_edges = [
        (rng.randrange(-900, -1), rng.randrange(-900, -1)) for _ in range(400)
    ]
    edges = (
        chain_edges
        + star_edges
        + random_edges
        + [(7000, 7000), (7001, 7002), (7002, 7001), (7001, 7002)]
    )

    nodes_by_component = defaultdict(list)
    for node, component in connected_components(
        make_key_value_df(spark, edges)
    ).collect():
        nodes_by_component[component].append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, reference_connected_components(edges))
    )
    assert all(component in nodes for component, nodes in nodes_by_component.items())


def test_connected_components_ignore_self_loops_and_null_endpoints(spark):
    assert connected_components(make_key_value_df(spark, [(1, 1), (2, None)])).isEmpty()


def test_filter_without_pushdown_matches_where_and_evaluates_column_once(spark):
    df = spark.range(30).withColumn(
        "digest", F.when(F.col("id") > 3, F.md5(F.col("id").cast("string")))
    )
    condition = F.col("digest").startswith("c") | F.col("digest").endswith("3")
    assert_same_rows(filter_without_pushdown(df, condition), df.filter(condition))
    assert get_physical_plan(filter_without_pushdown(df, condition)).count("md5") == 1


@pytest.mark.parametrize(
    "value", ["id", "7L"], ids=["different values", "a flood of copies"]
)
def test_hot_key_chunks_preserve_values_and_span_all_partitions(
    spark, many_partitions, value
):
    range_df = spark.range(30_000, numPartitions=16)
    df = range_df.selectExpr(
        "if(id % 3 = 0, -1, id % 500) as key", f"{value} as value", "1 as one"
    )
    chunks_df = collect_in_chunks(df, ["key"], "value", 20, "values", total="one")
    hot_chunks = sorted(
        chunks_df.withColumn("task", F.spark_partition_id())
        .filter("key = -1")
        .collect()
    )
    assert [chunk.chunk_no for chunk in hot_chunks] == list(range(1, 501))
    expected = [row.value for row in df.filter("key = -1").collect()]
    assert [element for chunk in hot_chunks for element in chunk["values"]] == expected
    assert {chunk.one for chunk in hot_chunks} == {10_000}
    assert len({chunk.task for chunk in hot_chunks}) == many_partitions


def test_chunking_evaluates_input_once_and_uses_running_totals_only_for_hot_keys(
    spark, monkeypatch
):
    seen_keys = set()

    def running_totals_spy(df, *args, **kwargs):
        seen_keys.update(collect_column(df.select("key").distinct(), "key"))
        return with_running_totals(df, *args, **kwargs)

    monkeypatch.setattr(
        "tillhouse.operators.running.with_running_totals", running_totals_spy
    )
    df, rows_read = with_row_counter(
        spark.range(30_000).selectExpr(
            "if(id % 3 = 0, -1, id % 5000) as key", "id", "1 as one"
        )
    )
    chunks_df = collect_in_chunks(df, ["key"], "id", 3, "ids", total="one")
    assert sorted(
        row_id for ids in collect_column(chunks_df, "ids") for row_id in ids
    ) == list(range(30_000))
    assert seen_keys == {-1}
    assert rows_read.value == 30_000


@pytest.mark.parametrize("length", [1, 4, 100_000])
def test_chunking_handles_nulls_and_duplicates_for_hot_and_regular_keys(spark, length):
    rng = random.Random(4)
    group_sizes = {(None, "a"): 4000, (0, None): 4000, (0, "a"): 5, (None, None): 8}
    group_sizes |= {
        (key, rng.choice(["a", None])): rng.randint(1, 13) for key in range(1, 200)
    }
    rows, expected = [], []
    for group_key, size in group_sizes.items():
        values, amounts = (
            [rng.choice([None, rng.randrange(9)]) for _ in range(size)]
            for _ in range(2)
        )
        rows += [(*group_key, *pair) for pair in zip(values, amounts)]
        total = None if set(amounts) == {None} else sum(filter(None, amounts))
        sorted_values = sorted(values, key=lambda value: -1 if value is None else value)
        for chunk_no, start in enumerate(range(0, size, length), start=1):
            chunk_values = [
                value
                for value in sorted_values[start : start + length]
                if value is not None
            ]
            expected.append((*group_key, chunk_no, total, chunk_values))
    df = create_dataframe(
        spark, rows, "key bigint, kind string, value bigint, amount bigint"
    )
    assert_same_rows(
        collect_in_chunks(
            df, ["key", "kind"], "value", length, "values", total="amount"
        ),
        expected,
    )


def test_chunking_without_group_keys_treats_input_as_one_group(spark):
    chunks_df = collect_in_chunks(
        spark.range(1000).withColumn("one", F.lit(1)), [], "id", 600, "ids", total="one"
    )
    assert_same_rows(
        chunks_df, [(1, 1000, list(range(600))), (2, 1000, list(range(600, 1000)))]
    )


def test_running_totals_scale_partition_count_with_row_count(spark, monkeypatch):
    monkeypatch.setattr(
        "tillhouse.operators.running._ROWS_PER_TASK", 100, raising=False
    )
    df = make_key_value_df(
        spark, [(value % 3 and value, value) for value in range(3000)]
    )
    totals_df = with_running_totals(df, ["value"], {"rows": F.lit(1)}, within=["key"])
    actual = totals_df.select(
        "value", "running_rows", F.spark_partition_id().alias("task")
    ).collect()
    assert sorted(row[:2] for row in actual) == [
        (value, 1 if value % 3 else value // 3 + 1) for value in range(3000)
    ]
    assert max(Counter(row.task for row in actual).values()) < 750

"""Tests for the synthetic table generator: column rules, distributions and determinism."""

import math

import numpy as np
import pandas as pd
import pytest

from tests.support.results import assert_same_rows, list_data_files, sql_rows
from tillhouse import domains, schemas
from tillhouse.generator import queries
from tillhouse.generator.tables import (
    Sizes,
    Skew,
    practice_customers,
    generate_orders,
    practice_products,
)
from tillhouse.sources.csv import read_csv

SIZES = Sizes(orders=60_000, customers=20_000, products=5000)


@pytest.fixture(scope="module")
def orders(spark) -> pd.DataFrame:
    return generate_orders(spark, SIZES).toArrow().to_pandas(date_as_object=False)


def assert_proportion(mask: pd.Series, probability: float) -> None:
    """Assert that the proportion of true values is within five standard errors of ``probability``."""
    assert abs(mask.mean() - probability) <= 5 * math.sqrt(
        probability * (1 - probability) / len(mask)
    )


def assert_uniform(values: pd.Series, categories) -> None:
    assert set(values) == set(categories)
    for category in categories:
        assert_proportion(values == category, 1 / len(categories))


def test_customers(spark):
    customers = (
        practice_customers(spark, SIZES.customers)
        .toArrow()
        .to_pandas(date_as_object=False)
    )
    assert list(customers.customer_id) == list(range(1, 20_001))
    assert list(customers.loc[99, ["full_name", "email", "segment"]]) == [
        "Customer_100",
        "user100@example.com",
        "VIP",
    ]
    assert customers.segment.value_counts().to_dict() == {
        "Regular": 18_000,
        "Loyal": 1800,
        "VIP": 200,
    }
    days = (customers.signup_date - pd.Timestamp("2018-01-01")).dt.days
    assert_uniform(days // 250, range(10))
    assert_uniform(customers.country, domains.REGIONS)
    assert_uniform(days[customers.country == "NA"] % 5, range(5))


def test_products(spark):
    products = practice_products(spark, SIZES.products).toArrow().to_pandas()
    assert list(products.loc[500, ["product_id", "product_name", "brand"]]) == [
        501,
        "Product_501",
        "Brand_1",
    ]
    assert_uniform(products.category, domains.CATEGORIES)
    assert products.cost.between(5, 205).all()
    assert products.list_price.between(
        1.3 * products.cost - 0.005, 2.2 * products.cost + 0.005
    ).all()
    assert_proportion(
        (products.cost < 105) & (products.list_price < 1.75 * products.cost), 0.25
    )
    assert products.equals(products.round(2))


def test_orders_have_hot_keys_and_a_dominant_region(orders):
    assert orders.customer_id.between(1, SIZES.customers).all()
    assert orders.product_id.between(1, SIZES.products).all()
    hot_customer_share = 0.4 + 0.6 * 1000 / 20_000
    hot_product_share = 0.3 + 0.7 * 25 / 5000
    assert_proportion(orders.customer_id <= 1000, hot_customer_share)
    assert_proportion(orders.product_id <= 25, hot_product_share)
    assert_proportion(
        (orders.customer_id <= 1000) & (orders.product_id <= 25),
        hot_customer_share * hot_product_share,
    )
    assert_proportion(orders.region == "NA", 0.64)
    assert_proportion(orders.region == "MEA", 0.09)


def test_unskewed_order_columns_are_uniformly_distributed(orders):
    assert list(orders.order_id) == list(range(1, SIZES.orders + 1))
    assert orders.notna().all(axis=None)
    assert_uniform(orders.channel, domains.CHANNELS)
    assert_uniform(orders.payment_method, domains.PAYMENT_METHODS)
    assert_uniform(orders.status[orders.channel == "web"], domains.STATUSES)
    assert_uniform(orders.quantity, range(1, 6))
    assert_uniform(
        (orders.order_date - pd.Timestamp("2021-01-01")).dt.days // 100, range(17)
    )
    assert_uniform(
        (orders.order_ts - orders.order_date) / pd.Timedelta(hours=1), range(24)
    )
    assert orders.unit_price.between(5, 505).all()
    assert orders.discount_pct.between(0, 0.3).all()


def test_raw_amount_matches_order_total_to_the_cent(orders):
    assert orders.order_amount_raw.str.fullmatch(r"\$[0-9]+\.[0-9]{1,2}").all()
    expected = orders.quantity * orders.unit_price * (1 - orders.discount_pct)
    assert np.allclose(
        orders.order_amount_raw.str[1:].astype(float), expected, rtol=0, atol=0.0050001
    )


def test_skew_is_configurable(spark):
    skew = Skew(
        hot_customers=1,
        hot_customer_share=0.6,
        dominant_region="EU",
        dominant_region_share=1,
    )
    orders = generate_orders(spark, Sizes(5000, 10**10, 3), skew).toArrow().to_pandas()
    assert_proportion(orders.customer_id == 1, 0.6)
    assert orders.customer_id.max() > 2**32
    assert_uniform(orders.product_id, [1, 2, 3])
    assert set(orders.region) == {"EU"}


def test_rows_depend_on_seed_but_not_on_partitioning(spark):
    sizes = Sizes(300, 50, 50)
    assert (
        generate_orders(spark, sizes, files=1).collect()
        == generate_orders(spark, sizes, files=7).collect()
    )
    assert (
        generate_orders(spark, sizes).collect()
        != generate_orders(spark, sizes, seed=1).collect()
    )


def test_sizes_and_skew_are_validated():
    assert Sizes.at_scale(0.1) == Sizes(2_500_000, 50_000, 5000)
    with pytest.raises(ValueError):
        Sizes(10, 0, 1)
    with pytest.raises(ValueError):
        Skew(hot_product_share=30)


@pytest.mark.parametrize("lake", ["awkward_lake", "empty_lake"])
@pytest.mark.parametrize(
    ("query", "name"),
    [
        (queries.generate_customers, "customers_raw"),
        (queries.generate_products, "products_raw"),
        (queries.generate_skewed_orders, "orders_raw"),
    ],
)
def test_writes_csv_with_one_row_per_distinct_source_id(
    spark, request, tmp_path, lake, query, name
):
    data_dir = request.getfixturevalue(lake)
    schema = schemas.BY_TABLE[name]
    generated = query(spark, data_dir, str(tmp_path))
    assert [(generated.count(),)] == sql_rows(
        data_dir, f"SELECT count(DISTINCT {schema.names[0]}) FROM {name}"
    )
    assert_same_rows(read_csv(spark, str(tmp_path), schema), generated)


def test_orders_are_distributed_evenly_across_files(spark, empty_lake, tmp_path):
    queries.generate_skewed_orders(
        spark, empty_lake, str(tmp_path), Sizes(120, 5, 5), files=12
    )
    assert [
        len(path.read_text().splitlines()) for path in list_data_files(tmp_path)
    ] == [11] * 12


@pytest.mark.parametrize("lake", ["medium_lake", "empty_lake"])
def test_raw_zone_build_matches_config_and_is_idempotent(
    spark, request, tmp_path, lake
):
    data_dir = request.getfixturevalue(lake)
    metrics = queries.build_practice_dataset(spark, data_dir, str(tmp_path)).collect()
    assert (
        queries.build_practice_dataset(spark, data_dir, str(tmp_path)).collect()
        == metrics
    )

    [(count,)] = sql_rows(
        data_dir, "SELECT greatest(count(DISTINCT order_id), 1) FROM orders_raw"
    )
    assert (metrics[0].expected_count, metrics[3].expected_count) == (
        count,
        math.ceil(count / 12_500),
    )
    assert all(expected == actual for _, expected, actual in metrics[:5])
    assert [name for name, *_ in metrics[5:]] == [
        "hot_customer_orders",
        "hot_product_orders",
        "na_orders",
    ]
    for _, expected, actual in metrics[5:]:
        assert (
            abs(actual - expected)
            <= 5 * math.sqrt(expected * (1 - expected / count)) + 1
        )


def test_rejects_more_files_than_orders(spark):
    with pytest.raises(ValueError, match="cannot be spread"):
        generate_orders(spark, Sizes(3, 1, 1), files=4)

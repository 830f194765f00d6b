"""Tests for customer tier clustering, the return model on held-out orders, and the revenue trend forecast."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from tests.support.results import assert_same_rows, collect_column, sql_rows
from tests.support.rows import order, product, table, write_lake
from tillhouse.functions.sql import COMPLETED_ORDERS
from tillhouse.models import queries, returns
from tillhouse.models.tiers import assign_tiers, build_purchase_features
from tillhouse.models.trend import EPOCH_DATE, forecast_revenue
from tillhouse.sources.tables import create_dataframe, read_orders, read_table

FEATURES = ["log_orders", "log_revenue"]


def assert_valid_tiers(points: pd.DataFrame) -> None:
    """Assert that all possible tiers are used, ordered by revenue, with at least 99% of points in the nearest one."""
    centroids = points.groupby("tier")[FEATURES].mean()
    assert list(centroids.index) == list(
        range(min(3, len(points[FEATURES].drop_duplicates())))
    )
    assert centroids.log_revenue.is_monotonic_increasing
    assert (points.groupby(FEATURES).tier.nunique() == 1).all()
    distances = np.linalg.norm(
        points[FEATURES].to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert (
        np.mean(
            distances[np.arange(len(points)), points.tier]
            <= distances.min(axis=1) + 1e-9
        )
        >= 0.99
    )


class TestTiers:
    @pytest.mark.parametrize("lake", ["medium_lake", "awkward_lake"])
    def test_clusters_customers_by_purchase_features(self, spark, request, lake):
        data_dir = request.getfixturevalue(lake)
        tiers = queries.customer_value_clusters(spark, data_dir)
        features_sql = f"""
            SELECT customer_id, ln(1 + count(*)), ln(1 + sum(amount))
            FROM {COMPLETED_ORDERS} WHERE amount > 0 AND customer_id IS NOT NULL GROUP BY ALL"""
        assert_same_rows(tiers.drop("tier"), sql_rows(data_dir, features_sql))
        assert_valid_tiers(tiers.toPandas())

    @pytest.mark.parametrize(
        "points",
        [
            [(1.0, 1.0)] * 5,
            [(1.0, 1.0)] * 5 + [(1.0, 2.0)],
            [(1.0, 1.0)] * 300 + [(1.0, 1.001), (9.0, 20.0)],
        ],
        ids=["one point", "two points", "a crowd and two strays"],
    )
    def test_handles_few_distinct_points(self, spark, points):
        assert_valid_tiers(
            assign_tiers(
                create_dataframe(spark, points, "log_orders double, log_revenue double")
            ).toPandas()
        )

    def test_tiers_are_independent_of_partitioning(self, spark, small_lake):
        features = build_purchase_features(read_orders(spark, small_lake))
        assert_same_rows(assign_tiers(features.repartition(7)), assign_tiers(features))

    def test_empty_input_returns_no_tiers(self, spark, empty_lake):
        assert queries.customer_value_clusters(spark, empty_lake).isEmpty()


class TestReturnModel:
    def test_meets_holdout_auc_and_scores_match_after_reload(
        self, spark, medium_lake, tmp_path
    ):
        result = queries.order_return_model(spark, medium_lake, str(tmp_path))
        scored = result.toPandas()
        num_positive = scored.was_returned.sum()
        num_negative = (~scored.was_returned).sum()
        rank_sum = scored.return_probability.rank()[scored.was_returned].sum()
        assert (rank_sum - num_positive * (num_positive + 1) / 2) / (
            num_positive * num_negative
        ) >= 0.68
        assert scored.return_probability.mean() == pytest.approx(
            scored.was_returned.mean(), abs=0.05
        )

        holdout_df = read_orders(spark, medium_lake).where(
            F.col("order_date") >= returns.SCORING_START
        )
        unlabelled_df = returns.get_labelled_orders(holdout_df).drop(
            "status", "was_returned"
        )
        products = read_table(spark, medium_lake, "products_raw")
        rescored_df = returns.score_orders(
            returns.load_return_model(str(tmp_path)), unlabelled_df, products
        )
        assert_same_rows(rescored_df, result.drop("was_returned"))

    @pytest.mark.parametrize("lake", ["awkward_lake", "empty_lake"])
    def test_scores_every_holdout_order(self, spark, request, lake):
        data_dir = request.getfixturevalue(lake)
        result = queries.order_return_model(spark, data_dir)
        holdout_sql = """
            SELECT DISTINCT order_id, status = 'RETURNED' FROM orders_raw
            WHERE order_date >= '2025-01-01' AND status IN ('COMPLETED', 'RETURNED')"""
        assert_same_rows(
            result.drop("return_probability"), sql_rows(data_dir, holdout_sql)
        )
        assert all(
            0 <= probability <= 1
            for probability in collect_column(result, "return_probability")
        )

    def test_scores_in_session_with_observed_metrics(self, spark):
        spark.range(1).observe(Observation(), F.count("*")).collect()
        orders = table(spark, "orders_raw", [order(1)])
        products = table(spark, "products_raw", [product(1)])
        model = returns.fit_return_model(returns.get_labelled_orders(orders), products)
        [scored] = returns.score_orders(model, orders, products).collect()
        assert 0 < scored.return_probability < 0.5

    def test_holdout_labels_do_not_leak_into_training(self, spark, tmp_path):
        train_rows = [order(order_id) for order_id in range(50)]
        holdout_rows = [
            order(order_id, order_date=date(2025, 1, 1), status="RETURNED")
            for order_id in range(50, 500)
        ]
        data_dir = write_lake(
            tmp_path, orders_raw=train_rows + holdout_rows, products_raw=[product(1)]
        )
        assert (
            max(
                collect_column(
                    queries.order_return_model(spark, data_dir), "return_probability"
                )
            )
            < 0.1
        )


def test_forecast_extrapolates_linearly_and_requires_two_points(spark):
    declining_orders = [
        order(
            day,
            order_date=EPOCH_DATE + timedelta(day),
            order_amount_raw=f"${100 - 5 * day}",
        )
        for day in (2, 3, 10)
    ]
    orders = table(
        spark,
        "orders_raw",
        [*declining_orders, order(99, region="EU", order_date=EPOCH_DATE)],
    )
    expected = [
        ("NA", "web", 3, -5.0, 100.0, EPOCH_DATE + timedelta(38), -90.0),
        ("EU", "web", 1, None, None, EPOCH_DATE + timedelta(28), None),
    ]
    assert_same_rows(forecast_revenue(orders), expected)


def test_assign_tiers_raises_when_not_converged(spark, small_lake, monkeypatch):
    monkeypatch.setattr("tillhouse.models.tiers._MAX_STEPS", 1)
    with pytest.raises(RuntimeError, match="not settled"):
        assign_tiers(build_purchase_features(read_orders(spark, small_lake)))

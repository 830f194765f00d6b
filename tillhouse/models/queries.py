"""Entry points that fit each model to the tables in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.models import returns, tiers, trend
from tillhouse.sources.tables import read_orders, read_table
from tillhouse.workspace import generate_unique_folder_path


def customer_value_clusters(
    spark: SparkSession, data_dir: str, count: int = tiers.TIER_COUNT
) -> DataFrame:
    """Cluster paying customers into ``count`` tiers by order count and revenue."""
    return tiers.assign_tiers(
        tiers.build_purchase_features(read_orders(spark, data_dir)), count
    )


def order_return_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    scoring_start: date = returns.SCORING_START,
) -> DataFrame:
    """Train the return model on orders before ``scoring_start``, save it, and score orders from that date on."""
    orders = read_orders(spark, data_dir)
    products = read_table(spark, data_dir, "products_raw")
    is_training = F.col("order_date") < scoring_start
    model = returns.fit_return_model(
        returns.get_labelled_orders(orders.filter(is_training)), products
    )
    returns.save_return_model(
        spark, model, output or generate_unique_folder_path(spark, "return_model")
    )
    return returns.score_orders(
        model,
        returns.get_labelled_orders(orders.filter(~is_training)),
        products,
        "was_returned",
    )


def revenue_trend_forecast(
    spark: SparkSession, data_dir: str, horizon_days: int = trend.HORIZON_DAYS
) -> DataFrame:
    """Forecast revenue ``horizon_days`` ahead for each region and channel."""
    return trend.forecast_revenue(read_orders(spark, data_dir), horizon_days)

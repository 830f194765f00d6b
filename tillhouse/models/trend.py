"""Revenue forecasting with a linear trend."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import sum_as_dollars
from tillhouse.reports.sales import get_completed_with_amounts

EPOCH_DATE = date(2021, 1, 1)
HORIZON_DAYS = 28


def forecast_revenue(orders: DataFrame, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Fit a least-squares line to daily revenue per region and channel, and extrapolate past its last date.

    Days without revenue are omitted, not treated as zero. A group with one data point gets a null forecast.
    """
    daily_revenue = (
        get_completed_with_amounts(orders.filter(F.col("order_date").isNotNull()))
        .groupBy("region", "channel", "order_date")
        .agg(sum_as_dollars("cents").alias("revenue"))
        .filter(F.col("revenue").isNotNull())
    )
    trends = daily_revenue.groupBy("region", "channel").agg(
        F.count("*").alias("day_count"),
        F.regr_slope("revenue", _day_number("order_date")).alias("slope"),
        F.regr_intercept("revenue", _day_number("order_date")).alias("intercept"),
        F.date_add(F.max("order_date"), horizon_days).alias("forecast_date"),
    )
    forecast = F.col("intercept") + F.col("slope") * _day_number("forecast_date")
    return trends.withColumn("forecast_revenue", forecast)


def _day_number(column: str) -> Column:
    return F.datediff(column, F.lit(EPOCH_DATE))

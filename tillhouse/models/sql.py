"""DuckDB reference query for the revenue trend. Tests compare the Spark job against it."""

from tillhouse.functions.sql import COMPLETED_ORDERS

REVENUE_TREND_FORECAST = f"""
    WITH points AS (
        SELECT region, channel, order_date, order_date - DATE '2021-01-01' AS x,
               CAST(sum(amount) AS DOUBLE) AS y
        FROM {COMPLETED_ORDERS} WHERE amount IS NOT NULL AND order_date IS NOT NULL GROUP BY ALL)
    SELECT region, channel, count(*) AS day_count,
           CASE WHEN count(*) > 1 THEN regr_slope(y, x) END AS slope,
           CASE WHEN count(*) > 1 THEN regr_intercept(y, x) END AS intercept,
           max(order_date) + 28 AS forecast_date, intercept + slope * (max(x) + 28) AS forecast_revenue
    FROM points GROUP BY region, channel"""

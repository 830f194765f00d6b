"""DuckDB reference queries for the skew jobs. Tests compare the Spark job results against these."""

from tillhouse.functions.sql import COMPLETED_ORDERS

KEY_SKEW_PROFILE = " UNION ALL ".join(
    f"""
    SELECT '{column}' AS key_column, (SELECT count(*) - count({column}) FROM orders_raw) AS null_rows,
           count(*) AS key_count, max(n) AS max_rows, median(n) AS median_rows,
           max(n) / median(n) AS skew_ratio, max(n) / sum(n) AS top_key_share
    FROM (SELECT count(*) AS n FROM orders_raw WHERE {column} IS NOT NULL GROUP BY {column})"""
    for column in ("customer_id", "product_id", "region")
)

HOT_KEYS = " UNION ALL ".join(
    f"""
    SELECT '{column}' AS key_column, {column} AS key_value, count(*) AS row_count,
           count(*) / median(count(*)) OVER () AS times_median,
           count(*) / (SELECT count(*) FROM orders_raw) AS row_share
    FROM orders_raw WHERE {column} IS NOT NULL GROUP BY {column} QUALIFY times_median >= 10"""
    for column in ("customer_id", "product_id")
)

HOT_ACCOUNT_IMPACT = f"""
    WITH hot AS (SELECT key_value FROM ({HOT_KEYS}) WHERE key_column = 'customer_id')
    SELECT region, count(*) AS order_count, count(key_value) AS hot_order_count,
           CAST(sum(amount) AS DOUBLE) AS total_revenue,
           CAST(sum(amount) FILTER (key_value IS NULL) AS DOUBLE) AS ordinary_revenue
    FROM {COMPLETED_ORDERS} LEFT JOIN hot ON customer_id = key_value GROUP BY ALL"""

ORDERS_WITH_CUSTOMER_DETAILS = """
    SELECT order_id, customer_id, order_date, full_name, country, segment
    FROM orders_raw JOIN customers_raw USING (customer_id)"""

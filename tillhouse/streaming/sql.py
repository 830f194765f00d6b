"""DuckDB reference queries that tests compare with the streaming tables after all input has been processed."""

from tillhouse.corrections.sql import LATEST_UPDATES
from tillhouse.functions.sql import COMPLETED_ORDERS

CUSTOMER_REVENUE = f"""
    SELECT customer_id, count(*) AS order_count, CAST(sum(amount) AS DOUBLE) AS customer_revenue,
           max(order_ts) AS last_order_ts
    FROM (SELECT DISTINCT ON (order_id) * FROM {COMPLETED_ORDERS})
    WHERE customer_id IS NOT NULL GROUP BY customer_id"""

WEEKLY_BURSTS = """
    SELECT customer_id, CAST(date_trunc('week', order_ts) AS DATE) AS week_start, count(*) AS order_rows,
           min(order_ts) AS first_ts, max(order_ts) AS last_ts
    FROM orders_raw WHERE customer_id IS NOT NULL AND order_ts IS NOT NULL
    GROUP BY ALL HAVING count(*) >= 5"""

LATEST_ORDER_STATE = f"""
    SELECT order_id, update_id, received_at, status, order_amount_raw FROM ({LATEST_UPDATES})"""

"""DuckDB reference queries for the data quality jobs. Tests compare the Spark results against these."""

from tillhouse.functions.sql import AMOUNT, COMPLETED_ORDERS, EXACT_AMOUNT
from tillhouse.schemas import ORDERS

TABLE_ROW_COUNTS = """
    SELECT 'orders_raw' AS table_name, count(*) AS row_count, count(DISTINCT order_id) AS distinct_ids
    FROM orders_raw
    UNION ALL SELECT 'customers_raw', count(*), count(DISTINCT customer_id) FROM customers_raw
    UNION ALL SELECT 'products_raw', count(*), count(DISTINCT product_id) FROM products_raw"""

ORDER_COLUMN_PROFILE = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count(*) AS row_count, count({name}) AS filled_rows,
           count(DISTINCT {name}) AS distinct_values,
           (SELECT coalesce(max(n), 0) FROM (SELECT count({name}) AS n FROM orders_raw GROUP BY {name}))
               AS top_value_rows
    FROM orders_raw""" for name in ORDERS.names)

FIRST_ORDERS = "SELECT * FROM orders_raw ORDER BY order_id LIMIT 20"

AMOUNT_PARSE_AUDIT = f"""
    SELECT region, status, count(*) AS row_count, count(amount) AS parsed_rows,
           count(*) FILTER (coalesce(order_amount_raw, '') = '') AS missing_rows,
           row_count - parsed_rows - missing_rows AS rejected_rows,
           count(*) FILTER (amount < 0) AS negative_rows, CAST(sum(amount) AS DOUBLE) AS parsed_total
    FROM (SELECT *, {EXACT_AMOUNT} AS amount FROM orders_raw) GROUP BY region, status"""

AMOUNT_MISMATCHES = f"""
    SELECT DISTINCT order_id, {AMOUNT} AS stated_amount,
           quantity * unit_price * (1 - discount_pct) AS expected_amount
    FROM orders_raw
    WHERE isfinite(expected_amount) AND round(abs(stated_amount - expected_amount), 6) > 0.01"""

RULE_VIOLATIONS = f"""
    WITH checks AS (
        SELECT DISTINCT order_id,
               customer_id IS NOT NULL AS missing_customer,
               product_id IS NOT NULL AS missing_product,
               CAST(order_ts AS DATE) = order_date AS bad_time,
               region IN ('NA', 'EU', 'APAC', 'LATAM', 'MEA') AS bad_region,
               channel IN ('web', 'mobile_app', 'marketplace', 'store') AS bad_channel,
               status IN ('COMPLETED', 'CANCELLED', 'RETURNED', 'PENDING') AS bad_status,
               quantity BETWEEN 1 AND 5 AS bad_quantity,
               unit_price BETWEEN 5 AND 505 AS bad_price,
               discount_pct BETWEEN 0 AND 0.3 AS bad_discount,
               {AMOUNT} >= 0 AS bad_amount
        FROM orders_raw)
    SELECT order_id, rule_name
    FROM checks UNPIVOT INCLUDE NULLS (holds FOR rule_name IN (COLUMNS(* EXCLUDE (order_id))))
    WHERE holds IS NOT TRUE"""

DISTINCT_ORDERS = """
    SELECT DISTINCT ON (order_id) *, count(*) OVER (PARTITION BY order_id) AS copies FROM orders_raw"""

JOIN_LOSS_AUDIT = f"""
    WITH matched AS (
        SELECT *,
               (SELECT count(*) FROM customers_raw c WHERE c.customer_id = o.customer_id) AS customer_rows,
               (SELECT count(*) FROM products_raw p WHERE p.product_id = o.product_id) AS product_rows
        FROM {COMPLETED_ORDERS} o)
    SELECT CASE WHEN customer_id IS NULL THEN 'null_key'
                ELSE ['unknown', 'single', 'multiple'][least(customer_rows, 2) + 1] END AS customer_match,
           CASE WHEN product_id IS NULL THEN 'null_key'
                ELSE ['unknown', 'single', 'multiple'][least(product_rows, 2) + 1] END AS product_match,
           count(*) AS order_rows, CAST(sum(customer_rows * product_rows) AS BIGINT) AS joined_rows,
           CAST(sum(amount) AS DOUBLE) AS revenue
    FROM matched GROUP BY ALL"""

CUSTOMER_KEY_CONFLICTS = """
    SELECT customer_id, count(*) AS row_count,
           count(DISTINCT (full_name, email, country, signup_date, segment)) AS version_count,
           count(DISTINCT [segment]) AS segment_count,
           (SELECT count(*) FROM orders_raw o WHERE o.customer_id = c.customer_id) AS order_rows,
           (SELECT count(*) FROM orders_raw o WHERE o.customer_id = c.customer_id) * (count(*) - 1)
               AS extra_joined_rows
    FROM customers_raw c GROUP BY customer_id HAVING count(*) > 1"""

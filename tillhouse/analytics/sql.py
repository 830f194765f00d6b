"""DuckDB reference SQL for the analytics queries, used in tests to validate the Spark results."""

import string

from tillhouse.functions.sql import COMPLETED_ORDERS
from tillhouse.reports.sql import WITH_JOINED

MONTHLY_REVENUE = f"""
    SELECT CAST(date_trunc('month', order_date) AS DATE) AS month_start, region, count(*) AS order_count,
           CAST(sum(amount) AS DOUBLE) AS total_revenue
    FROM {COMPLETED_ORDERS} GROUP BY ALL ORDER BY month_start NULLS LAST, region NULLS LAST"""

REVENUE_SUBTOTALS = f"""{WITH_JOINED}
    SELECT CAST(3 - grouping(region) - grouping(category) - grouping(channel) AS INTEGER) AS depth,
           region, category, channel, CAST(sum(amount) AS DOUBLE) AS total_revenue, count(*) AS order_count,
           count(DISTINCT customer_id) AS distinct_customers
    FROM joined GROUP BY ROLLUP (region, category, channel) HAVING count(*) > 0"""

SEGMENT_CATEGORY_REVENUE = f"""{WITH_JOINED}
    SELECT segment, category, count(*) AS order_count, count(DISTINCT customer_id) AS distinct_customers,
           CAST(sum(amount) AS DOUBLE) AS revenue, revenue / count(amount) AS avg_order_value,
           CASE WHEN sum(sum(amount)) OVER segments > 0.005
                THEN revenue / CAST(sum(sum(amount)) OVER segments AS DOUBLE) END AS segment_share
    FROM joined GROUP BY segment, category WINDOW segments AS (PARTITION BY segment)"""

ROLLING_REGION_REVENUE = f"""
    SELECT region, order_date, CAST(sum(amount) AS DOUBLE) AS day_revenue,
           CAST(sum(sum(amount)) OVER week AS DOUBLE) AS revenue_7d,
           CAST(sum(count(*)) OVER week AS BIGINT) AS orders_7d
    FROM {COMPLETED_ORDERS} WHERE order_date IS NOT NULL GROUP BY region, order_date
    WINDOW week AS (PARTITION BY region ORDER BY order_date RANGE INTERVAL 6 DAYS PRECEDING)"""

STATUS_RATES = """
    SELECT channel, payment_method, count(*) AS order_count,
           count(*) FILTER (status = 'COMPLETED') AS completed_rows,
           count(*) FILTER (status = 'CANCELLED') AS cancelled_rows,
           count(*) FILTER (status = 'RETURNED') AS returned_rows,
           count(*) FILTER (status = 'PENDING') AS pending_rows,
           order_count - completed_rows - cancelled_rows - returned_rows - pending_rows AS other_rows,
           completed_rows / order_count AS completed_share
    FROM orders_raw GROUP BY channel, payment_method"""

CATEGORY_MARGIN = f"""
    SELECT category, brand, count(*) AS order_count, CAST(sum(quantity) AS BIGINT) AS units,
           CAST(sum(amount) AS DOUBLE) AS revenue, CAST(sum(quantity * unit_cost) AS DOUBLE) AS total_cost,
           CAST(round(sum(amount) - sum(quantity * unit_cost), 2) AS DOUBLE) AS margin
    FROM {COMPLETED_ORDERS}
    JOIN (SELECT *, TRY_CAST(cost AS DECIMAL(24, 6)) AS unit_cost FROM products_raw) USING (product_id)
    WHERE amount IS NOT NULL AND quantity IS NOT NULL AND isfinite(cost) GROUP BY ALL"""

TOP_PRODUCTS_PER_CATEGORY = f"""
    SELECT category,
           CAST(row_number() OVER (PARTITION BY category ORDER BY count(*) DESC, product_id) AS INTEGER)
               AS rank_no,
           product_id, product_name, count(*) AS order_count, CAST(sum(amount) AS DOUBLE) AS revenue
    FROM {COMPLETED_ORDERS} JOIN products_raw USING (product_id)
    GROUP BY category, product_id, product_name QUALIFY rank_no <= 10"""

REVENUE_CONCENTRATION = f"""
    WITH revenues AS (
        SELECT customer_id, CAST(round(sum(amount), 2) * 100 AS HUGEINT) AS cents
        FROM {COMPLETED_ORDERS} WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING cents > 0)
    SELECT customer_id, cents / 100 AS customer_revenue, row_number() OVER ranking AS rank_no,
           sum(cents) OVER ranking / sum(cents) OVER () AS cumulative_share
    FROM revenues WINDOW ranking AS (ORDER BY cents DESC, customer_id)"""

COHORT_ACTIVITY = """
    WITH members AS (
        SELECT customer_id, CAST(date_trunc('month', min(signup_date)) AS DATE) AS cohort_month
        FROM customers_raw WHERE signup_date IS NOT NULL GROUP BY customer_id),
    sizes AS (SELECT cohort_month, count(*) AS members FROM members GROUP BY ALL)
    SELECT cohort_month, CAST(date_diff('month', cohort_month, order_date) AS INTEGER) AS month_offset,
           count(*) AS order_count, count(DISTINCT customer_id) AS active_customers,
           min(sizes.members) AS cohort_size, active_customers / cohort_size AS active_share
    FROM orders_raw JOIN members USING (customer_id) JOIN sizes USING (cohort_month)
    WHERE status = 'COMPLETED' AND order_date IS NOT NULL GROUP BY cohort_month, month_offset"""

LINKED_ACCOUNTS = f"""
    WITH RECURSIVE users AS (
        SELECT customer_id,
               translate(trim(email, ' '), '{string.ascii_uppercase}', '{string.ascii_lowercase}') AS address
        FROM customers_raw WHERE trim(email, ' ') <> ''),
    spokes AS (SELECT customer_id AS a, min(customer_id) OVER (PARTITION BY address) AS b FROM users),
    links AS (SELECT a, b FROM spokes UNION SELECT b, a FROM spokes),
    reached(customer_id, origin) AS (
        SELECT customer_id, customer_id FROM customers_raw
        UNION
        SELECT b, origin FROM reached JOIN links ON customer_id = a WHERE origin < b)
    SELECT customer_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
    FROM reached GROUP BY customer_id"""

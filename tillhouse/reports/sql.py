"""DuckDB reference queries for the gold reports. Tests compare the Spark job results against these."""

from tillhouse.functions.sql import AMOUNT, EXACT_AMOUNT

_CLEANED_ORDERS = f"""
    SELECT order_id, concat_ws('-', nullif(region, ''), order_id) AS order_key, customer_id, product_id,
           order_date, nullif(region, '') AS region, nullif(channel, '') AS channel,
           {AMOUNT} AS order_amount, {EXACT_AMOUNT} AS amount
    FROM counted_orders WHERE status = 'COMPLETED'"""

# CTEs that clean and join counted_orders, which must be defined by a preceding CTE.
JOINED_CTES = f"""
    cleaned AS ({_CLEANED_ORDERS}),
    joined AS (
        SELECT cleaned.*, nullif(segment, '') AS segment, nullif(country, '') AS country,
               nullif(category, '') AS category
        FROM cleaned JOIN customers_raw USING (customer_id) JOIN products_raw USING (product_id))"""

WITH_JOINED = f"WITH counted_orders AS (SELECT * FROM orders_raw), {JOINED_CTES}"

SUMMARY_COLUMNS = """
    order_date, region, category, channel, CAST(sum(amount) AS DOUBLE) AS total_revenue,
    count(*) AS order_count, count(DISTINCT customer_id) AS distinct_customers"""

CLEAN_COMPLETED_ORDERS = f"{WITH_JOINED} SELECT * EXCLUDE (amount) FROM cleaned"

ENRICHED_ORDERS = f"{WITH_JOINED} SELECT * EXCLUDE (amount) FROM joined"

DAILY_SUMMARY = f"{WITH_JOINED} SELECT {SUMMARY_COLUMNS} FROM joined GROUP BY ALL"

VIP_DAILY_SUMMARY = f"{WITH_JOINED} SELECT {SUMMARY_COLUMNS} FROM joined WHERE segment = 'VIP' GROUP BY ALL"

NA_DAILY_SUMMARY = f"{WITH_JOINED} SELECT {SUMMARY_COLUMNS} FROM joined WHERE region = 'NA' GROUP BY ALL"

TOP_CUSTOMERS = f"""{WITH_JOINED}
    SELECT customer_id, segment, CAST(sum(amount) AS DOUBLE) AS customer_revenue,
           list(order_id ORDER BY order_id)[1:20] AS sample_order_ids
    FROM joined GROUP BY ALL ORDER BY customer_revenue DESC NULLS LAST, customer_id"""

TOP_CUSTOMERS_ALL_ORDERS = f"""{WITH_JOINED}
    SELECT customer_id, segment, CAST(sum(amount) AS DOUBLE) AS customer_revenue,
           list(order_id ORDER BY order_id) AS all_order_ids
    FROM joined GROUP BY ALL ORDER BY customer_revenue DESC NULLS LAST, customer_id"""

CUSTOMER_ORDER_ID_CHUNKS = f"""{WITH_JOINED},
    numbered AS (
        SELECT *, (row_number() OVER (PARTITION BY customer_id, segment ORDER BY order_id) + 19) // 20 AS chunk_no,
               CAST(sum(amount) OVER (PARTITION BY customer_id, segment) AS DOUBLE) AS customer_revenue
        FROM joined)
    SELECT customer_id, segment, chunk_no, customer_revenue, list(order_id ORDER BY order_id) AS order_ids
    FROM numbered GROUP BY ALL"""

TOP_FIVE_CUSTOMERS = f"""{WITH_JOINED}
    SELECT CAST(row_number() OVER (
               ORDER BY round(sum(amount), 2) DESC NULLS LAST, customer_id, segment NULLS LAST
           ) AS INTEGER) AS rank_no,
           customer_id, segment, CAST(sum(amount) AS DOUBLE) AS customer_revenue
    FROM joined GROUP BY customer_id, segment ORDER BY rank_no LIMIT 5"""

CUSTOMER_ORDER_ROWS = f"{WITH_JOINED} SELECT customer_id, order_id FROM joined"

REPORT_EQUIVALENCE = f"""{WITH_JOINED},
    sizes AS (
        SELECT 'daily_summary' AS report_name, count(*) AS row_count
        FROM (SELECT DISTINCT order_date, region, category, channel FROM joined)
        UNION ALL
        SELECT 'top_customers', count(*) FROM (SELECT DISTINCT customer_id, segment FROM joined))
    SELECT report_name, row_count AS baseline_rows, row_count AS tuned_rows,
           CAST(0 AS BIGINT) AS differing_rows
    FROM sizes"""

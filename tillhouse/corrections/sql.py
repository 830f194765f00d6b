"""DuckDB reference queries that tests use to verify the Spark correction jobs."""

from tillhouse.functions.sql import EXACT_AMOUNT
from tillhouse.reports.sql import JOINED_CTES, SUMMARY_COLUMNS

LATEST_UPDATES = """
    SELECT * FROM order_updates
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY received_at DESC, update_id DESC) = 1"""

_WITH_MERGED = f"""
    WITH stored AS (SELECT DISTINCT ON (order_id) * FROM orders_raw),
    newest AS ({LATEST_UPDATES}),
    merged AS (
        SELECT *, 'kept' AS merge_action FROM stored ANTI JOIN newest USING (order_id)
        UNION ALL
        SELECT * EXCLUDE (update_id, received_at),
               CASE WHEN order_id IN (SELECT order_id FROM stored) THEN 'updated' ELSE 'inserted' END
        FROM newest)"""

MERGED_ORDERS = f"{_WITH_MERGED} SELECT * FROM merged"

CURRENT_DAILY_SUMMARY = f"""{_WITH_MERGED}, counted_orders AS (SELECT * FROM merged), {JOINED_CTES}
    SELECT {SUMMARY_COLUMNS} FROM joined GROUP BY ALL"""

RESTATED_FIGURES = f"""{_WITH_MERGED},
    sides AS (
        SELECT true AS is_before, order_date, region, {EXACT_AMOUNT} AS amount
        FROM stored WHERE status = 'COMPLETED'
        UNION ALL
        SELECT false, order_date, region, {EXACT_AMOUNT} FROM merged WHERE status = 'COMPLETED'),
    figures AS (
        SELECT order_date, region,
               count(*) FILTER (is_before) AS orders_before, count(*) FILTER (NOT is_before) AS orders_after,
               coalesce(sum(amount) FILTER (is_before), 0) AS amount_before,
               coalesce(sum(amount) FILTER (NOT is_before), 0) AS amount_after
        FROM sides GROUP BY ALL)
    SELECT order_date, region,
           CASE WHEN orders_before = 0 THEN 'added' WHEN orders_after = 0 THEN 'removed'
                ELSE 'changed' END AS change_kind,
           orders_before, orders_after,
           CAST(amount_before AS DOUBLE) AS revenue_before, CAST(amount_after AS DOUBLE) AS revenue_after
    FROM figures WHERE orders_before <> orders_after OR abs(amount_after - amount_before) > 0.005"""

STATUS_TRANSITIONS = f"""{_WITH_MERGED}
    SELECT stored.status AS old_status, newest.status AS new_status, count(DISTINCT order_id) AS order_count,
           count(DISTINCT order_updates.update_id) AS update_count
    FROM stored JOIN newest USING (order_id) JOIN order_updates USING (order_id) GROUP BY ALL"""

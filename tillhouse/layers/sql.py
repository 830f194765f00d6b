"""DuckDB reference queries for the bronze-to-gold job. Tests compare the Spark results against these."""

from tillhouse.corrections.sql import MERGED_ORDERS
from tillhouse.landing.sql import LAST_LANDED_ORDERS
from tillhouse.reports.sql import JOINED_CTES, SUMMARY_COLUMNS

SILVER_ORDERS = f"""
    WITH known AS ({MERGED_ORDERS}), landed AS ({LAST_LANDED_ORDERS})
    SELECT * EXCLUDE (merge_action) FROM known
    UNION ALL
    SELECT * FROM landed ANTI JOIN known USING (order_id)"""

SUMMARY_OF_ALL_DELIVERIES = f"""WITH counted_orders AS ({SILVER_ORDERS}), {JOINED_CTES}
    SELECT {SUMMARY_COLUMNS} FROM joined GROUP BY ALL"""

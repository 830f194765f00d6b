"""DuckDB reference queries for the storage layout jobs. Tests compare the Spark results against these."""

_DATA_FILES = """(
    SELECT file_path, regexp_replace(file_path, '/?[^/]*$', '') AS folder, size_bytes
    FROM lake_files WHERE NOT regexp_matches(file_path, '(^|/)[_.][^/]*$'))"""

FOLDER_AUDIT = f"""
    SELECT folder, count(*) AS file_count, CAST(sum(size_bytes) AS BIGINT) AS total_bytes,
           median(size_bytes) AS median_bytes, max(size_bytes) AS largest_bytes,
           count(*) FILTER (size_bytes < 128 * 1048576) AS small_files,
           count(*) FILTER (size_bytes > 512 * 1048576) AS oversized_files,
           small_files / file_count AS small_share
    FROM {_DATA_FILES} GROUP BY folder"""

COMPACTION_PLAN = f"""
    SELECT file_path, folder, size_bytes,
           CAST(least((sum(size_bytes) OVER (folders ORDER BY file_path) - size_bytes) // (256 * 1048576),
                      greatest(sum(size_bytes) OVER folders // (256 * 1048576) - 1, 0)) AS BIGINT) AS group_no
    FROM {_DATA_FILES} WHERE size_bytes < 128 * 1048576
    WINDOW folders AS (PARTITION BY folder) QUALIFY count(*) OVER folders > 1"""

ORDERS_PER_REGION = """
    SELECT nullif(region, '') AS region, count(*) AS row_count, count(DISTINCT order_id) AS distinct_orders,
           min(order_date) AS first_date, max(order_date) AS last_date
    FROM orders_raw GROUP BY ALL"""

ORDERS_IN_DATE_ORDER = """
    SELECT row_number() OVER (ORDER BY order_date NULLS LAST, order_id) AS row_no, order_id, order_date
    FROM orders_raw"""

ORDER_Z_VALUES = """
    WITH cells AS (
        SELECT order_id, customer_id, order_date,
               CASE WHEN customer_id IS NULL THEN 1023
                    ELSE 1024 * (dense_rank() OVER (ORDER BY customer_id NULLS LAST) - 1)
                         // (SELECT count(DISTINCT customer_id) FROM orders_raw) END AS customer_cell,
               CASE WHEN order_date IS NULL THEN 1023
                    ELSE 1024 * (dense_rank() OVER (ORDER BY order_date NULLS LAST) - 1)
                         // (SELECT count(DISTINCT order_date) FROM orders_raw) END AS date_cell
        FROM orders_raw)
    SELECT order_id, customer_id, order_date,
           CAST(list_sum([(((date_cell >> i) & 1) << (2 * i)) + (((customer_cell >> i) & 1) << (2 * i + 1))
                          FOR i IN range(10)]) AS BIGINT) AS z_value
    FROM cells"""

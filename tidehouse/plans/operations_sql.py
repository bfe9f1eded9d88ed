"""DuckDB reference queries for the plans that span all sources."""

from tidehouse.plans.common_sql import NUMBERED_ORDERS_CTE, valid_day

_STATUS_CTE = """stored AS (
    SELECT 'order_table' AS table_name, modified_time AS day, etl_date FROM ods_order
    UNION ALL SELECT 'coupon_use', greatest(get_time, used_time, pay_time), etl_date FROM ods_coupon_use
    UNION ALL SELECT source_table, modified_time, etl_date FROM ods_order123
    WHERE source_table IN ('order1_table', 'order2_table', 'order3_table')
), tables AS (
    SELECT unnest(['order_table', 'order1_table', 'order2_table', 'order3_table', 'coupon_use']) AS table_name
), status AS (
    SELECT table_name, max(day) AS watermark, max(etl_date) AS last_etl_date, count(etl_date) AS row_count
    FROM tables LEFT JOIN stored USING (table_name) GROUP BY table_name
)"""

HIGH_WATERMARKS = f"WITH {_STATUS_CTE} SELECT * FROM status"

NIGHTLY_LOAD_RUN = f"""
WITH {NUMBERED_ORDERS_CTE}, {_STATUS_CTE}, offered AS (
    SELECT 'order_table' AS source, modified_time AS day FROM order_table
    UNION ALL SELECT 'coupon_use', greatest(get_time, used_time, pay_time) FROM coupon_use
    UNION ALL SELECT source_table, modified_time FROM numbered_orders
)
SELECT table_name, '20241118' AS etl_date, watermark AS watermark_before,
    coalesce(max(day), watermark) AS watermark_after,
    count(day) AS rows_loaded, row_count + count(day) AS rows_after
FROM status LEFT JOIN offered
    ON source = table_name AND day <= '20241118' AND coalesce(day > watermark, true)
GROUP BY table_name, watermark, row_count
"""

LOAD_GAP_REPORT = f"""
WITH {_STATUS_CTE}, loads AS (
    SELECT DISTINCT table_name, try_strptime(etl_date, '%Y%m%d')::DATE AS day FROM stored
    WHERE {valid_day("etl_date")} AND etl_date <= '20241118'
), linked AS (
    SELECT *, lead(day, 1, DATE '2024-11-19') OVER (PARTITION BY table_name ORDER BY day) AS next_day FROM loads
)
SELECT table_name, strftime(day + 1, '%Y%m%d') AS first_missing, strftime(next_day - 1, '%Y%m%d') AS last_missing,
    (next_day - day - 1)::INTEGER AS missing_days
FROM linked WHERE missing_days > 0
"""

SOURCE_DAY_PROFILE = f"""
WITH {NUMBERED_ORDERS_CTE}, day_columns(table_name, column_name) AS (
    SELECT unnest(['order_table', 'order1_table', 'order2_table', 'order3_table']), 'modified_time'
    UNION ALL SELECT 'coupon_use', unnest(['get_time', 'used_time', 'pay_time'])
), days(table_name, column_name, id, day) AS (
    SELECT 'order_table', 'modified_time', id, modified_time FROM order_table
    UNION ALL SELECT source_table, 'modified_time', id, modified_time FROM numbered_orders
    UNION ALL SELECT 'coupon_use', 'get_time', id, get_time FROM coupon_use
    UNION ALL SELECT 'coupon_use', 'used_time', id, used_time FROM coupon_use
    UNION ALL SELECT 'coupon_use', 'pay_time', id, pay_time FROM coupon_use
), judged AS (SELECT *, {valid_day("day")} AS valid FROM days)
SELECT table_name, column_name, count(id) AS row_count,
    count(id) FILTER (coalesce(day, '') = '') AS missing_rows,
    count(id) FILTER (day <> '' AND NOT valid) AS malformed_rows,
    count(id) FILTER (valid AND day > '20241119') AS future_rows,
    min(day) FILTER (valid AND day <= '20241119') AS first_day,
    max(day) FILTER (valid AND day <= '20241119') AS last_day,
    max(day) AS text_max
FROM day_columns LEFT JOIN judged USING (table_name, column_name)
GROUP BY table_name, column_name
"""

WAREHOUSE_ROLLBACK = """
WITH stored AS (
    SELECT 'order_table' AS table_name, modified_time AS day, etl_date FROM ods_order
    UNION ALL SELECT source_table, modified_time, etl_date FROM ods_order123
    WHERE source_table IN ('order1_table', 'order2_table', 'order3_table')
    UNION ALL SELECT 'coupon_use', greatest(get_time, used_time, pay_time), etl_date FROM ods_coupon_use
), tables AS (
    SELECT unnest(['order_table', 'order1_table', 'order2_table', 'order3_table', 'coupon_use']) AS table_name
)
SELECT table_name, count(DISTINCT etl_date) FILTER (etl_date > '20241110') AS partitions_removed,
    count(*) FILTER (etl_date > '20241110') AS rows_removed, count(*) FILTER (etl_date <= '20241110') AS rows_after,
    max(day) AS watermark_before, max(day) FILTER (etl_date <= '20241110') AS watermark_after
FROM tables LEFT JOIN stored USING (table_name) GROUP BY table_name
"""

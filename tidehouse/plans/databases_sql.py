"""DuckDB reference queries for the database plans."""

ORDER_DATABASE_LOAD_CYCLE = """
WITH first_load AS (SELECT *, '20241117' AS etl_date FROM order_table WHERE modified_time < '20241117')
SELECT * FROM first_load
UNION ALL
SELECT *, '20241118' FROM order_table
WHERE coalesce(modified_time > (SELECT max(modified_time) FROM first_load), modified_time IS NOT NULL)
"""

ORDER_DATABASE_EXTRACT = "SELECT * FROM order_table"

ORDER_DATABASE_APPEND = "SELECT * FROM order_table UNION ALL SELECT * FROM order1_table"

COUPON_DATABASE_OVERWRITE = "SELECT * FROM coupon_use"

"""DuckDB reference queries for the order plans."""

from tidehouse.plans.common_sql import NUMBERED_ORDERS_CTE, valid_day

_ABOVE_WATERMARK = "coalesce(modified_time > (SELECT max(modified_time) FROM ods_order), modified_time IS NOT NULL)"
_IS_LATEST_PER_ID = "row_number() OVER (PARTITION BY id ORDER BY modified_time DESC NULLS LAST, name DESC NULLS LAST) = 1"

ORDER_INITIAL_LOAD = """
SELECT *, '20241117' AS etl_date FROM order_table WHERE modified_time < '20241117'
"""

ORDER_INCREMENTAL_LOAD = f"""
SELECT * FROM ods_order
UNION ALL SELECT *, '20241118' FROM order_table WHERE {_ABOVE_WATERMARK}
"""

ORDER_TABLES_INITIAL_LOAD = f"""
WITH {NUMBERED_ORDERS_CTE}
SELECT *, '20241110' AS etl_date FROM numbered_orders WHERE modified_time < '20241110'
"""

ORDER_TABLES_INCREMENTAL_LOAD = f"""
WITH {NUMBERED_ORDERS_CTE}, marks AS (
    SELECT source_table, max(modified_time) AS watermark FROM ods_order123
    WHERE regexp_full_match(modified_time, ' *[0-9]{{1,18}} *') GROUP BY source_table
)
SELECT source_table, id, name, modified_time, etl_date FROM ods_order123
WHERE source_table IN ('order1_table', 'order2_table', 'order3_table')
UNION ALL
SELECT source_table, id, name, modified_time, '20241119'
FROM numbered_orders LEFT JOIN marks USING (source_table)
WHERE regexp_full_match(modified_time, ' *[0-9]{{1,18}} *')
  AND (watermark IS NULL OR try_cast(modified_time AS BIGINT) > try_cast(watermark AS BIGINT))
"""

ORDER_VALIDATED_LOAD = f"""
WITH mark AS (
    SELECT max(modified_time) FROM ods_order WHERE {valid_day("modified_time")} AND modified_time < '20241119'
), judged AS (
    SELECT *, '20241118' AS etl_date, CASE
        WHEN coalesce(modified_time, '') = '' THEN 'missing_day'
        WHEN NOT {valid_day("modified_time")} THEN 'malformed_day'
        WHEN modified_time > '20241119' THEN 'future_day'
        WHEN modified_time < '20241119' AND modified_time > coalesce((FROM mark), '') THEN 'loaded'
    END AS outcome
    FROM order_table
)
SELECT * FROM judged WHERE outcome IS NOT NULL
"""

ORDER_LOOKBACK_LOAD = """
SELECT *, '20241118' AS etl_date FROM (
    SELECT * FROM order_table WHERE modified_time BETWEEN '20241112' AND '20241118'
    EXCEPT ALL SELECT id, name, modified_time FROM ods_order
)
"""

ORDER_DAILY_BACKFILL = """
WITH runs AS (SELECT range::VARCHAR AS day FROM range(20241110, 20241119))
SELECT *, (SELECT min(day) FROM runs WHERE day >= modified_time) AS etl_date
FROM order_table WHERE modified_time <= '20241118'
"""

ORDER_LOAD_RECONCILIATION = f"""
WITH stored AS (SELECT id, name, modified_time FROM ods_order), tagged AS (
    SELECT modified_time, 'source' AS kind FROM order_table
    UNION ALL SELECT modified_time, 'warehouse' FROM stored
    UNION ALL SELECT modified_time, 'missing' FROM (FROM order_table EXCEPT ALL FROM stored)
    UNION ALL SELECT modified_time, 'surplus' FROM (FROM stored EXCEPT ALL FROM order_table)
)
SELECT modified_time,
    count(*) FILTER (kind = 'source') AS source_rows,
    count(*) FILTER (kind = 'warehouse') AS warehouse_rows,
    count(*) FILTER (kind = 'missing') AS missing_rows,
    count(*) FILTER (kind = 'surplus') AS surplus_rows,
    {_ABOVE_WATERMARK} AS pending
FROM tagged GROUP BY modified_time
"""

ORDER_CURRENT_UPSERT = f"""
WITH increment AS (
    SELECT * FROM order_table WHERE {_ABOVE_WATERMARK} AND modified_time <= '20241118' QUALIFY {_IS_LATEST_PER_ID}
)
SELECT *, CASE WHEN id IN (SELECT id FROM ods_order) THEN 'updated' ELSE 'inserted' END AS action
FROM increment
UNION ALL
SELECT id, name, modified_time, 'kept' FROM ods_order
WHERE id NOT IN (SELECT id FROM increment) QUALIFY {_IS_LATEST_PER_ID}
"""

ORDER_VERSION_HISTORY = f"""
SELECT id, modified_time AS valid_from, lead(modified_time) OVER by_day AS valid_to,
    (row_number() OVER by_day)::INTEGER AS version_no, max(name) AS name
FROM (SELECT id, name, modified_time FROM ods_order UNION ALL FROM order_table)
WHERE {valid_day("modified_time")}
GROUP BY id, modified_time
WINDOW by_day AS (PARTITION BY id ORDER BY modified_time)
"""

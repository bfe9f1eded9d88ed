"""DuckDB reference queries for the coupon plans."""

from tidehouse.plans.common_sql import valid_day

_WATERMARK = "(SELECT greatest(max(get_time), max(used_time), max(pay_time)) FROM ods_coupon_use)"
_ALL_DAYS_IN_RANGE = """get_time BETWEEN low AND high
    AND used_time BETWEEN low AND high AND pay_time BETWEEN low AND high"""

COUPON_INITIAL_LOAD = """
SELECT *, '20241110' AS etl_date FROM coupon_use
WHERE get_time < '20241110' AND used_time < '20241110' AND pay_time < '20241110'
"""

COUPON_INCREMENTAL_LOAD = f"""
WITH bounds AS (SELECT coalesce({_WATERMARK}, '') AS low, '20241118' AS high)
SELECT * FROM ods_coupon_use
UNION ALL SELECT coupon_use.*, high FROM coupon_use JOIN bounds ON {_ALL_DAYS_IN_RANGE}
"""

COUPON_CHANGED_LOAD = f"""
WITH days AS (SELECT id, unnest([get_time, used_time, pay_time]) AS day FROM coupon_use)
SELECT *, '20241118' AS etl_date FROM coupon_use
WHERE id IN (SELECT id FROM days WHERE day <= '20241118' AND coalesce(day > {_WATERMARK}, true))
"""

COUPON_DAILY_CATCH_UP = f"""
WITH RECURSIVE runs(low, high) AS (
    SELECT coalesce({_WATERMARK}, ''), '20241113'
    UNION ALL
    SELECT greatest(low, (
            SELECT max(greatest(get_time, used_time, pay_time)) FROM coupon_use WHERE {_ALL_DAYS_IN_RANGE}
        )),
        (high::INTEGER + 1)::VARCHAR
    FROM runs WHERE high < '20241118'
)
SELECT coupon_use.*, high AS etl_date FROM coupon_use JOIN runs ON {_ALL_DAYS_IN_RANGE}
"""

COUPON_SNAPSHOT_MERGE = """
WITH stored AS (
    SELECT * EXCLUDE (etl_date) FROM ods_coupon_use
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY etl_date DESC, pay_time DESC NULLS LAST, used_time DESC NULLS LAST,
            get_time DESC NULLS LAST, name DESC NULLS LAST
    ) = 1
)
SELECT id, CASE WHEN id IN (SELECT id FROM stored) THEN 'update' ELSE 'insert' END AS action,
    name, get_time, used_time, pay_time
FROM (FROM coupon_use EXCEPT FROM stored)
UNION ALL
SELECT id, 'delete', name, get_time, used_time, pay_time FROM stored ANTI JOIN coupon_use USING (id)
"""

WAREHOUSE_REPEAT_REMOVAL = """
SELECT * FROM ods_coupon_use
QUALIFY row_number() OVER (PARTITION BY id, name, get_time, used_time, pay_time ORDER BY etl_date) = 1
"""

COUPON_DAILY_SUMMARY = f"""
SELECT day,
    count(*) FILTER (kind = 'get_time') AS got_count,
    count(*) FILTER (kind = 'used_time') AS used_count,
    count(*) FILTER (kind = 'pay_time') AS paid_count,
    count(DISTINCT id) AS changed_count
FROM coupon_use UNPIVOT (day FOR kind IN (get_time, used_time, pay_time))
WHERE {valid_day("day")}
GROUP BY day
"""

"""DuckDB reference queries for the partition and catalog plans."""

from tidehouse.plans.common_sql import valid_day

_LOCATIONS_CTE = r"""split_lines AS (
    SELECT string_split(regexp_replace(line, '[\r\n]', '', 'g'), chr(9)) AS fields, dropped_at
    FROM location_lines WHERE line IS NOT NULL
), locations AS (
    SELECT CASE WHEN regexp_full_match(fields[1], '[+-]?[0-9]{1,18}') THEN fields[1]::BIGINT END AS id,
        nullif(fields[2], '\N') AS name, nullif(fields[3], '\N') AS location,
        strftime(dropped_at, '%Y%m%d') AS day
    FROM split_lines
)"""

TEXT_PARTITION_LOAD = (
    f"WITH {_LOCATIONS_CTE} SELECT id, name, location, '20241106' AS day FROM locations"
)

DAY_PARTITION_COPY = f"""
WITH {_LOCATIONS_CTE}
SELECT * FROM locations WHERE day <> '20241107'
UNION ALL SELECT id, name, location, '20241107' FROM locations WHERE day = '20241106'
"""

TWO_LEVEL_PARTITION_LOAD = f"""
WITH {_LOCATIONS_CTE}
SELECT *, '01' AS hour FROM locations WHERE day = '20241106'
UNION ALL SELECT id, name, location, '20241106', '02' FROM locations
"""

DYNAMIC_PARTITION_OVERWRITE = f"""
WITH incoming AS (
    SELECT *, modified_time AS etl_date FROM order_table
    WHERE {valid_day("modified_time")} AND modified_time BETWEEN '20241113' AND '20241118'
)
SELECT * FROM incoming
UNION ALL SELECT * FROM ods_order WHERE etl_date NOT IN (SELECT etl_date FROM incoming)
"""

PARTITION_LISTING = """
SELECT strftime(dropped_at, 'day=%Y%m%d/hour=%H') AS partition_name,
    strftime(dropped_at, '%Y%m%d') AS day, strftime(dropped_at, '%H') AS hour, count(*) AS row_count
FROM location_lines GROUP BY ALL
"""

PARTITION_READ = "SELECT * FROM ods_order WHERE etl_date = '20241106'"

CATALOG_SETUP = """
WITH sizes(table_name, table_rows) AS (
    SELECT 'ods_order', count(*) FROM ods_order
    UNION ALL SELECT 'ods_coupon_use', count(*) FROM ods_coupon_use
    UNION ALL SELECT 'order1_table', count(*) FROM order1_table
)
SELECT table_name, column_name, ordinal_position::INTEGER AS column_no,
    replace(lower(data_type), 'varchar', 'string') AS data_type,
    column_name = 'etl_date' AS is_partition, table_rows
FROM information_schema.columns JOIN sizes USING (table_name)
"""

TABLE_ROW_INSERT = "SELECT id, name FROM order1_table UNION ALL SELECT 1, 'zs'"

DROP_FOLDER_LOAD = f"""
WITH {_LOCATIONS_CTE}
SELECT id, name, location,
    CASE WHEN day < '20241107' THEN '20241106' WHEN day < '20241109' THEN '20241108' ELSE '20241110' END AS day
FROM locations
"""

DELIMITED_TABLE_STORAGE = r"""
SELECT etl_date, concat_ws(chr(9), id, coalesce(name, '\N'), coalesce(modified_time, '\N')) AS line FROM ods_order
WHERE NOT regexp_matches(concat(name, modified_time), '[\t\r\n]') AND NOT list_contains([name, modified_time], '\N')
"""

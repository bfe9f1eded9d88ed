"""DuckDB SQL fragments shared by the plans' reference queries."""


def valid_day(column: str) -> str:
    """Return a SQL predicate that checks for a valid yyyyMMdd date in 1900 or later and is never null."""
    return f"""coalesce(
        regexp_full_match({column}, '[0-9]{{8}}') AND {column} >= '19000101'
        AND strftime(try_strptime({column}, '%Y%m%d'), '%Y%m%d') = {column}, false)"""


def strict_json(column: str) -> str:
    """Return SQL for a column's text if it is strict JSON, else null. DuckDB's parser accepts NaN and trailing commas."""
    without_strings = rf"""regexp_replace({column}, '"([^"\\]|\\.)*"', '""', 'g')"""
    return rf"""CASE WHEN json_valid({column})
        AND NOT regexp_matches({without_strings}, '(?i)nan|inf|,\s*[\]}}]') THEN {column} END"""


def last_json_member(document: str, key: str) -> str:
    """Return SQL that extracts a top-level field as JSON, using the last occurrence of a duplicate key."""
    keys = f"json_keys({document})"
    position = f"len({keys}) + 1 - list_position(list_reverse({keys}), '{key}')"
    return f"json_extract({document}, '$.*')[{position}]"


def json_string(value: str) -> str:
    """Return SQL for the content of a JSON value if it is a string, else null."""
    return f"CASE WHEN json_type({value}) = 'VARCHAR' THEN json_extract_string({value}, '$') END"


def json_integer(value: str) -> str:
    """Return SQL for a JSON value as a BIGINT if it is a signed 64-bit integer, else null."""
    return f"CASE WHEN json_type({value}) IN ('BIGINT', 'UBIGINT') THEN try_cast({value}::VARCHAR AS BIGINT) END"


def window_start(time_column: str, seconds: int) -> str:
    """Return SQL for the start of the epoch-aligned tumbling window containing a timestamp."""
    return (
        f"time_bucket(INTERVAL {seconds} SECOND, {time_column}, TIMESTAMP '1970-01-01')"
    )


READINGS_CTE = """readings AS (
    SELECT *, try_cast(reading AS INTEGER) AS value FROM number_events
    WHERE regexp_full_match(reading, '[+-]?[0-9]+') AND try_cast(reading AS INTEGER) IS NOT NULL
)"""

NUMBERED_ORDERS_CTE = """numbered_orders AS (
    SELECT 'order1_table' AS source_table, * FROM order1_table
    UNION ALL SELECT 'order2_table', * FROM order2_table
    UNION ALL SELECT 'order3_table', * FROM order3_table
)"""

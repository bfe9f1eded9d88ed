"""DuckDB reference queries for the count window plans."""

from tidehouse.plans.common_sql import READINGS_CTE

_NUMBERED_CTE = f"""{READINGS_CTE}, numbered AS (
    SELECT *, row_number() OVER (ORDER BY arrival_time, event_id) AS event_no FROM readings
)"""

_NUMBERED_BY_SOURCE_CTE = f"""{READINGS_CTE}, numbered AS (
    SELECT *, row_number() OVER (PARTITION BY source_id ORDER BY arrival_time, event_id) AS event_no
    FROM readings WHERE source_id IS NOT NULL
)"""

_TOTALS = """(event_no + 4) // 5 AS window_no, first(event_id ORDER BY event_no) AS first_event_id,
    last(event_id ORDER BY event_no) AS last_event_id, sum(value)::BIGINT AS reading_sum"""

COUNT_WINDOW_REDUCE = f"""
WITH {_NUMBERED_CTE}
SELECT (event_no + 1) // 2 AS window_no, last(event_id ORDER BY event_no) AS last_event_id,
    sum(value)::VARCHAR AS reduced
FROM numbered GROUP BY ALL HAVING count(*) = 2
"""

COUNT_WINDOW_AGGREGATE = f"WITH {_NUMBERED_CTE} SELECT {_TOTALS} FROM numbered GROUP BY ALL HAVING count(*) = 5"

KEYED_COUNT_WINDOW = f"""
WITH {_NUMBERED_BY_SOURCE_CTE} SELECT source_id, {_TOTALS} FROM numbered GROUP BY ALL HAVING count(*) = 5
"""

COUNT_WINDOW_APPLY = f"""
WITH {_NUMBERED_CTE}
SELECT event_id, (event_no + 4) // 5 AS window_no, ((event_no - 1) % 5 + 1)::INTEGER AS element_no,
    value AS reading_value
FROM numbered QUALIFY count(*) OVER (PARTITION BY window_no) = 5
"""

COUNT_WINDOW_PROCESS = f"""
WITH {_NUMBERED_CTE}
SELECT (event_no + 4) // 5 AS window_no, sum(value)::BIGINT AS reading_sum,
    sum(value) || ':包含这些数据=>[' || string_agg(reading, ', ' ORDER BY event_no) || ']' AS summary
FROM numbered GROUP BY window_no HAVING count(*) = 5
"""

SLIDING_COUNT_WINDOW = f"""
WITH {_NUMBERED_CTE}
SELECT event_id, event_no, count(*) OVER recent AS event_count, (sum(value) OVER recent)::BIGINT AS reading_sum
FROM numbered WINDOW recent AS (ORDER BY event_no ROWS 1 PRECEDING)
"""

KEYED_SLIDING_COUNT_WINDOW = f"""
WITH {_NUMBERED_BY_SOURCE_CTE}
SELECT source_id, event_no, event_id, count(*) OVER recent AS event_count,
    (sum(value) OVER recent)::BIGINT AS reading_sum, max(value) OVER recent AS reading_max
FROM numbered WINDOW recent AS (PARTITION BY source_id ORDER BY event_no ROWS 4 PRECEDING)
QUALIFY event_no % 2 = 0
"""

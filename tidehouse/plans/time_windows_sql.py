"""DuckDB reference queries for the time window plans."""

from tidehouse.plans.common_sql import READINGS_CTE, window_start

_KEYED_CTE = f"{READINGS_CTE}, keyed AS (FROM readings WHERE source_id IS NOT NULL AND event_time IS NOT NULL)"
_COUNT_AND_SUM = "count(*) AS event_count, sum(value)::BIGINT AS reading_sum"

ARRIVAL_TUMBLING_WINDOW = f"""
WITH {READINGS_CTE}, placed AS (SELECT *, {window_start("arrival_time", 10)} AS window_start FROM readings)
SELECT window_start, window_start + INTERVAL 10 SECOND AS window_end, {_COUNT_AND_SUM} FROM placed GROUP BY ALL
"""

ARRIVAL_SLIDING_WINDOW = f"""
WITH {READINGS_CTE}, placed AS (
    SELECT *, {window_start("arrival_time", 2)} - to_seconds(unnest([0, 2, 4, 6, 8])) AS window_start
    FROM readings
)
SELECT window_start, window_start + INTERVAL 10 SECOND AS window_end, {_COUNT_AND_SUM} FROM placed GROUP BY ALL
"""

ARRIVAL_SESSION_WINDOW = f"""
WITH {READINGS_CTE}, flagged AS (
    SELECT *, coalesce(
        arrival_time > lag(arrival_time) OVER (ORDER BY arrival_time) + INTERVAL 10 SECOND, true) AS opens
    FROM readings
), placed AS (SELECT *, count_if(opens) OVER (ORDER BY arrival_time) AS session_no FROM flagged)
SELECT min(arrival_time) AS session_start, max(arrival_time) + INTERVAL 10 SECOND AS session_end,
    {_COUNT_AND_SUM}
FROM placed GROUP BY session_no
"""

KEYED_TUMBLING_WINDOW = f"""
WITH {_KEYED_CTE}, placed AS (SELECT *, {window_start("event_time", 5)} AS window_start FROM keyed)
SELECT source_id, window_start, window_start + INTERVAL 5 SECOND AS window_end, {_COUNT_AND_SUM}
FROM placed GROUP BY ALL
"""

KEYED_SLIDING_WINDOW = f"""
WITH {_KEYED_CTE}, placed AS (
    SELECT *, {window_start("event_time", 2)} - to_seconds(unnest([0, 2, 4, 6, 8])) AS window_start FROM keyed
)
SELECT source_id, window_start, window_start + INTERVAL 10 SECOND AS window_end, {_COUNT_AND_SUM},
    max(value) AS reading_max
FROM placed GROUP BY ALL
"""

KEYED_SESSION_WINDOW = f"""
WITH {_KEYED_CTE}, flagged AS (
    SELECT *, coalesce(event_time > lag(event_time) OVER by_time + INTERVAL 10 SECOND, true) AS opens
    FROM keyed WINDOW by_time AS (PARTITION BY source_id ORDER BY event_time)
), placed AS (
    SELECT *, count_if(opens) OVER (PARTITION BY source_id ORDER BY event_time) AS session_no FROM flagged
)
SELECT source_id, min(event_time) AS session_start, max(event_time) + INTERVAL 10 SECOND AS session_end,
    {_COUNT_AND_SUM}
FROM placed GROUP BY source_id, session_no
"""

KEYED_WINDOW_ELEMENTS = f"""
WITH {_KEYED_CTE}, placed AS (SELECT *, {window_start("event_time", 10)} AS window_start FROM keyed)
SELECT source_id, window_start, window_start + INTERVAL 10 SECOND AS window_end,
    string_agg(reading, ',' ORDER BY event_time, event_id) AS readings, median(value::DOUBLE) AS reading_median
FROM placed GROUP BY ALL
"""

WINDOW_ROLLUP = f"""
WITH {READINGS_CTE}, placed AS (
    SELECT value, unnest(['5s', 'minute', 'hour', 'day']) AS grain,
        unnest([{", ".join(window_start("event_time", seconds) for seconds in (5, 60, 3600, 86400))}])
            AS window_start
    FROM readings WHERE event_time IS NOT NULL
)
SELECT grain, window_start, {_COUNT_AND_SUM}, min(value) AS reading_min, max(value) AS reading_max,
    sum(value)::DOUBLE / count(*) AS reading_mean
FROM placed GROUP BY ALL
"""

TIME_WINDOW_RULES = f"""
WITH {_KEYED_CTE}, placed AS (SELECT *, {window_start("event_time", 5)} AS window_start FROM keyed)
SELECT event_id, source_id, window_start, window_start + INTERVAL 5 SECOND AS window_end,
    row_number() OVER (whole ORDER BY event_time, event_id) AS element_no, value AS reading_value,
    (sum(value) OVER whole)::BIGINT AS reduced
FROM placed WINDOW whole AS (PARTITION BY source_id, window_start)
QUALIFY value * count(*) OVER whole > reduced
"""

FINISHED_WINDOW_FEED = f"""
WITH {READINGS_CTE}, arrivals AS (
    SELECT *, coalesce(arrival_time > lag(arrival_time) OVER by_time + INTERVAL 10 SECOND, true) AS opens
    FROM readings WHERE source_id IS NOT NULL WINDOW by_time AS (PARTITION BY source_id ORDER BY arrival_time)
), in_windows AS (
    SELECT *, {window_start("arrival_time", 2)} - to_seconds(unnest([0, 2, 4, 6, 8])) AS window_start FROM arrivals
), in_sessions AS (
    SELECT *, count_if(opens) OVER (PARTITION BY source_id ORDER BY arrival_time) AS session_no FROM arrivals
), sliding AS (
    SELECT source_id, window_start, window_start + INTERVAL 10 SECOND AS window_end, {_COUNT_AND_SUM}
    FROM in_windows GROUP BY ALL
), sessions AS (
    SELECT source_id, min(arrival_time), max(arrival_time) + INTERVAL 10 SECOND AS window_end, {_COUNT_AND_SUM}
    FROM in_sessions GROUP BY source_id, session_no
), clock AS (SELECT DISTINCT arrival_time AS fired_at FROM arrivals)
SELECT 'sliding' AS window_kind, * FROM sliding ASOF JOIN clock ON window_end <= fired_at
UNION ALL SELECT 'session', * FROM sessions ASOF JOIN clock ON window_end < fired_at
"""

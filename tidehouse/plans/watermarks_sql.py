"""DuckDB SQL equivalents of the watermark plans."""

from tidehouse.plans.common_sql import READINGS_CTE, window_start

_PRECEDING_ROWS_WINDOW = (
    "(ORDER BY arrival_time, event_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
)


def build_lateness_ctes(size: int, delay: int, condition: str = "true") -> str:
    """Build CTEs ending in ``judged``, which holds each event's window, clock, watermark and ``late`` flag."""
    return f"""{READINGS_CTE}, clocked AS (
    SELECT *, max(event_time) OVER {_PRECEDING_ROWS_WINDOW} AS clock, {window_start("event_time", size)} AS window_start,
        window_start + INTERVAL {size} SECOND AS window_end
    FROM readings WHERE event_time IS NOT NULL AND {condition}
), judged AS (
    SELECT *, clock - INTERVAL {delay} SECOND AS watermark, coalesce(window_end <= watermark, false) AS late
    FROM clocked
)"""


_ON_TIME_SUMS = """SELECT window_start, window_end, count(*) AS event_count, sum(value)::BIGINT AS reading_sum
FROM judged WHERE NOT late GROUP BY ALL"""

EVENT_TIME_WINDOW_SUM = f"WITH {build_lateness_ctes(5, 2)} {_ON_TIME_SUMS}"

MONOTONIC_WINDOW_SUM = f"WITH {build_lateness_ctes(1, 0)} {_ON_TIME_SUMS}"

KEYED_EVENT_TIME_WINDOW_SUM = f"""
WITH {build_lateness_ctes(5, 2, "source_id IS NOT NULL")}
SELECT source_id, window_start, window_end, count(*) AS event_count, sum(value)::BIGINT AS reading_sum
FROM judged WHERE NOT late GROUP BY ALL
"""

WINDOW_AGGREGATE_WITH_CONTEXT = f"""
WITH {build_lateness_ctes(5, 2)}, sums AS ({_ON_TIME_SUMS}), advances AS (
    SELECT arrival_time AS closed_at, event_time - INTERVAL 2 SECOND AS watermark
    FROM clocked WHERE event_time > clock
)
SELECT window_start, window_end, event_count, reading_sum / event_count AS reading_mean, closed_at, watermark
FROM sums ASOF JOIN advances ON window_end <= watermark
"""

PERIODIC_WATERMARKS = f"""
WITH periods AS (
    SELECT {window_start("arrival_time", 1)} AS period_start, count(*) AS event_count,
        max(event_time) AS period_max
    FROM number_events WHERE event_time IS NOT NULL GROUP BY ALL
), marked AS (
    SELECT *, max(period_max) OVER (ORDER BY period_start) - INTERVAL 2 SECOND AS watermark FROM periods
)
SELECT *, coalesce(watermark > lag(watermark) OVER (ORDER BY period_start), true) AS advanced FROM marked
"""

WATERMARK_TRACE = f"""
SELECT event_id, max(event_time) OVER so_far - INTERVAL 2 SECOND AS watermark,
    coalesce(event_time > max(event_time) OVER {_PRECEDING_ROWS_WINDOW}, true) AS advanced,
    date_diff('microsecond', event_time, max(event_time) OVER so_far) AS behind_us
FROM number_events WHERE event_time IS NOT NULL
WINDOW so_far AS (ORDER BY arrival_time, event_id)
"""

LATE_EVENTS = f"""
WITH {build_lateness_ctes(5, 2)}
SELECT event_id, source_id, event_time, window_end, watermark,
    date_diff('microsecond', window_end, watermark) AS missed_by_us
FROM judged WHERE late
"""

WATERMARK_DELAY_SWEEP = f"""
WITH {build_lateness_ctes(5, 0)}, delays AS (SELECT unnest([0, 1, 2, 5, 10, 30, 60]) AS delay_seconds)
SELECT delay_seconds, (SELECT count(*) FROM judged) AS event_count,
    count(event_id) AS dropped_events, count(DISTINCT window_end) AS affected_windows
FROM delays LEFT JOIN judged ON window_end <= clock - to_seconds(delay_seconds)
GROUP BY delay_seconds
"""

LATE_EVENT_REPAIR = f"""
WITH {build_lateness_ctes(5, 2)}
SELECT window_start, count(*) AS event_count, sum(value)::BIGINT AS reading_sum,
    count(*) FILTER (late) AS late_count,
    CASE WHEN bool_and(late) THEN 'inserted' WHEN bool_or(late) THEN 'updated' ELSE 'kept' END AS action
FROM judged GROUP BY window_start
"""

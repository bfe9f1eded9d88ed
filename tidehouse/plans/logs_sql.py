"""DuckDB reference queries for the log plans."""

from tidehouse.plans.common_sql import (
    json_integer,
    json_string,
    last_json_member,
    strict_json,
    window_start,
)

_PARSED_CTE = (
    f"parsed AS (SELECT *, {strict_json('payload')} AS document FROM mall_log)"
)

_MESSAGES_CTE = f"""{_PARSED_CTE}, decoded AS (
    SELECT *, {json_integer(last_json_member("document", "ts"))} AS ts,
        {json_string(last_json_member("document", "action"))} AS action,
        {json_string(last_json_member("document", "id"))} AS message_id,
        {json_integer(last_json_member("document", "item"))} AS item,
        {json_integer(last_json_member("document", "order_id"))} AS order_id,
        {last_json_member("document", "lines")} AS lines
    FROM parsed
), messages AS (
    SELECT *, make_timestamp(ts * 1000000) AS event_time FROM decoded
    WHERE ts BETWEEN 0 AND 2147483647 AND action IS NOT NULL
)"""

LOG_ROOT_TEXT_STREAM = f"""
WITH {_PARSED_CTE}
SELECT topic_partition, msg_offset,
    CASE WHEN document IS NULL THEN 'invalid'
        WHEN json_type(document) = 'VARCHAR' THEN 'string'
        WHEN json_type(document) IN ('OBJECT', 'ARRAY', 'BOOLEAN', 'NULL') THEN lower(json_type(document))
        ELSE 'number' END AS root_kind,
    CASE WHEN root_kind IN ('object', 'array') THEN ''
        WHEN root_kind = 'string' THEN json_extract_string(document, '$')
        ELSE trim(document, ' ' || chr(9) || chr(10) || chr(13)) END AS root_text
FROM parsed
"""

LOG_HOURLY_INGEST = f"""
WITH {_MESSAGES_CTE}
SELECT topic_partition, msg_offset, msg_key, event_time, action, item, order_id,
    strftime(event_time, '%Y%m%d') AS day, strftime(event_time, '%H') AS hour
FROM messages
"""

LOG_REJECTS = f"""
WITH {_MESSAGES_CTE}
SELECT topic_partition, msg_offset, payload,
    CASE WHEN coalesce(payload, '') = '' THEN 'no_payload'
        WHEN document IS NULL THEN 'not_json'
        WHEN json_type(document) <> 'OBJECT' THEN 'not_object'
        WHEN ts IS NULL OR ts NOT BETWEEN 0 AND 2147483647 THEN 'bad_ts'
        ELSE 'bad_action' END AS reason
FROM decoded ANTI JOIN messages USING (topic_partition, msg_offset)
"""

LOG_RESEND_REMOVAL = f"""
WITH {_MESSAGES_CTE}
SELECT topic_partition, msg_offset, message_id, payload FROM messages
QUALIFY message_id IS NULL
    OR row_number() OVER (PARTITION BY message_id ORDER BY broker_time, topic_partition, msg_offset) = 1
"""

LOG_ORDER_MASTER_FACTS = f"""
WITH {_MESSAGES_CTE}, placed AS (
    SELECT order_id, msg_key, event_time AS ordered_at FROM messages
    WHERE action = 'order' AND order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ts, topic_partition, msg_offset) = 1
), paid AS (
    SELECT order_id, min(event_time) AS paid_at FROM messages
    WHERE action = 'pay' AND order_id IS NOT NULL GROUP BY order_id
)
SELECT order_id, msg_key, ordered_at, paid_at FROM placed FULL JOIN paid USING (order_id)
"""

LOG_ORDER_DETAIL_FACTS = f"""
WITH {_MESSAGES_CTE}, orders AS (
    SELECT *, json_extract(lines, '$[*]') AS elements FROM messages
    WHERE action = 'order' AND order_id IS NOT NULL
), order_lines AS (
    SELECT topic_partition, msg_offset, generate_subscripts(elements, 1)::INTEGER AS line_no, order_id,
        event_time AS ordered_at, unnest(elements) AS line
    FROM orders
)
SELECT * EXCLUDE (line), {json_integer(last_json_member("line", "item"))} AS item,
    {json_integer(last_json_member("line", "qty"))} AS qty, {json_integer(last_json_member("line", "cents"))} AS cents
FROM order_lines
"""

LOG_PAYMENT_ENRICHMENT = f"""
WITH {_MESSAGES_CTE}, latest AS (
    FROM ods_order QUALIFY
        row_number() OVER (PARTITION BY id ORDER BY modified_time DESC NULLS LAST, name DESC NULLS LAST) = 1
)
SELECT topic_partition, msg_offset, event_time AS paid_at, order_id, id IS NOT NULL AS in_warehouse,
    name, modified_time
FROM messages LEFT JOIN latest ON id = order_id WHERE action = 'pay'
"""

LOG_WINDOW_TOP_ITEMS = f"""
WITH {_MESSAGES_CTE}, placed AS (
    SELECT item, {window_start("event_time", 600)} - to_minutes(unnest([0, 10, 20, 30, 40, 50])) AS window_start
    FROM messages WHERE action = 'view' AND item IS NOT NULL
)
SELECT window_start,
    (row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, item))::INTEGER AS item_rank,
    item, count(*) AS view_count
FROM placed GROUP BY window_start, item QUALIFY item_rank <= 5
"""

GLOBAL_WINDOW_TRIGGER = f"""
WITH {_MESSAGES_CTE}, placed AS (
    SELECT *, 1 + coalesce(sum((action = 'pay')::INTEGER) OVER (
        PARTITION BY msg_key ORDER BY broker_time, topic_partition, msg_offset
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)::BIGINT AS firing_no
    FROM messages WHERE msg_key IS NOT NULL
)
SELECT msg_key, firing_no, count(*) AS message_count, min(broker_time) AS opened_at, max(broker_time) AS fired_at
FROM placed GROUP BY msg_key, firing_no HAVING bool_or(action = 'pay')
"""

LOG_ACTION_WINDOWS = f"""
WITH {_MESSAGES_CTE}, placed AS (
    SELECT action, {window_start("event_time", 600)} AS window_start, max(event_time) OVER (
        ORDER BY broker_time, topic_partition, msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS clock
    FROM messages WHERE event_time <= broker_time + INTERVAL 1 MINUTE
)
SELECT action, window_start, window_start + INTERVAL 10 MINUTE AS window_end, count(*) AS message_count
FROM placed WHERE clock IS NULL OR window_start + INTERVAL 10 MINUTE > clock - INTERVAL 2 MINUTE
GROUP BY action, window_start
"""

LOG_USER_SESSIONS = f"""
WITH {_MESSAGES_CTE}, flagged AS (
    SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY msg_key ORDER BY ts) > 1800, true) AS opens
    FROM messages WHERE msg_key IS NOT NULL
), placed AS (SELECT *, count_if(opens) OVER (PARTITION BY msg_key ORDER BY ts) AS session_no FROM flagged)
SELECT msg_key, min(event_time) AS session_start, max(event_time) + INTERVAL 1800 SECOND AS session_end,
    count(*) AS message_count, count(*) FILTER (action = 'pay') AS pay_count,
    first(action ORDER BY ts, topic_partition, msg_offset) AS first_action,
    last(action ORDER BY ts, topic_partition, msg_offset) AS last_action
FROM placed GROUP BY msg_key, session_no
"""

LOG_OFFSET_AUDIT = """
WITH linked AS (
    SELECT *, coalesce(
        msg_offset - lag(msg_offset) OVER (PARTITION BY topic_partition ORDER BY msg_offset) - 1, 0) AS skipped
    FROM mall_log
)
SELECT topic_partition, count(*) AS record_count, min(msg_offset) AS first_offset,
    max(msg_offset) + 1 AS next_offset, count(*) FILTER (skipped > 0) AS gap_count,
    max(msg_offset) + 1 - min(msg_offset) - count(*) AS missing_offsets, max(skipped) AS largest_gap,
    max(broker_time) AS last_broker_time
FROM linked GROUP BY topic_partition
"""

LOG_HOT_KEYS = """
SELECT msg_key, count(*) AS record_estimate, (SELECT count(msg_key) FROM mall_log) AS total_records
FROM mall_log WHERE msg_key IS NOT NULL GROUP BY msg_key
HAVING count(*) * 100 >= (SELECT count(msg_key) FROM mall_log)
"""

LOG_WAREHOUSE_RUN = f"""
WITH {_MESSAGES_CTE}, stored AS (
    FROM messages QUALIFY message_id IS NULL
        OR row_number() OVER (PARTITION BY message_id ORDER BY broker_time, topic_partition, msg_offset) = 1
), facts AS (
    SELECT topic_partition, msg_offset,
        row_number() OVER (PARTITION BY order_id ORDER BY broker_time, topic_partition, msg_offset) = 1 AS is_first,
        CASE WHEN action = 'order' THEN len(json_extract(lines, '$[*]')) END AS line_count
    FROM stored WHERE action IN ('order', 'pay') AND order_id IS NOT NULL
)
SELECT topic_partition, strftime(mall_log.broker_time, '%Y%m%d') AS day, count(*) AS record_count,
    count(*) - count(messages.ts) AS rejected_count, count(messages.ts) - count(stored.ts) AS resend_count,
    count(stored.ts) AS stored_count, count(*) FILTER (is_first) AS master_rows,
    coalesce(sum(line_count), 0)::BIGINT AS detail_rows
FROM mall_log LEFT JOIN messages USING (topic_partition, msg_offset)
    LEFT JOIN stored USING (topic_partition, msg_offset) LEFT JOIN facts USING (topic_partition, msg_offset)
GROUP BY ALL
"""

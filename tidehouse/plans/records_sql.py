"""DuckDB reference queries for the raw record plans."""

from tidehouse.plans.common_sql import last_json_member, strict_json

_MEMBERS_CTE = f"""parsed AS (SELECT record_id, {strict_json("body")} AS document FROM person_json), picked AS (
    SELECT record_id, coalesce(json_type(document) = 'OBJECT', false) AS is_object,
        {last_json_member("document", "name2")} AS name2, {last_json_member("document", "age2")} AS age2
    FROM parsed
), members AS (
    SELECT record_id, is_object,
        coalesce(json_type(name2), 'NULL') AS name_type, json_extract_string(name2, '$') AS name_text,
        coalesce(json_type(age2), 'NULL') AS age_type, json_extract_string(age2, '$') AS age_text,
        CASE WHEN regexp_full_match(age_text, '-?[0-9]+') THEN try_cast(age_text AS INTEGER) END AS age_number
    FROM picked
)"""

PERSON_JSON_DECODE = f"""
WITH {_MEMBERS_CTE}, judged AS (
    SELECT *, is_object AND name_type NOT IN ('OBJECT', 'ARRAY')
        AND (age_type = 'NULL' OR age_number IS NOT NULL) AS decoded
    FROM members
)
SELECT record_id, CASE WHEN decoded THEN name_text END AS name,
    CASE WHEN decoded THEN coalesce(age_number, 0) END AS age, decoded
FROM judged
"""

PERSON_JSON_ENCODE = f"""
WITH {_MEMBERS_CTE}
SELECT record_id, CASE WHEN name_type = 'NULL' THEN json_object('age2', age_number)
    ELSE json_object('name2', name_text, 'age2', age_number) END::VARCHAR AS json_text
FROM members
WHERE is_object AND name_type IN ('VARCHAR', 'NULL') AND age_type <> 'VARCHAR' AND age_number IS NOT NULL
"""

LINE_STREAM_INGEST = """
SELECT line_id, file_name, line, strlen(line) AS byte_count FROM location_lines WHERE line IS NOT NULL
"""

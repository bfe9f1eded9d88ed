"""Brute-force DuckDB reference queries that compute the expected results of the plans with the same names."""

_LOWERED = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

NEAR_DUPLICATES = rf"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all({_LOWERED}, '[^\x20\x09-\x0D]+') AS words FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM worded WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM worded LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n_shared
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
    SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * n_shared >= 75 * (a.n_shingles + b.n_shingles - n_shared)
), reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM sizes UNION SELECT doc_id, other FROM reach JOIN links ON one = reached
)
SELECT doc_id, n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM sizes JOIN reach USING (doc_id) GROUP BY doc_id, n_shingles
"""

_WORDS = rf"regexp_extract_all({_LOWERED}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
_WINDOWS = "[array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]"

DECONTAMINATION = f"""
WITH worded AS (
    SELECT doc_id, {_WORDS} AS words FROM documents
), items AS (
    SELECT item_id, {_WORDS} AS words, least(len(words), 10) AS size FROM benchmark WHERE size > 0
), item_windows AS (
    SELECT item_id, unnest({_WINDOWS}) AS phrase FROM items
), windows AS (
    SELECT doc_id, size, unnest(range(1, len(words) - size + 2)) AS start, unnest({_WINDOWS}) AS phrase
    FROM worded JOIN (SELECT DISTINCT size FROM items) ON size <= len(words)
), hit_words AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + size)) AS place
    FROM windows JOIN item_windows USING (phrase)
)
SELECT doc_id, len(any_value(words)) AS n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       count(place) > 0 AS contaminated
FROM worded LEFT JOIN hit_words USING (doc_id) GROUP BY doc_id
"""

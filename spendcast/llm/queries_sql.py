"""DuckDB reference implementations of the corpus queries expressible in SQL. Each does an all-pairs comparison."""

from string import ascii_lowercase, ascii_uppercase

from spendcast.llm.expressions import ALNUM_WORD_PATTERN, WHITESPACE_WORD_PATTERN

_LOWERCASE_TEXT_SQL = (
    f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
)

NEAR_DUPLICATE_COMPONENTS = f"""
WITH RECURSIVE
split AS (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '{WHITESPACE_WORD_PATTERN}') AS words FROM documents),
shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(words[i:i + 3], ' ') FOR i IN range(1, greatest(len(words) - 2, 2))]) AS shingle
    FROM split
    WHERE len(words) > 0
),
sizes AS (SELECT doc_id, count(*) AS size FROM shingles GROUP BY ALL),
shared AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS common FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL
),
links AS MATERIALIZED (
    SELECT a, b
    FROM shared JOIN sizes x ON a = x.doc_id JOIN sizes y ON b = y.doc_id
    WHERE 100 * common >= 85 * (x.size + y.size - common)
),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, b FROM reached JOIN links ON other = a
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, component_id
FROM documents
LEFT JOIN sizes USING (doc_id)
LEFT JOIN (SELECT doc_id, min(other) AS component_id FROM reached GROUP BY ALL) USING (doc_id)
"""

BENCHMARK_OVERLAP = f"""
WITH
split AS MATERIALIZED (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '{ALNUM_WORD_PATTERN}') AS words FROM documents),
items AS (
    SELECT item_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '{ALNUM_WORD_PATTERN}') AS words, least(len(words), 10) AS width
    FROM benchmark
),
windows AS MATERIALIZED (
    SELECT item_id, width, unnest([words[i:i + width - 1] FOR i IN range(1, len(words) - width + 2)]) AS phrase
    FROM items
    WHERE width > 0
),
places AS (
    SELECT doc_id, unnest(range(len(words) - width + 1)) AS start,
           unnest([words[i:i + width - 1] FOR i IN range(1, len(words) - width + 2)]) AS phrase
    FROM (SELECT *, unnest((SELECT list(DISTINCT width) FROM windows)) AS width FROM split)
),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
           array_to_string(list_sort(list(DISTINCT item_id::VARCHAR)), ',') AS listed
    FROM (SELECT doc_id, item_id, unnest(range(start, start + width)) AS word FROM places JOIN windows USING (phrase))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(hits.n_hit, 0) AS n_hit, coalesce(hits.n_items, 0) AS n_items,
       sha256(coalesce(listed, '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN hits USING (doc_id)
"""

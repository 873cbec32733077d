"""DuckDB reference SQL for the corpus queries whose full result can be expressed in plain SQL.

Written for clarity rather than scale. It shares no logic with the operators that are tested against it.
"""

_LOWERCASE_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WHITESPACE_WORDS_SQL = (
    rf"regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x20\x09-\x0D]+')"
)
_ALPHANUMERIC_WORDS_SQL = (
    rf"regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

NEAR_DUPLICATES_SQL = f"""
WITH RECURSIVE split AS (
    SELECT doc_id, {_WHITESPACE_WORDS_SQL} AS words FROM documents
),
sets AS (
    SELECT doc_id, list_distinct(
        [array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 4, least(len(words), 1)) + 1)]
    ) AS shingles
    FROM split
),
postings AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
),
links AS (
    SELECT a.doc_id, b.doc_id AS other_id
    FROM postings a JOIN postings b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
),
reached AS (
    SELECT doc_id, doc_id AS reached_id FROM documents
    UNION
    SELECT reached.doc_id, other_id FROM reached JOIN links ON links.doc_id = reached_id
)
SELECT doc_id, len(shingles) AS n_shingles, min(reached_id) AS component_id, doc_id = min(reached_id) AS kept
FROM sets JOIN reached USING (doc_id)
GROUP BY doc_id, n_shingles
"""

BENCHMARK_OVERLAP_SQL = f"""
WITH split AS (
    SELECT doc_id, {_ALPHANUMERIC_WORDS_SQL} AS words FROM documents
),
items AS (
    SELECT item_id::VARCHAR AS item_id, {_ALPHANUMERIC_WORDS_SQL} AS words, least(len(words), 13) AS width
    FROM benchmark
    WHERE width > 0
),
item_windows AS (
    SELECT item_id, unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)])
        AS passage
    FROM items
),
document_windows AS (
    SELECT
        doc_id, width,
        unnest(range(1, len(words) - width + 2)) AS start,
        unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS passage
    FROM split JOIN (SELECT DISTINCT width FROM items) ON width <= len(words)
),
hit_words AS (
    SELECT doc_id, item_id, unnest(range(start, start + width)) AS word_no
    FROM document_windows JOIN item_windows USING (passage)
),
counted AS (
    SELECT doc_id, len(words) AS n_words FROM split
)
SELECT
    doc_id, n_words,
    count(DISTINCT word_no) AS n_hit,
    count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM counted LEFT JOIN hit_words USING (doc_id)
GROUP BY doc_id, n_words
"""

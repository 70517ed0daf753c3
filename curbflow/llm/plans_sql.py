"""DuckDB queries for the corpus reports expressible in SQL. They compare all n-grams and pairs by brute force."""

_LOWERCASE_TEXT = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_ALPHANUMERIC_WORDS = (
    rf"regexp_extract_all({_LOWERCASE_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)
_NON_BLANK_WORDS = rf"regexp_extract_all({_LOWERCASE_TEXT}, '[^\x20\x09-\x0D]+')"

BENCHMARK_OVERLAP = f"""
WITH docs AS (SELECT doc_id, {_ALPHANUMERIC_WORDS} AS words FROM documents),
items AS (SELECT item_id, {_ALPHANUMERIC_WORDS} AS words, least(len(words), 10) AS width FROM benchmark),
wanted AS (
    SELECT item_id, width,
        unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS passage
    FROM items WHERE width > 0),
places AS (
    SELECT doc_id, unnest(range(1, len(words) - width + 2)) AS place,
        unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS passage
    FROM docs, (SELECT DISTINCT width FROM wanted)),
hits AS (SELECT doc_id, item_id, unnest(range(place, place + width)) AS word FROM places JOIN wanted USING (passage)),
totals AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list_distinct(list(item_id::VARCHAR))) AS ids
    FROM hits GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(ids), 0) AS n_items,
    sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256, totals.n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN totals USING (doc_id)
"""

DUPLICATE_GROUPS = f"""
WITH RECURSIVE docs AS (SELECT doc_id, {_NON_BLANK_WORDS} AS words, least(len(words), 5) AS width FROM documents),
sets AS (
    SELECT doc_id, list_distinct(
        [array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2) IF width > 0]
    ) AS shingles
    FROM docs),
members AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT one.doc_id AS source, other.doc_id AS target
    FROM members one JOIN members other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 75 * (one.size + other.size - count(*))),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, target FROM reached JOIN links ON other = source)
SELECT doc_id, len(shingles) AS n_shingles, component_id, doc_id = component_id AS kept
FROM sets JOIN (SELECT doc_id, min(other) AS component_id FROM reached GROUP BY doc_id) USING (doc_id)
"""

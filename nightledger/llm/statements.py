"""DuckDB SQL reference implementations of selected reports, used by the tests."""

from string import ascii_lowercase, ascii_uppercase

_LOWERCASE_TEXT_SQL = (
    f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
)
_NGRAMS_SQL = "[array_to_string(words[i + 1:i + width], ' ') FOR i IN range(len(words) - width + 1)]"

EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
    doc_id = keep_id AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""

BENCHMARK_CONTAMINATION_SQL = rf"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), items AS (
    SELECT item_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words,
        least(len(words), 10) AS width
    FROM benchmark
), phrases AS (
    SELECT item_id, width, unnest({_NGRAMS_SQL}) AS phrase
    FROM items WHERE width > 0
), windows AS (
    SELECT doc_id, unnest(range(len(words) - width + 1)) AS start, unnest({_NGRAMS_SQL}) AS phrase
    FROM texts JOIN (SELECT DISTINCT width FROM phrases) ON width <= len(words)
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list_distinct(list(item))) AS item_ids
    FROM (
        SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + width)) AS word
        FROM windows JOIN phrases USING (phrase)
    )
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(hits.n_hit, 0) AS n_hit,
    coalesce(len(item_ids), 0) AS n_items,
    sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256,
    hits.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
"""

REPEATED_PASSAGES_SQL = rf"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words, 35 AS width
    FROM documents
), places AS (
    SELECT doc_id, unnest(range(len(words))) AS place, unnest(words) AS word,
        unnest({_NGRAMS_SQL}) AS phrase
    FROM texts
), starts AS (
    SELECT doc_id, place, word, count(phrase) OVER (PARTITION BY phrase) > 1 AS repeated FROM places
), marked AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS gone
    FROM starts
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (gone) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id)
GROUP BY doc_id
"""

SIMILAR_DOCUMENTS_SQL = rf"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x20\x09-\x0D]+') AS words FROM documents
), sets AS (
    SELECT doc_id, list_distinct([
        array_to_string(words[i + 1:i + 4], ' ')
        FOR i IN range(greatest(len(words) - 3, least(len(words), 1)))
    ]) AS shingles
    FROM texts
), held AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other
    FROM held a JOIN held b ON a.shingle = b.shingle AND a.doc_id != b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT reached.doc_id, links.other FROM reached JOIN links ON reached.other = links.doc_id
)
SELECT doc_id, len(shingles) AS n_shingles, min(other) AS component_id
FROM sets JOIN reached USING (doc_id)
GROUP BY ALL
"""

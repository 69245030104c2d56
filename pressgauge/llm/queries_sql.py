"""DuckDB equivalents of the corpus queries that can be expressed in SQL."""

from string import ascii_lowercase, ascii_uppercase

_WORDS_SQL = rf"""regexp_extract_all(translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}'),
                                 '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_OVERLAPS_SQL = f"""
WITH docs AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
items AS (SELECT item_id::VARCHAR AS item, {_WORDS_SQL} AS words, least(13, len(words)) AS size FROM benchmark),
windows AS (
    SELECT DISTINCT item, size,
           unnest(list_transform(range(1, len(words) - size + 2), lambda n: words[n : n + size - 1])) AS run
    FROM items WHERE size > 0
),
tokens AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs),
ahead AS (
    SELECT doc_id, place,
           list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS words
    FROM tokens
),
runs AS (SELECT doc_id, place, size, words[1 : size] AS run FROM ahead, (SELECT DISTINCT size FROM windows)),
hits AS (SELECT doc_id, item, unnest(range(place, place + size)) AS hit FROM runs JOIN windows USING (size, run)),
totals AS (
    SELECT doc_id, count(DISTINCT hit) AS hit_words, list(DISTINCT item ORDER BY item) AS found FROM hits GROUP BY ALL
)
SELECT doc_id, len(words) AS n_words, coalesce(hit_words, 0) AS n_hit, coalesce(list_count(found), 0) AS n_items,
       sha256(coalesce(array_to_string(found, ','), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM docs LEFT JOIN totals USING (doc_id)
"""

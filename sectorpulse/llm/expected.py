"""Straightforward DuckDB reference implementations that define the expected results of queries expressible in SQL."""

URL_VERDICTS_SQL = """
WITH rules(verdict, host, path) AS (
    VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'), ('allow', 'www.example.com', '/en/'),
           ('block', 'net', '/es/'), ('block', 'net', '/fr/')
), parts AS (
    SELECT page_id, regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', ['host', 'path']) AS part FROM pages
), urls AS (
    SELECT row_number() OVER () AS row_no, page_id, part.path AS path,
           translate(part.host, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
    FROM parts
)
SELECT u.page_id, u.host, u.path, r.host || r.path AS rule, coalesce(r.verdict, 'allow') AS verdict
FROM urls u
LEFT JOIN rules r ON ends_with('.' || u.host, '.' || r.host) AND starts_with(u.path, r.path)
QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY length(r.host || r.path) DESC) = 1
"""

REPEATED_SUBSTRINGS_SQL = r"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM documents
), words AS (
    SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS word_no FROM docs
), windows AS (
    SELECT *, list(word) OVER (PARTITION BY row_no ORDER BY word_no ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING) AS ahead
    FROM words
), repeats AS (
    SELECT row_no, word, word_no,
           len(ahead) = 35 AND count(*) OVER (PARTITION BY array_to_string(ahead, ' ')) > 1 AS repeats
    FROM windows
), marked AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY row_no ORDER BY word_no ROWS 34 PRECEDING) AS removed FROM repeats
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY word_no) FILTER (NOT removed), '')) AS kept_sha256
FROM docs LEFT JOIN marked USING (row_no)
GROUP BY row_no, doc_id
"""

BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), stretches AS (
    SELECT row_no, is_item, id, n_words, word_no,
           list(word) OVER (PARTITION BY row_no ORDER BY word_no ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
    FROM (SELECT row_no, is_item, id, len(words) AS n_words, unnest(words) AS word,
                 generate_subscripts(words, 1) AS word_no FROM texts)
), windows AS (
    SELECT id AS item_id, len(ahead) AS size, array_to_string(ahead, ' ') AS phrase
    FROM stretches WHERE is_item AND len(ahead) = least(n_words, 10)
), candidates AS (
    SELECT row_no, word_no, array_to_string(ahead[:size], ' ') AS phrase
    FROM stretches JOIN (SELECT DISTINCT size FROM windows) ON size <= len(ahead) WHERE NOT is_item
), hits AS (
    SELECT row_no, item_id::VARCHAR AS item, unnest(range(word_no, word_no + size)) AS hit
    FROM candidates JOIN windows USING (phrase)
)
SELECT id AS doc_id, len(words) AS n_words, count(DISTINCT hit) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       count(hit) > 0 AS contaminated
FROM texts LEFT JOIN hits USING (row_no)
WHERE NOT is_item
GROUP BY row_no, id, len(words)
"""

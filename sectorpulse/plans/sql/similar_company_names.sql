-- levenshtein counts bytes, so the non-ASCII letters of a pair are first replaced by unused ASCII characters.
WITH keys AS (
    SELECT customer_id, regexp_replace(lower(company_name), '[^\p{L}\p{Nd}]', '', 'g') AS key,
           regexp_extract_all(key, '[^a-z0-9]') AS wide
    FROM customer_master WHERE key <> ''
),
pairs AS (
    SELECT a.customer_id AS customer_a, b.customer_id AS customer_b, a.key AS one, b.key AS other,
           coalesce(array_to_string(list_distinct(a.wide || b.wide), ''), '') AS wide,
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ!#$%&()*+,-./:;<=>?@[]^_{|}~' AS narrow
    FROM keys AS a JOIN keys AS b ON a.customer_id < b.customer_id AND abs(len(a.key) - len(b.key)) <= 2
)
SELECT customer_a, customer_b,
       levenshtein(translate(one, wide, narrow), translate(other, wide, narrow))::INT AS edit_distance
FROM pairs WHERE edit_distance <= 2

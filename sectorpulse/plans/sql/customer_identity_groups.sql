WITH RECURSIVE names AS (
    SELECT DISTINCT customer_id, regexp_replace(lower(company_name), '[^\p{L}\p{Nd}]', '', 'g') AS key FROM cleansed_raw
),
reachable AS (
    SELECT customer_id, customer_id AS other FROM names
    UNION
    SELECT reachable.customer_id, b.customer_id
    FROM reachable JOIN names AS a ON a.customer_id = other JOIN names AS b USING (key) WHERE key <> ''
)
SELECT customer_id, min(other) AS group_id, count(*) AS group_size FROM reachable GROUP BY customer_id

WITH held AS (
    SELECT *, count(*) OVER (PARTITION BY customer_id) AS size
    FROM (SELECT DISTINCT customer_id, product_id FROM lines WHERE product_id IS NOT NULL) QUALIFY size >= 8
)
SELECT a.customer_id AS customer_a, b.customer_id AS customer_b, count(*) AS shared,
       shared / (a.size + b.size - shared) AS shared_ratio
FROM held AS a JOIN held AS b USING (product_id) WHERE a.customer_id < b.customer_id
GROUP BY 1, 2, a.size, b.size HAVING 5 * shared >= 3 * (a.size + b.size - shared)

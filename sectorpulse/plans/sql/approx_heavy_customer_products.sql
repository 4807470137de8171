SELECT customer_id, product_id, count(*) AS estimated_lines, (sum(count(*)) OVER ())::BIGINT AS total_lines
FROM lines WHERE customer_id IS NOT NULL AND product_id IS NOT NULL
GROUP BY 1, 2 QUALIFY 1000 * estimated_lines >= total_lines

WITH priced AS (
    SELECT order_id, count(volume * list_price) AS n, sum(volume * list_price) AS value
    FROM lines JOIN catalog USING (product_id) GROUP BY order_id
)
SELECT order_id, coalesce(n, 0)::INT AS priced_lines,
       (coalesce(len(order_lines), 0) - priced_lines)::INT AS unpriced_lines,
       CASE WHEN order_lines IS NOT NULL AND unpriced_lines = 0 THEN coalesce(value, 0) END AS list_amount,
       CASE WHEN isfinite(amount) THEN amount END AS declared_amount
FROM orders LEFT JOIN priced USING (order_id)

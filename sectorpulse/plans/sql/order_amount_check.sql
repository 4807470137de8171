WITH amounts AS (
    SELECT order_id, CASE WHEN isfinite(amount) THEN amount END AS declared_amount,
           CASE WHEN len(order_lines) = coalesce(n, 0) THEN coalesce(value, 0) END AS computed_amount
    FROM orders
    LEFT JOIN (SELECT order_id, count(volume * price) AS n, sum(volume * price) AS value FROM lines GROUP BY order_id)
        USING (order_id)
)
SELECT order_id,
       CASE WHEN declared_amount > computed_amount THEN 'too_high'
            WHEN declared_amount < computed_amount THEN 'too_low' ELSE 'uncheckable' END AS status,
       declared_amount, computed_amount
FROM amounts WHERE coalesce(abs(declared_amount - computed_amount) > 0.005, true)

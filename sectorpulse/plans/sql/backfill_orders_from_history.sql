SELECT order_id, 'live' AS origin, customer_id, ordered_at, CASE WHEN isfinite(amount) THEN amount END AS amount,
       len(order_lines)::INT AS line_count
FROM orders
UNION ALL
SELECT order_id, 'history', customer_id, ordered_at, amount, line_count
FROM history_orders ANTI JOIN orders USING (order_id)

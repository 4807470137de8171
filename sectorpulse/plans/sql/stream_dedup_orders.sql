SELECT order_id, customer_id, ordered_at, enqueued_at, CASE WHEN isfinite(amount) THEN amount END AS amount,
       len(order_lines)::INT AS line_count
FROM orders

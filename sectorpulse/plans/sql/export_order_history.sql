SELECT order_id, customer_id, CASE WHEN isfinite(amount) THEN amount END AS amount, len(order_lines)::INT AS line_count,
       replace(strftime(ordered_at, '%Y-%m-%dT%H:%M:%S.%f+00:00'), '.000000', '') AS timestamp_text
FROM orders

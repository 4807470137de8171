SELECT order_id, customer_id, ordered_at, amount, line_count, total_volume, lines_value, enqueued_at FROM message_orders

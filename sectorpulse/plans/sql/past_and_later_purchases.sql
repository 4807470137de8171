SELECT lines.customer_id, product_id, enqueued_at <= now - INTERVAL 14 DAY AS is_past
FROM lines JOIN orders USING (order_id) JOIN catalog USING (product_id), clock
WHERE lines.customer_id IS NOT NULL

SELECT customer_id, count(*) AS order_count, sum(amount) AS total_amount, min(ordered_at) AS first_ordered_at,
       last(order_id ORDER BY ordered_at, order_id) AS last_order_id, max(ordered_at) AS last_ordered_at,
       last(amount ORDER BY ordered_at, order_id) AS last_amount
FROM measurable WHERE customer_id IS NOT NULL GROUP BY customer_id

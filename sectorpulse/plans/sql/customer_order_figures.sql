SELECT customer_id, count(*) AS order_count, avg(amount) AS avg_amount, avg(len(order_lines)) AS avg_lines FROM orders
WHERE customer_id IS NOT NULL AND isfinite(amount) AND amount > 0 AND len(order_lines) > 0 GROUP BY 1

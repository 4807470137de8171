SELECT customer_id, count(*) FILTER (enqueued_at <= now - INTERVAL 14 DAY) AS past, past = count(*) AS lapsed
FROM orders, clock WHERE customer_id IS NOT NULL GROUP BY 1 HAVING past > 0

SELECT order_id, if(order_date < (now - INTERVAL 31 DAY)::DATE, 'archive', 'live') AS stored_in, order_date,
       customer_id, CASE WHEN isfinite(amount) THEN amount END AS amount, len(order_lines)::INT AS line_count
FROM (SELECT *, coalesce(ordered_at, enqueued_at)::DATE AS order_date FROM orders), clock

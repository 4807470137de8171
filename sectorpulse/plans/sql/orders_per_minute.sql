SELECT date_trunc('minute', ordered_at) AS minute_start, count(*) AS order_count,
       ['below', 'on', 'above'][sign(count(*) - 10) + 2] AS pace,
       (sum(count(*)) OVER (ORDER BY minute_start RANGE INTERVAL 59 MINUTE PRECEDING))::BIGINT AS trailing_hour_orders
FROM orders WHERE ordered_at IS NOT NULL GROUP BY 1

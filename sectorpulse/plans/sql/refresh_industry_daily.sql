SELECT industry, ordered_at::DATE AS order_date, count(*) AS order_count, sum(amount) AS total_amount,
       avg(amount) AS avg_amount,
       max(CASE WHEN enqueued_at <= now - INTERVAL 7 DAY THEN 1
           WHEN enqueued_at <= now - INTERVAL 1 DAY THEN 2 ELSE 3 END)
           AS last_load
FROM industry_orders, clock GROUP BY ALL

SELECT industry, date_trunc('hour', ordered_at) - to_hours(back) AS window_start, count(*) AS order_count,
       sum(amount) AS total_amount, avg(amount) AS avg_amount
FROM industry_orders, range(24) AS steps (back) GROUP BY ALL

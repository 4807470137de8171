SELECT industry, count(*) FILTER (NOT recent) AS baseline_lines, count(*) FILTER (recent) AS recent_lines,
       avg(price) FILTER (NOT recent) AS past_30_days_avg_price, avg(price) FILTER (recent) AS last_24_hours_avg_price,
       last_24_hours_avg_price / nullif(past_30_days_avg_price, 0) - 1 AS change_in_24_hours
FROM lines JOIN periods USING (order_id) JOIN memberships USING (customer_id) WHERE price IS NOT NULL GROUP BY industry

SELECT industry, avg(amount) AS past_30_days_avg_price, avg(amount) FILTER (recent) AS last_24_hours_avg_price,
       last_24_hours_avg_price - past_30_days_avg_price AS change_amount,
       row_number() OVER (ORDER BY round(abs(change_amount), 7) DESC, industry)::INT AS rank_no
FROM period_orders, clock WHERE ordered_at > now - INTERVAL 30 DAY GROUP BY industry HAVING bool_or(recent)

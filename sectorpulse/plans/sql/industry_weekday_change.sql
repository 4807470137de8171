SELECT industry, coalesce(sum(amount) FILTER (recent), 0) AS recent_revenue,
       coalesce(sum(amount) FILTER (NOT recent), 0) / 4 AS daily_revenue,
       recent_revenue / nullif(daily_revenue, 0) - 1 AS revenue_change,
       count(*) FILTER (recent) AS recent_orders, count(*) FILTER (NOT recent) / 4 AS daily_orders,
       recent_orders / nullif(daily_orders, 0) - 1 AS orders_change
FROM period_orders, clock, range(5) AS weeks (back)
WHERE ordered_at <= now - to_weeks(back) AND ordered_at > now - to_weeks(back) - INTERVAL 1 DAY
GROUP BY industry

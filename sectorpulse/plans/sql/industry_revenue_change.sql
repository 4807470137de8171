SELECT industry, coalesce(sum(amount) FILTER (recent), 0) AS recent_revenue,
       coalesce(sum(amount) FILTER (NOT recent), 0) / 30 AS daily_revenue,
       recent_revenue / nullif(daily_revenue, 0) - 1 AS revenue_change,
       count(*) FILTER (recent) AS recent_orders, count(*) FILTER (NOT recent) / 30 AS daily_orders,
       recent_orders / nullif(daily_orders, 0) - 1 AS orders_change
FROM period_orders GROUP BY industry

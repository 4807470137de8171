SELECT industry, median(amount) FILTER (NOT recent) AS baseline_median, median(amount) FILTER (recent) AS recent_median,
       recent_median / nullif(baseline_median, 0) - 1 AS median_change
FROM period_orders GROUP BY industry HAVING count(DISTINCT recent) = 2

SELECT industry, count(*) FILTER (NOT recent) AS baseline_orders, count(*) FILTER (recent) AS recent_orders,
       stddev_samp(amount) FILTER (NOT recent) AS baseline_stddev, stddev_samp(amount) FILTER (recent) AS recent_stddev,
       sqrt(baseline_stddev ** 2 / baseline_orders + recent_stddev ** 2 / recent_orders) AS standard_error,
       (avg(amount) FILTER (recent) - avg(amount) FILTER (NOT recent)) / nullif(standard_error, 0) AS t_value,
       (abs(t_value) > 1.96) IS TRUE AS is_significant
FROM period_orders GROUP BY industry HAVING baseline_orders > 1 AND recent_orders > 1

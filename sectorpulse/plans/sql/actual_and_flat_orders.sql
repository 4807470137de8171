SELECT industry, now::DATE - back::INT AS day, count(*) FILTER (ordered_at::DATE = day) AS actual_orders,
       count(*) FILTER (now::DATE - ordered_at::DATE BETWEEN 8 AND 35) / 28 AS flat_orders
FROM orders JOIN memberships USING (customer_id), clock, range(1, 8) AS days (back)
GROUP BY 1, 2 HAVING max(now::DATE - ordered_at::DATE) > 7

WITH members AS (
    SELECT customer_id, coalesce(industry, '') AS industry, count(*) OVER (PARTITION BY customer_id) = 1 AS sole
    FROM customer_master LEFT JOIN memberships USING (customer_id)
)
SELECT industry, count(DISTINCT customer_id) AS customer_count,
       count(DISTINCT customer_id) FILTER (sole) AS sole_customers,
       count(DISTINCT customer_id) FILTER (order_id IS NOT NULL) AS ordering_customers,
       count(DISTINCT customer_id) FILTER (ordered_at > now - INTERVAL 30 DAY AND ordered_at <= now) AS active_30_days,
       count(DISTINCT customer_id) FILTER (ordered_at > now - INTERVAL 1 DAY AND ordered_at <= now) AS active_24_hours
FROM members LEFT JOIN orders USING (customer_id), clock GROUP BY industry

WITH visits AS (
    SELECT DISTINCT industry, customer_id, ordered_at::DATE AS day
    FROM orders JOIN memberships USING (customer_id) WHERE day IS NOT NULL
)
SELECT industry, days.day AS order_date, count(*) FILTER (visits.day = days.day) AS day_customers,
       count(DISTINCT customer_id) AS trailing_customers
FROM (SELECT DISTINCT industry, day FROM visits) AS days JOIN visits USING (industry)
WHERE days.day - visits.day BETWEEN 0 AND 29 GROUP BY ALL

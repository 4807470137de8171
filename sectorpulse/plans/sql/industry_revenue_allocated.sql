WITH shares AS (
    SELECT order_id, strftime(ordered_at, '%Y-%m') AS month, coalesce(industry, '') AS name,
           amount / count(*) OVER (PARTITION BY order_id) AS share
    FROM measurable LEFT JOIN memberships USING (customer_id)
)
SELECT ['month_industry', 'month', 'industry', 'total'][grouping(month, name) + 1] AS grain,
       coalesce(month, '*') AS order_month, coalesce(name, '*') AS industry, sum(share) AS revenue,
       count(DISTINCT order_id) AS order_count
FROM shares GROUP BY CUBE (month, name) HAVING count(*) > 0

WITH sized AS (SELECT *, count(*) OVER (PARTITION BY industry) AS size FROM memberships),
spent AS (SELECT customer_id, sum(amount) AS amount FROM orders WHERE isfinite(amount) GROUP BY customer_id)
SELECT a.industry AS industry_a, b.industry AS industry_b, count(*) AS shared_customers,
       count(*) / (a.size + b.size - count(*)) AS overlap_ratio, coalesce(sum(amount), 0) AS shared_amount
FROM sized AS a JOIN sized AS b USING (customer_id) LEFT JOIN spent USING (customer_id)
WHERE a.industry < b.industry GROUP BY a.industry, b.industry, a.size, b.size

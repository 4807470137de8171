WITH listed AS (SELECT customer_id, string_agg(industry, ';' ORDER BY industry) AS names FROM memberships GROUP BY 1)
SELECT order_id, customer_id, ordered_at, CASE WHEN isfinite(amount) THEN amount END AS amount, company_name,
       coalesce(names, '') AS industries
FROM orders JOIN customer_master USING (customer_id) LEFT JOIN listed USING (customer_id)

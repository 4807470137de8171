SELECT customer_id, coalesce(list(DISTINCT industry) FILTER (industry IS NOT NULL), []) AS labels
FROM lines LEFT JOIN memberships USING (customer_id) WHERE customer_id || product_id IS NOT NULL GROUP BY 1

SELECT product_id, 'unknown' AS status, count(*) AS line_count, count(DISTINCT order_id) AS order_count,
       coalesce(sum(volume), 0)::BIGINT AS total_volume
FROM lines ANTI JOIN catalog USING (product_id) WHERE product_id IS NOT NULL GROUP BY ALL
UNION ALL
SELECT product_id, 'unsold', 0, 0, 0 FROM catalog ANTI JOIN lines USING (product_id)

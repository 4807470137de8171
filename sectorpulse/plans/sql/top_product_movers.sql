WITH volumes AS (
    SELECT product_id, product_name, coalesce(sum(volume) FILTER (recent), 0)::BIGINT AS recent_volume,
           coalesce(sum(volume) FILTER (NOT recent), 0)::BIGINT AS baseline_volume,
           (30 * recent_volume - baseline_volume) / 30 AS volume_change
    FROM lines JOIN periods USING (order_id) LEFT JOIN catalog USING (product_id)
    WHERE product_id IS NOT NULL AND volume IS NOT NULL GROUP BY product_id, product_name
)
SELECT row_number() OVER (ORDER BY abs(volume_change) DESC, product_id)::INT AS rank_no, *
FROM volumes QUALIFY rank_no <= 20

SELECT industry, row_number() OVER (PARTITION BY industry ORDER BY sum(volume) DESC, product_id)::INT AS rank_no,
       product_id, product_name, sum(volume)::BIGINT AS total_volume, sum(volume * price) AS revenue,
       count(DISTINCT customer_id) AS customer_count
FROM lines JOIN memberships USING (customer_id) LEFT JOIN catalog USING (product_id)
WHERE product_id IS NOT NULL AND volume * price IS NOT NULL
GROUP BY industry, product_id, product_name QUALIFY rank_no <= 5

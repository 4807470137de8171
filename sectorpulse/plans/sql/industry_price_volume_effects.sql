WITH common AS (
    SELECT industry, sum(volume * price) FILTER (recent) AS new_revenue, sum(volume) FILTER (recent) AS new_volume,
           sum(volume * price) FILTER (NOT recent) AS old_revenue, sum(volume) FILTER (NOT recent) AS old_volume
    FROM lines JOIN periods USING (order_id) JOIN memberships USING (customer_id)
    WHERE product_id IS NOT NULL AND volume > 0 AND price > 0
    GROUP BY industry, product_id HAVING count(DISTINCT recent) = 2
)
SELECT industry, count(*) AS common_products, sum(new_revenue) AS recent_revenue,
       sum(old_revenue) / 30 AS daily_revenue,
       sum(new_volume * old_revenue / old_volume) AS recent_at_old_prices,
       recent_revenue / recent_at_old_prices AS price_index, recent_at_old_prices / daily_revenue AS volume_index
FROM common GROUP BY industry

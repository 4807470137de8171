WITH bought AS (
    SELECT customer_id, product_id, count(*) AS n FROM lines SEMI JOIN measurable USING (order_id)
    WHERE product_id IS NOT NULL GROUP BY ALL
),
favourites AS (
    SELECT customer_id, count(*) AS products, first(product_id ORDER BY n DESC, product_id) AS top_product_id
    FROM bought GROUP BY customer_id
)
SELECT customer_id, count(amount) AS order_count, coalesce(sum(amount), 0) AS total_amount,
       max(ordered_at) AS last_ordered_at, coalesce(products, 0) AS product_count, top_product_id,
       avg(amount) FILTER (NOT recent) AS past_30_days_avg_price, avg(amount) FILTER (recent) AS last_24_hours_avg_price
FROM customer_master LEFT JOIN favourites USING (customer_id) LEFT JOIN measurable USING (customer_id)
LEFT JOIN periods USING (order_id) GROUP BY ALL

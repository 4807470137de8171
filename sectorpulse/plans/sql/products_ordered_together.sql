WITH held AS (
    SELECT order_id, product_id, count(*) OVER (PARTITION BY product_id) AS baskets
    FROM (SELECT DISTINCT order_id, product_id FROM lines WHERE product_id IS NOT NULL)
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_orders, a.baskets AS orders_a,
       b.baskets AS orders_b, count(*) * (SELECT count(DISTINCT order_id) FROM held) / (a.baskets * b.baskets) AS lift
FROM held AS a JOIN held AS b USING (order_id) WHERE a.product_id < b.product_id
GROUP BY 1, 2, 4, 5 HAVING count(*) >= 5

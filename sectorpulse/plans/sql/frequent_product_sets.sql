WITH RECURSIVE held AS (SELECT DISTINCT order_id, product_id FROM lines WHERE product_id IS NOT NULL),
baskets AS (SELECT count(DISTINCT order_id) AS n FROM held),
grown AS (
    SELECT order_id, product_id AS product_set, product_id AS last_id, 1 AS set_size FROM held
    UNION ALL
    SELECT order_id, product_set || ';' || product_id, product_id, set_size + 1
    FROM grown JOIN held USING (order_id), baskets WHERE product_id > last_id
    QUALIFY count(*) OVER (PARTITION BY product_set, product_id) >= greatest(10, n / 500)
)
SELECT product_set, set_size, count(*) AS order_count, count(*) / n AS support
FROM grown, baskets WHERE set_size > 1 GROUP BY product_set, set_size, n

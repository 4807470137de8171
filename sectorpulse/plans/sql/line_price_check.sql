SELECT product_id, list_price, count(*) AS checked_lines,
       count(*) FILTER (price - list_price < -0.005) AS below_lines,
       count(*) FILTER (price - list_price > 0.005) AS above_lines,
       count(DISTINCT order_id) FILTER (abs(price - list_price) > 0.005) AS affected_orders,
       min(price) AS min_price, max(price) AS max_price
FROM lines JOIN catalog USING (product_id) WHERE price IS NOT NULL AND list_price IS NOT NULL GROUP BY ALL
